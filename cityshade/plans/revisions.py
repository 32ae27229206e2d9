"""Deduplicate ingested rows, select their latest revisions and build change histories.

Rows with the same `idbase` (trees) or `recordid` (other datasets) are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.functions.districts import district_from_any
from cityshade.functions.text import normalise_category
from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.operators.relational import max_row_per_key, union_batches
from cityshade.operators.sequences import Sequences, max_before, min_after, sum_before
from cityshade.plans.ingest import (
    Downloads,
    assess_runs,
    parse_downloads,
    read_runs,
    cast_declared_fields,
)
from cityshade.schemas import DATASET_FIELDS
from cityshade.sources.pages import extract_page_records

# Revisions are ordered by these columns, compared as strings. The greatest is the latest.
REVISION_ORDER = ("record_timestamp", "recordid")

_SITE_STATE_COLUMNS = (DISTRICT_COLUMN, "status", "heatwave_open")
_TRACKED_TREE_FIELDS = ("arrondissement", "circonferenceencm", "hauteurenm")


def distinct_trees(trees: DataFrame, *columns: str) -> DataFrame:
    """Select `idbase` and the given columns, and drop duplicate rows."""
    return trees.select("idbase", *columns).distinct()


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select `recordid` and the given columns, and deduplicate by `recordid`."""
    return records.select("recordid", *columns).dropDuplicates(["recordid"])


def get_latest_records(records: DataFrame, key_column: str) -> DataFrame:
    """Return the latest revision for each key. Records with a null key are dropped."""
    return max_row_per_key(
        records.where(F.isnotnull(key_column)), [key_column], REVISION_ORDER
    )


def get_site_states(cooling_spaces: DataFrame, *columns: str) -> DataFrame:
    """Return the normalised district, opening status and heatwave opening flag of each cooling-space record."""
    return cooling_spaces.select(
        "identifiant",
        "recordid",
        "record_timestamp",
        district_from_any(F.col("arrondissement")).alias(DISTRICT_COLUMN),
        normalise_category(F.col("statut_ouverture")).alias("status"),
        normalise_category(F.col("canicule_ouverture"))
        .eqNullSafe("oui")
        .alias("heatwave_open"),
        *columns,
    )


def get_heatwave_refuges(cooling_spaces: DataFrame, *columns: str) -> DataFrame:
    """Return the sites whose latest revision is marked as open during heatwaves."""
    return get_latest_records(
        get_site_states(cooling_spaces, *columns), "identifiant"
    ).where("heatwave_open")


def build_site_history(cooling_spaces: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each site's district and opening state. The current row has a null `valid_to`."""
    states = get_site_states(cooling_spaces.where(F.isnotnull("identifiant")))
    revisions = max_row_per_key(
        states, ["identifiant", "record_timestamp"], ["recordid"]
    ).select(
        "identifiant",
        F.col("record_timestamp").alias("valid_from"),
        F.struct(*_SITE_STATE_COLUMNS).alias("state"),
    )
    periods = (
        Sequences.of(revisions, "identifiant", ["valid_from"])
        .with_running(previous=max_before(F.struct("valid_from", "state")))
        .where(F.expr("previous.state IS DISTINCT FROM state"))
        .with_running(
            earlier_periods=sum_before(F.lit(1)),
            valid_to=min_after(F.col("valid_from")),
        )
    )
    return periods.rows.selectExpr(
        "identifiant",
        "int(earlier_periods + 1) AS period_no",
        "state.*",
        "valid_from",
        "valid_to",
    )


def parse_paged_trees(responses: DataFrame) -> DataFrame:
    """Parse typed tree records from all paginated responses, including those from incomplete runs."""
    return cast_declared_fields(
        extract_page_records(responses).where(F.col("datasetid") == "trees"), "trees"
    ).drop("fields")


def union_saved_and_paged_trees(trees: DataFrame, responses: DataFrame) -> DataFrame:
    """Union saved and newly fetched tree rows without deduplicating, and tag each with its `origin`."""
    return union_batches(
        [
            trees.withColumn("origin", F.lit("saved")),
            parse_paged_trees(responses).withColumn("origin", F.lit("page")),
        ]
    )


def merged_trees(trees: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert each tree's latest fetched record into the saved rows, and report the merge `action`.

    A single aggregation applies the updates and deduplicates both inputs.
    """
    combined = union_saved_and_paged_trees(trees, responses).where(
        F.isnotnull("idbase")
    )
    is_update = F.col("origin") == "page"
    values = F.struct(*(name for name in DATASET_FIELDS["trees"] if name != "idbase"))
    recency = F.struct(
        is_update, "record_timestamp", "run_id", "page_start", "record_no"
    )
    action = (
        F.when(F.every(is_update), "inserted")
        .when(F.some(is_update), "replaced")
        .otherwise("kept")
    )
    merged = combined.groupBy("idbase").agg(
        action.alias("action"), F.max_by(values, recency).alias("tree")
    )
    return merged.select("idbase", "action", "tree.*")


def diff_tree_snapshots(downloads: Downloads) -> DataFrame:
    """Return the trees added, removed or changed between consecutive snapshots of each tree feed."""
    parsed = parse_downloads(downloads.of_dataset("trees"))
    order_columns = ["started_at", "run_id"]
    usable_runs = (
        assess_runs(parsed)
        .where("source != 'none'")
        .select("feed_id", "source", *order_columns)
    )
    snapshots = Sequences.of(usable_runs, "feed_id", order_columns).with_running(
        previous=max_before(F.struct(*order_columns)),
        following=min_after(F.struct(*order_columns)),
    )
    # Each record is used in two diffs: as the new side for its own run and as the old side for the next run.
    roles = """array(
        struct(run_id, previous.run_id AS previous_run_id, true AS is_new),
        struct(following.run_id AS run_id, run_id AS previous_run_id, false AS is_new)) AS roles"""
    runs = snapshots.rows.where("previous IS NOT NULL OR following IS NOT NULL")
    records = cast_declared_fields(
        read_runs(parsed, runs.selectExpr("run_id", "source", "feed_id", roles)),
        "trees",
    )

    key_columns = ["run_id", "idbase", "feed_id", "previous_run_id"]
    change_kind = """CASE
        WHEN NOT some(in_old) THEN 'added'
        WHEN NOT some(in_new) THEN 'removed'
        WHEN some(in_old != in_new) THEN 'changed'
    END AS change_kind"""
    return (
        records.select("idbase", "feed_id", *_TRACKED_TREE_FIELDS, F.inline("roles"))
        .dropna(subset=key_columns)
        .groupBy(*key_columns, *_TRACKED_TREE_FIELDS)
        .agg(F.expr("some(is_new) AS in_new"), F.expr("some(NOT is_new) AS in_old"))
        .groupBy(*key_columns)
        .agg(F.expr(change_kind))
        .where(F.isnotnull("change_kind"))
    )

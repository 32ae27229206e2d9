"""Parse landed downloads into typed records.

Each run is a full download of a feed and may contain pages, a bulk export, both or neither. Pages are used only if
they are verifiably complete. Otherwise the run falls back to the export; the two sources are never mixed.

Each response body and export line is parsed once into a staging table, which supplies the counts, records and
quarantined lines.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.json_text import parse_geojson_fields
from cityshade.functions.numbers import parse_double, parse_integer
from cityshade.functions.text import empty_as_null, stripped, word_array
from cityshade.operators.columns import make_safe_column_names
from cityshade.operators.lookup import LookupTable
from cityshade.operators.relational import union_batches, with_column_evaluated_once
from cityshade.operators.sequences import Sequences, max_before
from cityshade.plans.flatten import flatten_entries
from cityshade.schemas import DATASET_FIELDS, ENVELOPE_FIELDS
from cityshade.sources import exports, pages
from cityshade.workspace import (
    run_concurrently,
    materialize,
    repartition_if_small,
    stage,
)

# The portal's pagination is unreliable for tree feeds with more records than this.
MAX_PAGED_TREES = 9000

_GEOMETRY_FIELDS = {"geom_type": "geom.type", "geom_coordinates": "geom.coordinates"}


class Downloads(NamedTuple):
    """The three landing tables for downloads."""

    runs: DataFrame
    pages: DataFrame
    lines: DataFrame

    def of_dataset(self, dataset: str) -> "Downloads":
        """Return a copy with the runs and pages filtered to one dataset."""
        runs_df = self.runs.where(F.col("datasetid") == dataset)
        pages_df = LookupTable(runs_df.select("run_id"), "run_id").attach(
            self.pages, ["page_id"], "left_semi"
        )
        return Downloads(runs_df, pages_df, self.lines)


class ParsedDownloads(NamedTuple):
    """The runs with their parsed pages and export lines."""

    runs: DataFrame
    # One row per record per response. A response with no records has one row with a null `record_no`.
    paged: DataFrame
    # One row per export line, with its `fields` or its `problem`.
    lines: DataFrame


def build_record_overview(responses_df: DataFrame) -> DataFrame:
    """Return one row per paged record, with its envelope and non-null field count."""

    def summarise_record(record: Column) -> Column:
        non_null_count = F.zeroifnull(
            F.array_size(F.array_compact(F.map_values(record["fields"])))
        )
        return F.struct(
            *(record[name].alias(name) for name in ENVELOPE_FIELDS),
            non_null_count.alias("field_count"),
        )

    # Summarise records first to reduce the data moved by page deduplication, which is the only shuffle.
    summaries_df = pages.parse_readable_responses(
        responses_df,
        lambda body: F.transform(pages.parse_records(body), summarise_record),
    )
    return pages.explode_records(pages.deduplicate_responses(summaries_df)).select(
        *pages.PAGE_KEY,
        "record_no",
        "datasetid",
        "recordid",
        "record_timestamp",
        "field_count",
    )


def parse_downloads(downloads: Downloads) -> ParsedDownloads:
    """Parse and stage the pages and the export lines concurrently."""
    spark = downloads.runs.sparkSession
    with pages.allow_duplicate_json_keys(spark):
        staged_dfs = run_concurrently(
            spark, (_parse_pages, _parse_lines), lambda parse: stage(parse(downloads))
        )
    return ParsedDownloads(downloads.runs, *staged_dfs)


def assess_runs(parsed: ParsedDownloads) -> DataFrame:
    """Return each run's page completeness `verdict`, the `source` to read and that source's `record_count`."""
    page_stats_df = (
        _get_page_sizes(parsed)
        .groupBy("run_id")
        .agg(
            F.sum("record_count").alias("paged_count"),
            F.bool_or(F.isnull("record_count")).alias("has_failed_page"),
        )
    )
    export_counts_df = exports.count_data_lines(parsed.lines)
    paged_count = F.zeroifnull("paged_count")
    verdict = (
        F.when(F.isnull("nhits"), "no_total")
        .when(
            (F.col("datasetid") == "trees") & (F.col("nhits") > MAX_PAGED_TREES),
            "too_large",
        )
        .when(F.col("has_failed_page"), "failed_page")
        .when(paged_count < F.col("nhits"), "short")
        .otherwise("complete")
    )
    is_complete = verdict == "complete"
    return (
        parsed.runs.join(page_stats_df, "run_id", "left")
        .join(export_counts_df, "run_id", "left")
        .select(
            "run_id",
            "datasetid",
            "feed_id",
            "started_at",
            verdict.alias("verdict"),
            F.when(is_complete, "pages")
            .when(F.isnotnull("line_count"), "export")
            .otherwise("none")
            .alias("source"),
            F.when(is_complete, paged_count)
            .otherwise(F.zeroifnull("line_count"))
            .alias("record_count"),
        )
    )


def with_current_flag(assessed_runs_df: DataFrame) -> DataFrame:
    """Add `is_current`, which flags each feed's latest run with a usable source."""
    assessed_runs_df = materialize(assessed_runs_df)
    latest_df = (
        assessed_runs_df.where("source != 'none'")
        .groupBy("datasetid", "feed_id")
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("current_id"))
        .select("current_id")
    )
    joined_df = assessed_runs_df.join(
        latest_df, F.col("run_id") == F.col("current_id"), "left"
    )
    return materialize(
        joined_df.withColumn("is_current", F.isnotnull("current_id")).drop(
            "current_id", "started_at"
        )
    )


def read_runs(parsed: ParsedDownloads, runs_df: DataFrame) -> DataFrame:
    """Read each run's records from its `source`, with the columns of `runs_df`, the envelope, `fields` and `others`.

    `fields` is a map of strings. `others` lists a paged record's members outside its envelope and plain fields.
    Exports have neither `others` nor an envelope, so those columns are null for exported records.
    """
    # A large run causes key skew only in this join of narrow rows, where adaptive execution splits the partition.
    run_pages_df = (
        _get_page_sizes(parsed)
        .select("run_id", "page_id")
        .join(runs_df.where("source = 'pages'"), "run_id")
    )
    export_key_columns = {"source": F.lit("export"), "page_id": F.lit(0).cast("bigint")}
    lookup_df = run_pages_df.unionByName(
        runs_df.where("source = 'export'").withColumns(export_key_columns)
    )
    paged_df = parsed.paged.where(F.isnotnull("record_no")).withColumn(
        "source", F.lit("pages")
    )
    exported_df = parsed.lines.where(exports.is_data_line()).selectExpr(
        "run_id", "line_no AS record_no", "fields"
    )
    records_df = union_batches([paged_df, exported_df.withColumns(export_key_columns)])
    matched_df = LookupTable(lookup_df, "run_id", "source", "page_id").attach(
        records_df, ["record_no"]
    )
    return matched_df.select(*runs_df.columns, *ENVELOPE_FIELDS, "fields", "others")


def get_quarantined_lines(parsed: ParsedDownloads, runs_df: DataFrame) -> DataFrame:
    """Return the malformed lines of the given runs whose source is an export."""
    export_run_lookup = LookupTable(
        runs_df.where("source = 'export'").select("run_id"), "run_id"
    )
    return export_run_lookup.attach(
        exports.get_malformed_lines(parsed.lines), ["line_no"], "left_semi"
    )


def stage_flattened_records(records: DataFrame) -> DataFrame:
    """Stage records by `dataset`, flattening `others` into `entries` and listing its original keys in `opened`."""
    entries_df = records.withColumn(
        "entries", F.coalesce("others", F.array())
    ).withColumn("opened", F.col("entries.key"))
    return flatten_entries(entries_df.drop("others"), lambda df: stage(df, "dataset"))


def find_undeclared_columns(records: DataFrame) -> DataFrame:
    """Return the `datasetid` and dotted `column_name` of each undeclared column in `stage_flattened_records` output."""
    # There are few distinct record schemas, so deduplicate them before deriving the column names.
    schemas_df = records.selectExpr(
        "dataset", "map_keys(fields) AS fields", "opened", "entries.name AS leaves"
    ).distinct()
    declared_names = F.coalesce(
        *(
            F.when(F.col("dataset") == name, word_array(map(raw_column, fields)))
            for name, fields in DATASET_FIELDS.items()
        )
    )
    field_names = F.filter(
        "fields",
        lambda name: (name != "geom")
        | ~F.array_contains(declared_names, raw_column("geom_type")),
    )
    plain_names = F.array_except(
        F.transform(field_names, lambda name: F.concat(F.lit("fields."), name)),
        "opened",
    )
    undeclared_name = F.explode(
        F.array_except(F.concat(plain_names, "leaves"), declared_names)
    )
    return schemas_df.select(
        F.col("dataset").alias("datasetid"), undeclared_name.alias("column_name")
    ).distinct()


def cast_declared_fields(records: DataFrame, dataset: str) -> DataFrame:
    """Add a typed column for each declared field of a dataset. Missing, empty and unparseable values become null."""

    def cast_field(name: str, sql_type: str) -> Column:
        if name in _GEOMETRY_FIELDS:
            return F.col(_GEOMETRY_FIELDS[name])
        raw_value = F.col("fields")[name]
        if sql_type == "string":
            return empty_as_null(raw_value)
        return (
            parse_double(raw_value)
            if sql_type == "double"
            else parse_integer(raw_value, sql_type)
        )

    field_types = DATASET_FIELDS[dataset]
    if _GEOMETRY_FIELDS.keys() & field_types.keys():
        records = records.withColumn(
            "geom", parse_geojson_fields(F.col("fields")["geom"])
        )
    return records.withColumns(
        {name: cast_field(name, sql_type) for name, sql_type in field_types.items()}
    ).drop("geom")


def raw_column(field: str) -> str:
    """Return the dotted name of a declared field in a raw table, such as `fields.geom.coordinates`."""
    return f"fields.{_GEOMETRY_FIELDS.get(field, field)}"


def build_raw_table(
    records: DataFrame, dataset: str, undeclared_columns: Iterable[str]
) -> DataFrame:
    """Build a dataset's raw table with one dotted column per field: typed if declared, otherwise a string."""

    def get_string_value(name: str) -> Column:
        leaf_value = F.map_from_arrays("entries.name", "entries.text")[name]
        is_plain_field = F.lit(name.startswith("fields.")) & ~F.array_contains(
            "opened", name
        )
        return F.coalesce(
            leaf_value,
            F.when(is_plain_field, F.col("fields")[name.removeprefix("fields.")]),
        )

    columns = {name: F.col(name) for name in ("run_id", "source", *ENVELOPE_FIELDS)}
    columns |= {raw_column(name): F.col(name) for name in DATASET_FIELDS[dataset]}
    columns |= {
        safe_name: get_string_value(name)
        for name, safe_name in make_safe_column_names(
            undeclared_columns, columns
        ).items()
    }
    return cast_declared_fields(records, dataset).select(
        *(value.alias(name) for name, value in columns.items())
    )


def find_offset_gaps(ranges_df: DataFrame) -> DataFrame:
    """Find the gaps in each run's [`start`, `stop`) offset ranges, from 0 up to its last range.

    This operates on page ranges, so the cost does not depend on how many records are present or missing.
    """
    sequences = Sequences.of(ranges_df, "run_id", ["start", "stop"]).with_running(
        reached=max_before(F.col("stop"))
    )
    first_offset = F.greatest("reached", F.lit(0))
    gaps_df = sequences.rows.withColumns(
        {"first_offset": first_offset, "last_offset": F.col("start") - 1}
    )
    return gaps_df.where("first_offset <= last_offset").drop("start", "stop", "reached")


def get_page_offset_ranges(page_sizes_df: DataFrame) -> DataFrame:
    """Return the offset range of each non-empty page."""
    non_empty_df = page_sizes_df.where("record_count > 0")
    return non_empty_df.selectExpr(
        "run_id", "page_start AS start", "page_start + record_count AS stop"
    )


def find_missing_ranges(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Find each run's missing record offset ranges, below the total reported by the portal."""
    expected_counts_df = runs_df.where("nhits > 0").select(
        "run_id", "nhits", "datasetid"
    )
    ranges_df = LookupTable(expected_counts_df, "run_id").attach(
        get_page_offset_ranges(pages.count_page_records(responses_df)), ["start"]
    )
    end_sentinels_df = expected_counts_df.selectExpr(
        "run_id", "nhits AS start", "nhits AS stop", "datasetid"
    )
    return find_offset_gaps(
        end_sentinels_df.unionByName(ranges_df.where("start < nhits").drop("nhits"))
    ).selectExpr(
        "run_id",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 AS missing_count",
        "datasetid",
    )


def _parse_pages(downloads: Downloads) -> DataFrame:
    def is_extra_member(member: Column) -> Column:
        is_parsed_fields = (member["key"] == "fields") & (
            F.isnotnull("fields") | F.is_variant_null(member["value"])
        )
        return ~member["key"].isin(*ENVELOPE_FIELDS) & ~is_parsed_fields

    def add_fields_prefix(member: Column) -> Column:
        return member.withField("key", F.concat(F.lit("fields."), member["key"]))

    records = F.when(
        F.col("http_status") == pages.HTTP_OK, pages.parse_members(F.col("body"))
    )
    page_columns = [*pages.PAGE_KEY, "page_id"]
    responses_df = with_column_evaluated_once(
        repartition_if_small(downloads.pages), "records", records
    )
    counted_df = responses_df.withColumn("record_count", F.array_size("records"))
    exploded_df = counted_df.select(
        *page_columns,
        "record_count",
        F.posexplode_outer("records").alias("record_no", "members"),
    )
    members = F.col("members")
    field_entries = F.map_entries(members["fields"].try_cast("map<string, variant>"))
    object_entries = F.filter(
        field_entries,
        lambda field: F.isnotnull(field["value"].try_cast("map<string, variant>")),
    )
    may_have_nested_fields = F.exists(
        F.map_values("fields"), lambda text: text.startswith("{")
    )
    nested_entries = F.when(
        may_have_nested_fields, F.transform(object_entries, add_fields_prefix)
    ).otherwise(F.array())
    return exploded_df.withColumn(
        "fields", members["fields"].try_cast("map<string, string>")
    ).select(
        *page_columns,
        "record_count",
        "record_no",
        *pages.envelope_columns(members),
        pages.restore_number_literals(F.col("fields")).alias("fields"),
        F.concat(
            F.filter(F.map_entries(members), is_extra_member), nested_entries
        ).alias("others"),
    )


def _parse_lines(downloads: Downloads) -> DataFrame:
    headers_df = exports.with_column_names(
        exports.extract_export_headers(downloads.lines), stripped
    )
    return exports.validate_lines(
        repartition_if_small(downloads.lines),
        headers_df.join(downloads.runs, "run_id", "left_semi"),
    ).select(
        "run_id",
        "line_no",
        "problem",
        F.when(F.isnotnull("problem"), F.col("line_text")).alias("line_text"),
        F.when(exports.is_data_line(), exports.line_fields()).alias("fields"),
    )


def _get_page_sizes(parsed: ParsedDownloads) -> DataFrame:
    return pages.select_page_counts(
        parsed.paged.where("record_no IS NULL OR record_no = 0")
    )

"""Streaming indicator updates. Each `start_` function has a matching `read_` function for its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityshade.functions.air import FIRST_BAD_LEVEL
from cityshade.functions.districts import district_from_postcode
from cityshade.functions.planar import summed_area
from cityshade.functions.rings import valid_rings
from cityshade.operators.districts import DISTRICT_COLUMN, aggregate_by_district
from cityshade.operators.relational import with_column_evaluated_once
from cityshade.plans.air import READING_KEY, get_latest_readings, get_district_readings
from cityshade.plans.indicators import clean_tree_districts, with_tree_density
from cityshade.plans.revisions import (
    REVISION_ORDER,
    get_latest_records,
    get_site_states,
)
from cityshade.sinks.versioned import VersionedTable
from cityshade.streaming.runner import (
    compute_updated_totals,
    start,
    upsert_with_retractions,
)

# Store areas as decimals so that a retraction restores the previous total exactly.
_AREA_DECIMAL_TYPE = "decimal(38, 9)"


def start_tree_density(
    trees_df: DataFrame, districts_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains distinct tree count and density per district. `districts_df` is static."""
    # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. All rows in a micro-batch share
    # one timestamp, recorded in the checkpoint, so a tree is new if its min and max timestamps are equal.
    distinct_trees_df = (
        clean_tree_districts(trees_df)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("idbase", DISTRICT_COLUMN)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _district_table(batch_df.sparkSession, folder)
        counts_df = compute_updated_totals(
            table,
            aggregate_by_district(batch_df, tree_count=F.count_if("is_new")),
            batch_id,
        )
        table.replace(with_tree_density(counts_df, districts_df), batch_id)

    return start(distinct_trees_df, process_batch, folder, every)


def read_tree_density(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tree count, area and tree density for each district."""
    return _district_table(spark, folder).read()


def start_green_area(
    green_spaces_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains green area per district, using the latest revision of each space.

    A new revision retracts the previous revision's contribution, even if the district has changed.
    """
    rings = F.col("rings")
    areas_df = with_column_evaluated_once(
        green_spaces_df, "rings", valid_rings(F.col("geom_coordinates"))
    ).select(
        "nsq_espace_vert",
        *REVISION_ORDER,
        F.when(
            F.array_size(rings) > 0, district_from_postcode(F.col("adresse_codepostal"))
        ).alias(DISTRICT_COLUMN),
        summed_area(rings).try_cast(_AREA_DECIMAL_TYPE).alias("area_m2"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spaces_table = VersionedTable(
            batch_df.sparkSession, f"{folder}/spaces", ["nsq_espace_vert"]
        )
        deltas_df = aggregate_by_district(
            upsert_with_retractions(spaces_table, batch_df, batch_id),
            space_count=F.sum("sign"),
            area_m2=F.expr("sum(if(sign > 0, area_m2, -area_m2))"),
        )
        totals_table = _district_table(batch_df.sparkSession, folder)
        totals_table.replace(
            compute_updated_totals(totals_table, deltas_df, batch_id), batch_id
        )

    return start(
        get_latest_records(areas_df, "nsq_espace_vert"), process_batch, folder, every
    )


def read_green_area(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current green space count and total area for each district."""
    return (
        _district_table(spark, folder)
        .read()
        .withColumn("area_m2", F.col("area_m2").cast("double"))
    )


def start_cooling_sites(
    cooling_spaces_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each cooling site's latest revision, ignoring late-arriving older ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _site_table(batch_df.sparkSession, folder).upsert(batch_df, batch_id)

    return start(
        get_latest_records(get_site_states(cooling_spaces_df), "identifiant"),
        process_batch,
        folder,
        every,
    )


def read_cooling_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Read each site's current record, district, status and heatwave opening."""
    return _site_table(spark, folder).read()


def start_weekly_air(
    bulletins_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream for each district's weekly air-quality index. Late corrections update only the affected weeks."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table = VersionedTable(
            batch_df.sparkSession, f"{folder}/readings", READING_KEY
        )
        deltas_df = (
            get_district_readings(
                upsert_with_retractions(readings_table, batch_df, batch_id)
            )
            .groupBy(
                DISTRICT_COLUMN,
                F.date_sub("date_ech", F.weekday("date_ech")).alias("week_start"),
            )
            .agg(
                F.expr("sum(sign) AS zone_days"),
                F.expr(f"sum(if(indice >= {FIRST_BAD_LEVEL}, sign, 0)) AS bad_days"),
                F.expr("sum(sign * weight) AS total_weight"),
            )
        )
        totals_table = _week_table(batch_df.sparkSession, folder)
        totals_table.upsert(
            compute_updated_totals(totals_table, deltas_df, batch_id), batch_id
        )

    return start(
        get_latest_readings(bulletins_df, "code_postal"), process_batch, folder, every
    )


def read_weekly_air(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reading count, bad days and average index for each district and week (starting Monday) with data."""
    weekly_df = _week_table(spark, folder).read().where("zone_days > 0")
    return weekly_df.withColumn(
        "avg_code_qual", F.col("total_weight") / F.col("zone_days")
    ).drop("total_weight")


def _district_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/districts", [DISTRICT_COLUMN])


def _site_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/sites", ["identifiant"])


def _week_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/weeks", [DISTRICT_COLUMN, "week_start"])

"""Streaming ingestion of paginated API responses. Unreadable pages are skipped without failing the query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityshade.plans.ingest import find_offset_gaps, get_page_offset_ranges
from cityshade.sinks.versioned import VersionedTable
from cityshade.sources.pages import (
    PAGE_KEY,
    deduplicate_responses,
    parse_envelopes,
    parse_readable_responses,
    explode_records,
)
from cityshade.streaming.runner import start
from cityshade.workspace import materialize

_MAX_OFFSET = 2**63 - 1


def start_page_ingestion(
    pages_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each page's records. A response with a lower `page_id` replaces the stored one.

    Responses are deduplicated against the target table, so no records are held in streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _page_table(batch_df.sparkSession, folder)
        incoming_df = deduplicate_responses(batch_df)
        if table.exists(before=batch_id):
            incoming_df = materialize(incoming_df)
            existing_df = table.read(
                batch_id, matching=incoming_df, columns=["page_id"]
            ).withColumnRenamed("page_id", "saved_id")
            joined_df = incoming_df.join(existing_df, list(PAGE_KEY), "left")
            incoming_df = joined_df.where(
                "saved_id IS NULL OR page_id < saved_id"
            ).drop("saved_id")
        table.upsert(incoming_df, batch_id)

    return start(parse_readable_responses(pages_df), process_batch, folder, every)


def read_saved_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ingested record, with its envelope and fields."""
    return explode_records(_page_table(spark, folder).read())


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's ingested page and record counts, and `next_start`, the first missing offset to resume from."""
    pages_df = (
        _page_table(spark, folder)
        .read(columns=["records.recordid"])
        .where("array_size(recordid) > 0")
    )
    ranges_df = get_page_offset_ranges(
        pages_df.withColumn("record_count", F.array_size("recordid"))
    )
    sentinels_df = ranges_df.selectExpr(
        "run_id", f"{_MAX_OFFSET} AS start", f"{_MAX_OFFSET} AS stop"
    ).distinct()
    resume_offsets_df = (
        find_offset_gaps(ranges_df.union(sentinels_df))
        .groupBy("run_id")
        .agg(F.min("first_offset").alias("next_start"))
    )
    counts_df = (
        pages_df.select(
            "run_id", F.posexplode("recordid").alias("record_no", "recordid")
        )
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("record_no") == 0).alias("pages_saved"),
            F.count("*").alias("records_saved"),
            F.count_distinct("recordid").alias("distinct_records"),
        )
    )
    return counts_df.join(resume_offsets_df, "run_id")


def start_record_registry(
    pages_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks the first and last fetch times and the delivery count of each distinct record."""
    deliveries_df = explode_records(
        parse_readable_responses(pages_df, parse_envelopes)
    ).dropna(subset=["datasetid", "recordid"])
    registry_df = deliveries_df.groupBy("datasetid", "recordid").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("delivery_count"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _registry_table(batch_df.sparkSession, folder).upsert(batch_df, batch_id)

    return start(registry_df, process_batch, folder, every)


def read_record_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first and last fetch times and the delivery count of each distinct record."""
    return _registry_table(spark, folder).read()


def _page_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/pages", PAGE_KEY)


def _registry_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/register", ["datasetid", "recordid"])

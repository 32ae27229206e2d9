"""Incremental streaming jobs.

Each job processes the files that have landed since its last run with the same `output_dir`, then stops.
"""

from pyspark.sql import DataFrame, SparkSession

from cityshade.sources.tables import read_table, stream_table
from cityshade.streaming import indicators, pages
from cityshade.workspace import resolve_output_folder


def incremental_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest records from newly landed pages and report each download's progress."""
    stream_dir = _stream_folder(spark, output_dir, "saved_records")
    pages.start_page_ingestion(
        stream_table(spark, data_dir, "record_pages"), stream_dir
    ).awaitTermination()
    return pages.read_progress(spark, stream_dir)


def stream_new_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the registry of distinct records, tracking their first and last delivery times."""
    stream_dir = _stream_folder(spark, output_dir, "record_register")
    pages.start_record_registry(
        stream_table(spark, data_dir, "record_pages"), stream_dir
    ).awaitTermination()
    return pages.read_record_registry(spark, stream_dir)


def stream_tree_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update tree counts and densities, deduplicating redelivered trees."""
    stream_dir = _stream_folder(spark, output_dir, "tree_density")
    districts = read_table(spark, data_dir, "raw_arrondissements")
    indicators.start_tree_density(
        stream_table(spark, data_dir, "raw_trees"), districts, stream_dir
    ).awaitTermination()
    return indicators.read_tree_density(spark, stream_dir)


def stream_green_space_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each district's green area using the latest revision of each green space."""
    stream_dir = _stream_folder(spark, output_dir, "green_area")
    indicators.start_green_area(
        stream_table(spark, data_dir, "raw_green_spaces"), stream_dir
    ).awaitTermination()
    return indicators.read_green_area(spark, stream_dir)


def stream_cooling_spaces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the list of cooling sites, handling late-arriving and duplicate records."""
    stream_dir = _stream_folder(spark, output_dir, "cooling_sites")
    indicators.start_cooling_sites(
        stream_table(spark, data_dir, "raw_cooling_spaces"), stream_dir
    ).awaitTermination()
    return indicators.read_cooling_sites(spark, stream_dir)


def stream_air_quality_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each district's weekly air-quality index, applying late-arriving corrections."""
    stream_dir = _stream_folder(spark, output_dir, "weekly_air")
    indicators.start_weekly_air(
        stream_table(spark, data_dir, "raw_air_daily"), stream_dir
    ).awaitTermination()
    return indicators.read_weekly_air(spark, stream_dir)


def _stream_folder(spark: SparkSession, output_dir: str | None, stream: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/streams/{stream}"

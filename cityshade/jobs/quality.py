"""Data-quality reports on the raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cityshade.plans import quality
from cityshade.sinks.versioned import replace_table
from cityshade.sources.tables import read_table
from cityshade.workspace import resolve_output_folder


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate primary keys before they cause a load to fail."""
    return quality.find_key_violations(
        _read_tables_by_name(spark, data_dir, quality.EXPECTED_PRIMARY_KEYS)
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every row that the indicators drop, with the reason and the offending value."""
    rejected = quality.rejected_rows(
        _read_tables_by_name(spark, data_dir, quality.VALIDATION_RULES)
    )
    return replace_table(
        rejected, f"{resolve_output_folder(spark, output_dir)}/quarantine/rejected_rows"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw district keys in each input with their normalized values."""
    return quality.count_district_spellings(
        _read_tables_by_name(spark, data_dir, quality.VALIDATION_RULES)
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each indicator's input rows and the rows that pass each of its filters."""
    return quality.count_rows_by_stage(
        _read_tables_by_name(spark, data_dir, quality.VALIDATION_RULES)
    )


def preview_rows(
    spark: SparkSession, data_dir: str, count: int = quality.PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of each raw table: its first `count` rows by ID."""
    return quality.build_previews(
        _read_tables_by_name(spark, data_dir, quality.VALIDATION_RULES), count
    )


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}

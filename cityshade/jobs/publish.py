"""Publish stage: write validated, typed tables with unique keys to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.jobs.indicators import process_all, read_all_raw
from cityshade.jobs.ingest import ingest_datasets, raw_table
from cityshade.operators.columns import get_published_types, require_columns
from cityshade.operators.lookup import LookupTable
from cityshade.operators.relational import union_batches
from cityshade.plans import dashboard, loading
from cityshade.plans.indicators import (
    AIR_QUALITY,
    COOLING_SPACES,
    GREEN_SPACES,
    INDICATORS,
    TREE_DENSITY,
    Indicator,
)
from cityshade.schemas import DATASET_FIELDS
from cityshade.sinks.warehouse import Warehouse, empty_table
from cityshade.sources.files import (
    select_indicator_fields,
    read_padded_csv,
    cast_columns,
)
from cityshade.sources.tables import read_table
from cityshade.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    repartition_if_small,
)


def published(
    spark: SparkSession, output_dir: str, database: str | None = None
) -> Warehouse:
    """Return the warehouse that holds the published tables for `output_dir`."""
    return Warehouse(spark, f"{output_dir}/published", database)


def read_published(warehouse: Warehouse, indicator: Indicator) -> DataFrame:
    """Read an indicator's table, or return an empty DataFrame if it has never been published."""
    if warehouse.exists(indicator.table):
        return warehouse.read(indicator.table)
    return empty_table(warehouse.spark, indicator.columns)


def publish_indicator(
    warehouse: Warehouse, indicator: Indicator, df: DataFrame
) -> loading.TableValidationResult:
    """Overwrite an indicator's table unless the cleaned rows violate its primary key or text length limit."""
    typed = cast_columns(
        require_columns(df, indicator.columns, indicator.file_name), indicator.columns
    )
    cleaned = loading.with_clean_values(typed)
    validation = loading.validate_table(cleaned, indicator.key)
    if validation.is_loadable:
        usable_rows = loading.filter_usable_rows(cleaned)
        warehouse.replace(
            indicator.table, usable_rows, get_published_types(usable_rows)
        )
    return validation


def publish_all(
    warehouse: Warehouse, output_dir: str
) -> list[loading.TableValidationResult]:
    """Publish the five processed files in `output_dir`. A rejected table does not block the others."""

    def publish(indicator: Indicator) -> loading.TableValidationResult:
        return publish_indicator(
            warehouse,
            indicator,
            read_padded_csv(warehouse.spark, indicator.path(output_dir)),
        )

    return run_concurrently(warehouse.spark, INDICATORS, publish)


def load_batches(
    warehouse: Warehouse, table: str, df: DataFrame, primary_key: str, truncate: bool
) -> None:
    """Clean rows and load each `batch_id` atomically. Rejected batches are recorded in `<table>_refused`."""
    cleaned = materialize(loading.filter_usable_rows(loading.with_clean_values(df)))
    should_append = not truncate and warehouse.exists(table)
    rejected = LookupTable(
        loading.find_rejected_batches(
            cleaned, primary_key, warehouse.read(table) if should_append else None
        ),
        "batch_id",
    )
    warehouse.replace(f"{table}_refused", rejected.table)
    # Duplicate rows differ only by physical position, which the checkpoint makes deterministic.
    indexed = cleaned.withColumn("_position", F.monotonically_increasing_id())
    accepted = rejected.attach(indexed, ["_position"], "left_anti").drop("_position")
    if should_append:
        warehouse.load(table, accepted)
    else:
        warehouse.replace(table, accepted, get_published_types(accepted))


def publish_processed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the transform stage's output from `<data_dir>/processed`, and report on each table."""
    warehouse = published(spark, resolve_output_folder(spark, output_dir), database)

    def build_report(
        indicator: Indicator, validation: loading.TableValidationResult
    ) -> DataFrame:
        is_published = F.lit(validation.is_loadable)
        return read_published(warehouse, indicator).agg(
            F.lit(indicator.table).alias("table_name"),
            F.lit(validation.rows_read).cast("bigint").alias("rows_read"),
            F.lit(validation.rows_dropped).cast("bigint").alias("rows_dropped"),
            F.when(is_published, "published").otherwise("refused").alias("status"),
            F.when(is_published, F.count("*")).alias("rows_published"),
            F.when(
                is_published, F.zeroifnull(F.sum(indicator.measure)).cast("double")
            ).alias("measure_sum"),
        )

    return union_batches(
        map(build_report, INDICATORS, publish_all(warehouse, data_dir))
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Transform the raw tables as `process_indicators` does, publish the result, and report on each table."""
    output_dir = resolve_output_folder(spark, output_dir)
    process_all(spark, read_all_raw(spark, data_dir, splittable), output_dir)
    return publish_processed(spark, output_dir, output_dir, database)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Ingest, transform and publish the landed downloads, and return the dashboard KPIs.

    The job is idempotent: each stage reads only the previous stage's output and overwrites its own.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    ingest_datasets(spark, data_dir, output_dir)
    raw_tables = {
        name: select_indicator_fields(raw_table(spark, output_dir, name).read(), name)
        for name in DATASET_FIELDS
    }
    process_all(spark, raw_tables, output_dir)
    warehouse = published(spark, output_dir, database)
    validations = publish_all(warehouse, output_dir)

    air, green, trees, cooling = (
        read_published(warehouse, indicator)
        for indicator in (AIR_QUALITY, GREEN_SPACES, TREE_DENSITY, COOLING_SPACES)
    )
    return dashboard.compute_kpis(air, green, trees, cooling).select(
        F.lit(sum(validation.is_loadable for validation in validations)).alias(
            "tables_published"
        ),
        trees.agg(F.zeroifnull(F.sum("tree_count"))).scalar().alias("tree_total"),
        cooling.agg(F.zeroifnull(F.sum("cooling_space_count")))
        .scalar()
        .alias("cooling_total"),
        "*",
    )


def bulk_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    truncate: bool = True,
) -> DataFrame:
    """Load the staged geometry batches into `shapes`, truncating first or appending, and return the table."""
    warehouse = published(spark, resolve_output_folder(spark, output_dir), database)
    staged = repartition_if_small(read_table(spark, data_dir, "raw_shapes"))
    shapes = staged.selectExpr(
        "shape_id", "batch_id", "arrondissement", "nom", "geom AS geometry"
    )
    load_batches(warehouse, "shapes", shapes, "shape_id", truncate)
    return warehouse.read("shapes")

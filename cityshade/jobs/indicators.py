"""Transform stage: build the five processed indicator files from raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.operators.relational import union_batches
from cityshade.plans.indicators import (
    AIR_QUALITY,
    COOLING_SPACES,
    DISTRICTS,
    GREEN_SPACES,
    INDICATORS,
    TREE_DENSITY,
    Indicator,
)
from cityshade.schemas import DATASET_FIELDS
from cityshade.sinks.files import write_csv
from cityshade.sources.files import (
    select_indicator_fields,
    read_csv,
    read_json_or_csv,
    read_csv_with_schema,
)
from cityshade.sources.tables import has_table, read_table
from cityshade.workspace import run_concurrently, resolve_output_folder


def read_raw(
    spark: SparkSession, data_dir: str, dataset: str, splittable: bool = False
) -> DataFrame:
    """Read a dataset from `raw_<dataset>.parquet`, falling back to the `.json` or `.csv` of the same name.

    Fails if the input is missing a column required by the indicator.
    """
    table = f"raw_{dataset}"
    if has_table(spark, data_dir, table):
        return select_indicator_fields(
            read_table(spark, data_dir, table, declared=False), dataset
        )
    return select_indicator_fields(
        read_json_or_csv(spark, f"{data_dir}/{table}", splittable), dataset
    )


def compute(indicator: Indicator, spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an indicator directly from the raw tables."""
    return indicator.compute(
        *(read_raw(spark, data_dir, dataset) for dataset in indicator.datasets)
    )


def write_processed(indicator: Indicator, df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite an indicator's processed CSV and return the rows read back from it."""
    write_csv(df, indicator.path(output_dir), byte_order_mark=True)
    return read_csv_with_schema(df.sparkSession, indicator.path(output_dir), df.schema)


def process_all(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Compute and write all five processed files from the raw tables."""

    def process_indicator(indicator: Indicator) -> None:
        write_processed(
            indicator,
            indicator.compute(*(raw_tables[dataset] for dataset in indicator.datasets)),
            output_dir,
        )

    run_concurrently(spark, INDICATORS, process_indicator)


def read_all_raw(
    spark: SparkSession, data_dir: str, splittable: bool = False
) -> dict[str, DataFrame]:
    """Read every raw dataset, failing on a missing file or column before anything is written."""
    tables = run_concurrently(
        spark,
        DATASET_FIELDS,
        lambda dataset: read_raw(spark, data_dir, dataset, splittable),
    )
    return dict(zip(DATASET_FIELDS, tables))


def process_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Run the full transform stage, then read back and summarize the five processed files.

    With `splittable`, each raw CSV file is split across tasks, and a multiline record fails the job.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    process_all(spark, read_all_raw(spark, data_dir, splittable), output_dir)

    def summarize_output(indicator: Indicator) -> DataFrame:
        df = read_csv(spark, indicator.path(output_dir))
        return df.agg(
            F.lit(indicator.file_name).alias("file_name"),
            F.lit(",".join(df.columns)).alias("header"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(F.col(indicator.measure).cast("double"))).alias(
                "measure_sum"
            ),
        )

    return union_batches(run_concurrently(spark, INDICATORS, summarize_output))


def tree_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the tree count and trees per square kilometre for every district."""
    return _run_indicator(TREE_DENSITY, spark, data_dir, output_dir)


def green_space_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the projected green area of every district."""
    return _run_indicator(GREEN_SPACES, spark, data_dir, output_dir)


def air_quality_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the weighted air-quality index and its band from each year's day counts."""
    return _run_indicator(AIR_QUALITY, spark, data_dir, output_dir)


def cooling_space_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the cooling spaces in every district."""
    return _run_indicator(COOLING_SPACES, spark, data_dir, output_dir)


def district_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the district dimension table: code, name, declared area and boundary."""
    return _run_indicator(DISTRICTS, spark, data_dir, output_dir)


def _run_indicator(
    indicator: Indicator, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return write_processed(
        indicator,
        compute(indicator, spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )

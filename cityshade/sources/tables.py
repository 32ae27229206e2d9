"""Readers for input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from cityshade.schemas import TABLE_SCHEMAS, to_ddl
from cityshade.workspace import glob_paths

# Maximum input size per micro-batch, so that a backlog is processed in restartable steps.
BYTES_PER_BATCH = 256 << 30


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in `data_dir`."""
    return bool(glob_paths(spark, f"{data_dir}/{table}.parquet"))


def read_table(
    spark: SparkSession, data_dir: str, table: str, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if `declared` is false."""
    reader = spark.read.schema(to_ddl(TABLE_SCHEMAS[table])) if declared else spark.read
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from one folder."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # Spark streams from a single file only if the path is a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")

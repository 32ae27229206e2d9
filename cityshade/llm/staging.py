"""Truncate lineage by staging DataFrames in the cluster's shared storage, where they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cityshade.workspace import new_folder_path, resolve_hadoop_path, setting

Materialiser = Callable[[DataFrame], DataFrame]

# Small row groups limit how much data writers buffer and readers decode at once, even for large rows.
ROW_GROUP_BYTES = 8 << 20


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as a Parquet table that is deleted when the application exits."""
    folder = new_folder_path(rows.sparkSession, "kept")
    file_system, path = resolve_hadoop_path(rows.sparkSession, folder)
    table = _write(rows, folder)
    file_system.deleteOnExit(path)
    return table


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like `materialise` that writes to a temporary folder, deleted when the context exits."""
    folder = new_folder_path(spark, "scratch")
    table_ids = count()
    file_system, path = resolve_hadoop_path(spark, folder)
    try:
        yield lambda rows: _write(rows, f"{folder}/{next(table_ids)}")
    finally:
        file_system.delete(path, True)


def _write(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files are never read after the write, so clean them up immediately to free disk space.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)

"""Helpers for the document schema that operators expect: a bigint `doc_id`, a `text`, and any extra columns.

Extra columns pass through, unless an operator's output column of the same name overwrites them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# `revision` is a hash of the text. It distinguishes rows with the same id but different texts.
ROW_KEY = ["doc_id", "revision"]

ARROW_BATCH_BYTES = 4 << 20


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    name = f"_{base_name}"
    return unused_column_name(df, name) if name in map(str.lower, df.columns) else name


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` and `text` of each row with a non-null id."""
    docs_with_id = documents.where(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("revision"), "text"
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` (unique per `ROW_KEY`) and add `build_columns(result)`. `result` is null if unmatched."""
    temp_col = unused_column_name(documents, "finding")
    result = F.col(temp_col)
    join_condition = [
        F.col("doc_id") == result["doc_id"],
        F.hash("text") == result["revision"],
    ]
    # Force a sort-merge join: results are about 20x larger in memory than on disk, so Spark may wrongly broadcast them.
    joined = documents.join(
        results.select(F.struct("*").alias(temp_col)).hint("merge"),
        join_condition,
        "left",
    )
    return joined.withColumns(build_columns(result)).drop(temp_col)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unused_column_name(df, "record")
    nested = df.withColumn(temp_col, struct_col)
    return nested.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in nested.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes. This affects memory use, not results.

    The session setting is not restored, because Spark reads it only when a returned DataFrame is evaluated.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))

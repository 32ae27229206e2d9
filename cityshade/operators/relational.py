"""General-purpose DataFrame helpers that are robust to key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cityshade.schemas import to_ddl


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    After a plain `withColumn`, Catalyst inlines the expression into every filter on the column. Wrapping it in a
    generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column using `with_column_evaluated_once` and drop rows where it is null."""
    return with_column_evaluated_once(df, name, expr).where(F.isnotnull(name))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Using an aggregation reduces hot keys before the shuffle and also supports streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max_by(F.struct(*order_by, *other_cols), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(max_row.alias("winner"))
        .select(*keys, "winner.*")
        .select(*df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so no task receives a whole group. For `n`
    above 1000, raise `spark.sql.optimizer.windowGroupLimitThreshold` to match.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def with_global_mean(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the global mean of `value_col` to every row without shuffling the data to a single partition."""
    return df.withColumn(output_col, df.agg(F.avg(value_col)).scalar())


def only_positive(df: DataFrame, *value_cols: str) -> DataFrame:
    """Keep rows where all `value_cols` are greater than 0."""
    return reduce(lambda acc, name: acc.where(F.col(name) > 0), value_cols, df)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a list of columns, raising `ValueError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this needs no Python workers."""
    row_array = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{to_ddl(schema)}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(row_array.cast(f"array<struct<{to_ddl(schema)}>>"))
    )

"""Skew-resistant joins and aggregations for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.llm.documents import unused_column_name
from cityshade.llm.staging import Materialiser

ROWS_PER_SALT = 500

# Maximum number of keys to salt. Any key outside the top 10,000 holds less than 0.01% of the rows.
HOT_KEY_COUNT = 10_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    key_row_count: Column,
    spread_by: Sequence[str | Column],
) -> DataFrame:
    """Inner join `df` to `table` on `key`, salting hot keys to reduce skew.

    `key_row_count` is evaluated on `table` and gives the number of rows in `df` with that key. Rows of `df` with a
    hot key are salted by a hash of `spread_by`, and only the hot-key rows of `table` are replicated.
    """
    salt_col = unused_column_name(df, "salt")
    num_salts_col = unused_column_name(df, "salts")
    target_salts = F.least(
        F.ceil(key_row_count / ROWS_PER_SALT), F.lit(4 * shuffle_partitions(df))
    ).cast("int")
    skewed_keys_df = (
        table.where(key_row_count > ROWS_PER_SALT)
        .groupBy(key)
        .agg(F.max(target_salts).alias(num_salts_col))
    )
    hot_keys_df = F.broadcast(
        skewed_keys_df.orderBy(F.desc(num_salts_col), key).limit(HOT_KEY_COUNT)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        salt_col, F.pmod(F.hash(*spread_by), num_salts)
    )
    replicated_df = table.join(hot_keys_df, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col), [key, salt_col])
        .drop(salt_col)
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    materialiser: Materialiser,
    having: str,
    **aggregates: Column,
) -> DataFrame:
    """Keep rows whose group satisfies `having`, adding the group's row count (`population`) and `aggregates`.

    Unlike a window function, this never moves a whole group into one task. `df` is read twice, so it should be
    materialised first.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    totals_df = materialiser(
        df.groupBy(key).agg(F.count("*").alias("population"), *agg_exprs).where(having)
    )
    return salted_join(df, totals_df, key, F.col("population"), spread_by)


def assign_tiles(
    df: DataFrame,
    key: str,
    spread_by: str,
    materialiser: Materialiser,
    tile_weight: int,
) -> DataFrame:
    """Replicate rows across `tile` IDs so that each pair from opposite sides of a group shares exactly one tile.

    `df` must have a boolean `is_resident`, which identifies the side, and a `weight`. Each side of a tile has a total
    weight of roughly `tile_weight` or less, so a large group is split into many tasks. Groups missing either side
    are dropped.
    """
    is_resident = F.col("is_resident")
    weight = F.col("weight")
    with_block_counts_df = with_group_totals(
        df,
        key,
        [spread_by],
        materialiser,
        having="resident_blocks > 0 AND visitor_blocks > 0",
        resident_blocks=F.ceil(F.sum(F.when(is_resident, weight)) / tile_weight),
        visitor_blocks=F.ceil(F.sum(F.when(~is_resident, weight)) / tile_weight),
    )
    grid_height = F.col("resident_blocks")
    grid_width = F.col("visitor_blocks")
    block_index = F.pmod(
        F.xxhash64(spread_by), F.when(is_resident, grid_height).otherwise(grid_width)
    )
    row_tile_ids = F.sequence(
        block_index * grid_width, block_index * grid_width + grid_width - 1
    )
    column_tile_ids = F.sequence(block_index, grid_height * grid_width - 1, grid_width)
    tile_ids = F.when(is_resident, row_tile_ids).otherwise(column_tile_ids)
    return with_block_counts_df.select(*df.columns, F.explode(tile_ids).alias("tile"))

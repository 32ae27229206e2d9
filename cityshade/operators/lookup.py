"""Joining many rows to a table of unknown size when a few keys may hold most of those rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cityshade.workspace import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1_000_000

# A key that is not among this many heaviest holds less than a ten-thousandth of the rows.
HOT_KEY_COUNT = 10_000

_WORD_BYTES = 8


class LookupTable:
    """A table that is computed and measured once, and then joined in the way that suits its size.

    Up to `BROADCAST_BYTES` it is broadcast. Beyond that both sides are shuffled, and the rows of each hot key are
    salted over as many tasks as they need. Only the lookup rows of hot keys are copied.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.keys = list(keys)
        self.table = materialize(table)
        row_bytes = sum(
            _estimate_bytes(F.col(field.name), field.dataType) for field in table.schema
        )
        size = self.table.agg(F.zeroifnull(F.sum(F.lit(row_bytes)))).first()[0]
        self.is_empty = size == 0
        self.is_small = size <= BROADCAST_BYTES

    def attach(
        self,
        rows: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join `rows`, as the left side, to the table on its keys and an optional further condition.

        `spread_by` names columns that tell the rows of one key apart.
        """
        if self.is_small:
            return _join(rows, F.broadcast(self.table), self.keys, how, where)

        # This stays part of the same query, so that it shares the shuffles that produce `rows`.
        hot_keys = F.broadcast(
            rows.groupBy(*self.keys)
            .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
            .where("_salts > 1")
            .orderBy(F.desc("_salts"), *self.keys)
            .limit(HOT_KEY_COUNT)
            .select(F.struct(*self.keys).alias("_hot_key"), "_salts")
        )
        salts = F.coalesce("_salts", F.lit(1))

        def salted(side: DataFrame, salt: Column) -> DataFrame:
            # Keys are compared as structs so that null, a common hot key, is salted too.
            marked = side.join(
                hot_keys, F.struct(*self.keys) == F.col("_hot_key"), "left"
            )
            return marked.withColumn("_salt", salt).drop("_hot_key", "_salts")

        dealt = salted(rows, F.pmod(F.xxhash64(*spread_by), salts))
        copied = salted(self.table, F.explode(F.sequence(F.lit(0), salts - 1)))
        return _join(
            dealt, copied.hint("merge"), [*self.keys, "_salt"], how, where
        ).drop("_salt")


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    renamed = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(other) for key, other in renamed.items()] + (
        [] if where is None else [where]
    )
    return rows.join(table.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """About what a value takes in memory; a plain number if that follows from its type."""
    if isinstance(data_type, (StringType, BinaryType)):
        return _WORD_BYTES + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return _WORD_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        content = F.aggregate(
            value,
            F.lit(0),
            lambda total, member: total
            + _estimate_bytes(member, data_type.elementType),
        )
        return _WORD_BYTES + F.zeroifnull(content)
    return _WORD_BYTES

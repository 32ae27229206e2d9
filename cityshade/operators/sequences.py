"""Per-key running aggregates for skewed data, where a key may have too many rows for one task.

A plain window sends all rows of a key to one task. Here the data is range-partitioned into balanced slices. Windows
run within each slice, and the results are combined with the key's partial aggregates from other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.workspace import materialize

_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate over preceding or following rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows. Acts as `lag` for a struct that starts with the ordering columns."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        F.asc,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `key` and ordered by the `order` columns, which must be unique within a key."""

    sliced: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Range-partition `df` into slices and materialize it, since recomputation could change the boundaries."""
        sliced = df.repartitionByRange(key, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(sliced), key, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal slice ID."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "Sequences":
        """Filter rows by `condition`. Subsequent running aggregates use only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add a running aggregate column for each keyword argument."""
        partition_cols = [self.key, _SLICE]
        carry_cols = {name: f"_far_{name}" for name in aggregates}
        slice_aggregates = self.sliced.groupBy(*partition_cols).agg(
            *(
                spec.aggregate(spec.value).alias(carry_cols[name])
                for name, spec in aggregates.items()
            )
        )
        # Only a slice's first and last keys can span other slices, so this has at most two rows per slice.
        carry_df = slice_aggregates.withColumns(
            {
                carry_cols[name]: _aggregate_preceding(
                    spec, F.col(carry_cols[name]), [self.key], [_SLICE]
                )
                for name, spec in aggregates.items()
            }
        ).dropna(how="all", subset=list(carry_cols.values()))
        running_exprs = {
            name: spec.combine(
                _aggregate_preceding(spec, spec.value, partition_cols, self.order),
                F.col(carry_cols[name]),
            )
            for name, spec in aggregates.items()
        }
        joined_df = self.sliced.join(F.broadcast(carry_df), partition_cols, "left")
        return replace(
            self, sliced=joined_df.withColumns(running_exprs).drop(*carry_cols.values())
        )


def _aggregate_preceding(
    spec: RunningAggregate,
    value: Column,
    partition_cols: Sequence[str],
    order_by: Sequence[str],
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*map(spec.direction, order_by))
    return spec.aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

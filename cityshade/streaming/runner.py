"""Write streams to versioned tables with exactly-once semantics.

Spark replays an unfinished micro-batch from the checkpoint with the same ID and rows. Each batch reads the table
versions prior to its ID and writes with its ID as the version, so replays are idempotent.

These streams use no watermark, because corrections must be applied however late they arrive. State is one small row
per key, and the session is configured to store it in RocksDB rather than on the heap.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityshade.sinks.versioned import VersionedTable
from cityshade.workspace import materialize


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` on each micro-batch and checkpoints under `folder`.

    `every` is the trigger interval, such as `"1 minute"`. If omitted, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def upsert_with_retractions(
    table: VersionedTable, changes_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the changed rows and return them with `sign` 1, plus retractions of the replaced rows with `sign` -1."""
    upserted_df = table.upsert(changes_df, batch_id).withColumn("sign", F.lit(1))
    if not table.exists(before=batch_id):
        return upserted_df
    return upserted_df.unionByName(
        table.read(before=batch_id, matching=upserted_df).withColumn("sign", F.lit(-1))
    )


def compute_updated_totals(
    table: VersionedTable, deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the keys in `deltas_df` by adding its non-key columns to the previous totals."""
    if not table.exists(before=batch_id):
        return deltas_df
    # Materialize the deltas because they are used twice, and a stateful batch must be evaluated only once.
    deltas_df = materialize(deltas_df)
    previous_totals_df = table.read(before=batch_id, matching=deltas_df).select(
        *deltas_df.columns
    )
    sum_exprs = (
        F.sum(name).cast(sql_type).alias(name)
        for name, sql_type in deltas_df.dtypes
        if name not in table.keys
    )
    return deltas_df.union(previous_totals_df).groupBy(*table.keys).agg(*sum_exprs)

"""Connected components for graphs whose edges mostly connect nodes with nearby IDs, as in spatial data.

Each task computes the components of its own partition of the edges. A node that appears in several partitions connects
their local components, and those connections form a much smaller graph for the next pass. The number of passes does
not depend on the graph's diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.operators.lookup import LookupTable
from cityshade.workspace import materialize, portable

# Edges are partitioned by their smaller node ID, ignoring this many low bits. Each further pass ignores more bits.
INITIAL_BLOCK_BITS = 16
BITS_PER_PASS = 6

# Limit on the number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, block_bits: int = INITIAL_BLOCK_BITS
) -> DataFrame:
    """Label each `node` in the bigint edge list (`a`, `b`) with the smallest node ID connected to it, as `component`."""
    # Sorting keeps the chunks, and therefore a task's output, deterministic across task retries.
    partitioned_edges = (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .repartition(F.shiftright("a", min(block_bits, 63)))
        .sortWithinPartitions("a", "b")
    )
    # A node has at most one root for each chunk that contains it.
    local_components = materialize(
        partitioned_edges.mapInArrow(
            _label_components_in_chunks, "node bigint, root bigint"
        )
        .groupBy("node")
        .agg(F.min("root").alias("component"), F.collect_set("root").alias("roots"))
    )
    labels = local_components.select("node", "component")
    root_edges = local_components.selectExpr(
        "component AS a", "explode(array_remove(roots, component)) AS b"
    )
    if root_edges.isEmpty():
        return labels
    merged = connected_components(root_edges.distinct(), block_bits + BITS_PER_PASS)
    return relabel_nodes(
        labels.toDF("member", "root"), "root", LookupTable(merged, "node"), "member"
    ).toDF(*labels.columns)


def relabel_nodes(
    df: DataFrame, column: str, components: LookupTable, salt_column: str
) -> DataFrame:
    """Replace the node IDs in `column` with their component IDs. An isolated node is its own component."""
    joined = components.attach(
        df.withColumn("node", F.col(column)), [salt_column], "left"
    )
    return joined.withColumn(column, F.coalesce("component", column)).select(
        *df.columns
    )


@portable
def _label_components_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        edge_count += batch.num_rows
        if edge_count >= EDGES_PER_CHUNK:
            yield _union_find(np.hstack(chunk))
            chunk, edge_count = [], 0
    if chunk:
        yield _union_find(np.hstack(chunk))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Union each root with its smallest adjacent root and compress paths, until no edge connects two trees."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})

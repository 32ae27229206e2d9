"""Connected components of a graph with arbitrary node ids, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.llm.staging import Materialiser
from cityshade.operators.components import relabel_nodes
from cityshade.operators.lookup import LookupTable


def find_connected_components(edges: DataFrame, store: Materialiser) -> LookupTable:
    """Map each non-root `node` in the edges (`a`, `b`) to its `component`, the lowest node id it is connected to.

    Each node is hooked to its lowest neighbour, the resulting trees are flattened, and the edges between trees form
    the contracted graph for the next pass. Every two passes at least halve the number of nodes.
    """
    parents = edges.groupBy(F.greatest("a", "b").alias("node")).agg(
        F.min(F.least("a", "b")).alias("component")
    )
    forest = LookupTable(store(parents), "node")
    while not forest.attach(
        forest.table.toDF("member", "node"), ["member"], "semi"
    ).isEmpty():
        forest = LookupTable(_propagate_roots(forest, forest), "node")
    cross_edges = relabel_nodes(
        relabel_nodes(edges, "a", forest, "b"), "b", forest, "a"
    ).where("a <> b")
    if cross_edges.isEmpty():
        return forest
    root_components = find_connected_components(store(cross_edges.distinct()), store)
    return LookupTable(
        _propagate_roots(forest, root_components).union(root_components.table), "node"
    )


def _propagate_roots(forest: LookupTable, root_mapping: LookupTable) -> DataFrame:
    return relabel_nodes(
        forest.table.toDF("member", "root"), "root", root_mapping, "member"
    ).toDF("node", "component")

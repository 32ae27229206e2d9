"""Approximate nearest neighbour search by inner product, using a few stable random projections (Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance. Under m
Gaussian projections, a squared distance is multiplied by a chi-square variable with m degrees of freedom. The search
therefore verifies candidates in order of projected distance, and stops once the chi-square distribution indicates that
any better neighbour would probably have been found already.

The projections are indexed by a single kd-tree. Its top levels partition the table into cells, and each task builds
the subtree for its cell. A query searches its own cell first, then any other cells within its search radius.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityshade.llm.documents import limit_arrow_batch_size
from cityshade.llm.kd_tree import KdTree
from cityshade.llm.skew import assign_tiles
from cityshade.llm.staging import Materialiser, materialise, scratch
from cityshade.llm.words import to_list_array, concat_ranges

CELL_ROWS = 8192
LEAF_ROWS = 128

# Queries are routed in blocks sized to produce up to about this many (query, cell) pairs.
VISITS_PER_BLOCK = 1 << 14

# Cost of a query to a task, relative to the cost of an indexed vector.
QUERY_WEIGHT = 16

_ROUTED_SCHEMA = "cell bigint, is_resident boolean, weight int, id bigint, vector array<double>, floor double"
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, found array<struct<vec_id: bigint, score: double>>, floor double"
)


class Projection(NamedTuple):
    """A Gaussian projection `matrix`, the sphere's `radius`, and the chi-square `quantile` for early termination."""

    matrix: np.ndarray
    radius: float
    quantile: float

    def dense(self, list_array: pa.Array) -> np.ndarray:
        """Convert an Arrow list array to a matrix with one vector per row, zero-padding short vectors."""
        vectors = np.zeros((len(list_array), len(self.matrix) - 1))
        lengths = list_array.value_lengths().to_numpy()
        vectors.flat[
            concat_ranges(np.arange(len(list_array)) * vectors.shape[1], lengths)
        ] = list_array.flatten().to_numpy()
        return vectors

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Map candidate vectors onto the unit sphere using a common scale factor, then project them."""
        scaled = vectors / self.radius
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
            )
            @ self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise query vectors to unit length, then project them."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's squared search radius in projected space for scores of at least `min_scores`."""
        cosines = min_scores / (self.radius * np.linalg.norm(queries, axis=1))
        # The epsilon lets identical vectors match despite rounding error in their zero distance.
        return (2 - 2 * cosines + 1e-12) * self.quantile


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    projections: int = 12,
    max_sample: int = 1 << 17,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    The result has `query_id`, a one-based `rank`, `vec_id` and the exact inner product `score`.

    Both inputs must have `vec_id` and `embedding`. A query never matches its own id, and ties go to the smaller id.
    Each true neighbour is found with probability at least `confidence`. Every vector is indexed; only the cell
    boundaries are fitted on a sample, of at most `max_sample` projected vectors.

    Rows are skipped if their id is null, or their vector is null, zero, has null or non-finite components, or has a
    squared norm that a double cannot represent. Short vectors are zero-padded. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and the confidence between 0 and 1.")
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    with scratch(spark) as store:
        vectors, queries = store(_prepare_vectors(vectors)), store(
            _prepare_vectors(queries)
        )
        num_rows, radius = vectors.agg(F.count("*"), F.max("norm")).first()
        dimensions = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1
        matrix = np.random.default_rng(seed).standard_normal(
            (dimensions + 1, projections)
        )
        projection = Projection(
            matrix, radius or 1.0, chi_square_quantile(confidence, projections)
        )
        broadcast_tree = spark.sparkContext.broadcast(
            tuple(_fit_cell_tree(vectors, num_rows, projection, max_sample))
        )

        @F.arrow_udf("bigint")
        def assign_cell(list_array: pa.Array) -> pa.Array:
            return pa.array(
                KdTree(*broadcast_tree.value).leaf_of(
                    projection.of_candidates(projection.dense(list_array))
                )
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _route_to_cells(batches, KdTree(*broadcast_tree.value), projection)

        cell_vectors = store(
            vectors.select(assign_cell("vector").alias("cell"), "id", "vector")
        )
        candidates = cell_vectors.selectExpr(
            "cell", "true", "1", "id", "vector", "double(NULL)"
        )
        own_cell_queries = queries.select("id", "vector").mapInArrow(
            route_queries, _ROUTED_SCHEMA
        )
        own_cell_results = store(
            _search_tiles(own_cell_queries.union(candidates), projection, k, store)
        )
        min_scores = own_cell_results.groupBy(F.col("query_id").alias("id")).agg(
            F.max("floor").alias("floor")
        )
        other_cell_queries = (
            queries.join(min_scores, "id", "left")
            .select("id", "vector", "floor")
            .mapInArrow(route_queries, _ROUTED_SCHEMA)
        )
        results = own_cell_results.union(
            _search_tiles(other_cell_queries.union(candidates), projection, k, store)
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
            .alias("rank")
        )
        ranked = results.select("query_id", F.inline("found")).select(
            "query_id", rank, "vec_id", "score"
        )
        return materialise(ranked.where(F.col("rank") <= k))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert the chi-square CDF by bisection, using the power series of the incomplete gamma function."""
    shape = degrees_of_freedom / 2
    low = 0.0
    high = 4.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        powers = (shape + term for term in range(int(middle) + 100))
        cdf = sum(
            math.exp(power * math.log(middle / 2) - middle / 2 - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    with_norms = df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        vector.alias("vector"),
        norm.alias("norm"),
    )
    valid_vectors = with_norms.where(
        F.col("id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.max(F.struct("vector", "norm")).alias("row"))
        .select("id", "row.*")
    )


def _fit_cell_tree(
    vectors: DataFrame, num_rows: int, projection: Projection, max_sample: int
) -> KdTree:
    @F.arrow_udf("array<double>")
    def project_vectors(list_array: pa.Array) -> pa.Array:
        points = projection.of_candidates(projection.dense(list_array))
        return to_list_array(points.ravel(), np.full(*points.shape))

    depth = _tree_depth(num_rows, CELL_ROWS)
    sample_size = min(max_sample, 64 << depth)
    sampled_vectors = vectors.where(
        F.pmod(F.xxhash64("id"), F.lit(max(1, num_rows // sample_size))) == 0
    )
    sample = (
        sampled_vectors.select("id", project_vectors("vector").alias("point"))
        .orderBy(F.hash("id"), "id")
        .limit(sample_size)
        .toArrow()
    )
    points = (
        sample["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, projection.matrix.shape[1])
    )
    return KdTree.fit(points, depth)[0]


def _tree_depth(num_rows: int, leaf_size: int) -> int:
    return (max(num_rows - 1, 0) // leaf_size).bit_length()


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], cell_tree: KdTree, projection: Projection
) -> Iterator[pa.RecordBatch]:
    """Route each query to its own cell or, given a `floor` from that cell, to all other cells in its search radius."""
    block_size = max(1, VISITS_PER_BLOCK // cell_tree.leaves)
    for block in (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        vectors = projection.dense(block["vector"])
        points = projection.of_queries(vectors)
        rows = np.arange(len(block))
        cell_ids = cell_tree.leaf_of(points)
        min_scores = np.full(len(block), -np.inf)
        if "floor" in block.column_names:
            min_scores = block["floor"].fill_null(-np.inf).to_numpy()
            rows, nearby_cells, _ = cell_tree.within(
                points, projection.reach(vectors, min_scores)
            )
            rows, cell_ids = (
                rows[nearby_cells != cell_ids[rows]],
                nearby_cells[nearby_cells != cell_ids[rows]],
            )
        tiling_columns = {
            "is_resident": np.zeros(len(rows), bool),
            "weight": np.full(len(rows), QUERY_WEIGHT, np.int32),
        }
        query_columns = {
            "id": block["id"].take(rows),
            "vector": block["vector"].take(rows),
            "floor": min_scores[rows],
        }
        yield pa.record_batch({"cell": cell_ids} | tiling_columns | query_columns)


def _search_tiles(
    routed_rows: DataFrame, projection: Projection, k: int, store: Materialiser
) -> DataFrame:
    """Return the neighbours `found` per query and tile, and a lower bound (`floor`) on the query's final k-th score."""

    def search_tile(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by("id").combine_chunks().to_batches()[0]
        is_candidate = rows["is_resident"].to_numpy(zero_copy_only=False)
        return pa.table(
            _CellIndex(rows.filter(is_candidate), projection).search(
                rows.filter(~is_candidate), k
            )
        )

    return (
        assign_tiles(routed_rows, "cell", "id", store, 2 * CELL_ROWS)
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
    )


class _CellIndex:
    """A tile's vectors, sorted by id and indexed by a kd-tree over their projections."""

    def __init__(self, rows: pa.RecordBatch, projection: Projection):
        self.projection = projection
        self.ids = rows["id"].to_numpy()
        self.vectors = projection.dense(rows["vector"])
        self.points = projection.of_candidates(self.vectors)
        self.tree, self.leaves = KdTree.fit(
            self.points, _tree_depth(len(rows), LEAF_ROWS)
        )

    def search(self, query_batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Find each query's top `k` neighbours, scanning leaves nearest first until none is in its search radius."""
        query_ids = query_batch["id"].to_numpy()
        queries = self.projection.dense(query_batch["vector"])
        points = self.projection.of_queries(queries)
        min_scores = query_batch["floor"].to_numpy()
        leaf_distances = self.tree.within(points, np.full(len(queries), np.inf))[
            2
        ].reshape(len(queries), -1)
        top_idx = np.full((len(queries), k), -1)
        top_scores = np.full((len(queries), k), -np.inf)
        # Augment both sides with two columns so that one matrix product gives all squared distances.
        squared_norms = np.square(self.points).sum(axis=1)
        augmented_candidates = np.column_stack(
            [-2 * self.points, squared_norms, np.ones(len(squared_norms))]
        )
        augmented_queries = np.column_stack(
            [points, np.ones(len(points)), np.square(points).sum(axis=1)]
        )
        leaf_matrices = [
            (augmented_candidates[members].T, self.vectors[members].T)
            for members in self.leaves
        ]
        tolerance = 1e-12 * self.projection.radius * np.linalg.norm(queries, axis=1)
        for leaves, distances in zip(
            np.argsort(leaf_distances).T, np.sort(leaf_distances).T
        ):
            squared_radii = self.projection.reach(queries, min_scores)
            hits = []
            active = np.flatnonzero(distances <= squared_radii)
            if not len(active):
                break
            for leaf in np.unique(leaves[active]):
                query_idx, (projected, vectors) = (
                    active[leaves[active] == leaf],
                    leaf_matrices[leaf],
                )
                in_radius = (
                    augmented_queries[query_idx] @ projected
                    <= squared_radii[query_idx, None]
                )
                meets_min_score = (
                    queries[query_idx] @ vectors
                    >= (min_scores[query_idx] - tolerance[query_idx])[:, None]
                )
                rows, columns = np.nonzero(in_radius & meets_min_score)
                hits.append((query_idx[rows], self.leaves[leaf][columns]))
            query_idx, candidate_idx = map(np.concatenate, zip(*hits))
            query_idx, candidate_idx = (
                idx[self.ids[candidate_idx] != query_ids[query_idx]]
                for idx in (query_idx, candidate_idx)
            )
            _merge(
                top_idx,
                top_scores,
                query_idx,
                candidate_idx,
                self._scores(queries, query_idx, candidate_idx),
            )
            min_scores = np.maximum(min_scores, top_scores[:, -1])
        neighbours = pa.StructArray.from_arrays(
            [self.ids[top_idx[top_idx >= 0]], top_scores[top_idx >= 0]],
            ["vec_id", "score"],
        )
        return pa.record_batch(
            {
                "query_id": query_ids,
                "found": to_list_array(neighbours, (top_idx >= 0).sum(axis=1)),
                "floor": min_scores,
            }
        )

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each (query, candidate) pair.

        Rounding in a matrix product depends on position, so pairs are scored individually to give identical vectors
        identical scores.
        """
        chunks = (
            slice(start, start + LEAF_ROWS)
            for start in range(0, len(candidate_idx) + 1, LEAF_ROWS)
        )
        return np.concatenate(
            [
                np.einsum(
                    "pd,pd->p",
                    queries[query_idx[chunk]],
                    self.vectors[candidate_idx[chunk]],
                )
                for chunk in chunks
            ]
        )


def _merge(
    top_idx: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge newly scored candidates into each query's top-k indices and scores, in place."""
    changed = np.unique(query_idx)
    k = top_idx.shape[1]
    query_idx = np.append(np.repeat(changed, k), query_idx)
    candidate_idx = np.append(top_idx[changed], candidate_idx)
    scores = np.append(top_scores[changed], scores)
    order = np.lexsort((candidate_idx, -scores, query_idx))
    selected = order[np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)]
    top_idx[changed], top_scores[changed] = candidate_idx[selected], scores[selected]

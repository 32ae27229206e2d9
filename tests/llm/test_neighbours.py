import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cityshade.llm import jobs, neighbours
from cityshade.llm.kd_tree import KdTree
from cityshade.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.llm import corpus


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table)


def group_by_query(result):
    matches_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        matches_by_query[query_id].append((vec_id, score))
        assert rank == len(matches_by_query[query_id])
    return matches_by_query


def recall(matches_by_query, vectors):
    """Check scores and ordering, and return recall@20 against brute force. Vector IDs must equal their indices."""
    vectors, hits = np.array(vectors, np.float64), 0
    assert set(matches_by_query) == set(range(0, len(vectors), 20))
    for query_id, matches in matches_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        ids = [vec_id for vec_id, _ in matches]
        assert len(set(ids)) == 20 and matches == sorted(
            matches, key=lambda pair: (-pair[1], pair[0])
        )
        assert [score for _, score in matches] == pytest.approx(scores[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    return hits / (20 * len(matches_by_query))


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 2, 1.386)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_prunes_distant_leaves_without_missing_neighbours():
    points = np.random.default_rng(0).random((2000, 3))
    tree, _ = KdTree.fit(points, 6)
    rows, leaves, _ = tree.within(points[:50], np.full(50, 0.01))
    pairs = np.argwhere(np.square(points[:50, None] - points).sum(axis=2) <= 0.01)
    assert (
        set(zip(pairs[:, 0], tree.leaf_of(points)[pairs[:, 1]]))
        <= set(zip(rows, leaves))
        and len(rows) < 50 * 16
    )


def test_recall_across_many_cells_with_varying_norms_and_duplicate_vectors(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 200)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=3000)] + 0.5 * rng.normal(
        size=(3000, 24)
    )
    vectors = (vectors * rng.uniform(0.5, 1.5, (3000, 1))).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    df = embeddings(spark, list(enumerate(vectors)))
    matches_by_query = group_by_query(
        nearest_neighbours(df, df.where("vec_id % 20 = 0"))
    )
    assert recall(matches_by_query, vectors) >= 0.95
    assert [vec_id for vec_id, _ in matches_by_query[0]] == list(range(3, 63, 3))


def test_edge_case_rows(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [2]),
        (3, [-1, 0, 7]),
        (3, [-4, 0]),
        (None, [9, 9]),
        (4, None),
    ]
    rows += [
        (5, []),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (9, [math.inf, 1]),
    ]
    df = corpus.with_colliding_columns(embeddings(spark, rows))
    matches_by_query = group_by_query(
        nearest_neighbours(df, df.where("vec_id NOT IN (1, 2, 3)"))
    )
    assert matches_by_query == {0: [(1, 2.0), (2, 2.0), (3, -1.0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_tables_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, [(0, [1.0])])
        ).collect()
        == []
    )


def test_job_meets_recall_threshold(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    assert (
        recall(
            group_by_query(jobs.vector_search(spark, str(data_root / "sf0.1"))),
            table["embedding"].to_pylist(),
        )
        >= 0.95
    )

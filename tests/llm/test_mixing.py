import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cityshade.llm import jobs
from cityshade.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm import corpus

WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_near_targets(rows):
    for group in group_by_source(rows).values():
        sizes = [row.size for row in group]
        copies = [row.copies for row in group]
        assert group[0].source_size == sum(sizes) and max(copies) <= min(
            3, min(copies) + 1
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - group[0].target)
            <= max(sizes) / 2 + 1e-6
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, as_if_large):
    # Weights in code-point order: B=5, a=2, b=1, é=5, null=2. "B" is capped first; its excess pushes "a" to its cap.
    rows = [
        (1, "w " * 10, "B"),
        (2, "w\n" * 120, "a"),
        (3, None, "é"),
        (4, "", "é"),
        (None, "w w", "b"),
    ]
    rows += [(5, "w " * 4, "b")] * 2 + [(10 + i, "w " * 10, "b") for i in range(36)]
    rows += [(100 + i, "w\t" * 10, None) for i in range(50)]
    documents = corpus.documents(
        spark, [row[:2] for row in rows], source=[row[2] for row in rows]
    )
    documents = corpus.with_colliding_columns(documents).withColumn(
        "size", F.lit("replaced")
    )
    result = plan_mix(documents, assign_cyclic_weights(documents, (5, 2, 1))).collect()
    targets = {
        source: group[0].target for source, group in group_by_source(result).items()
    }
    assert len(result) == len(rows)
    assert targets == pytest.approx(
        {"B": 30, "a": 360, "b": 610 / 3, "é": 0, None: 1220 / 3}
    )
    assert_near_targets(result)
    corpus.assert_colliding_columns_preserved(result)


def test_refined_thresholds_give_nested_samples_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, "w " * rng.randint(0, 9)) for doc_id in range(30_000)]
    documents = corpus.documents(
        spark, rows, source=rng.choices("ab", [9, 1], k=len(rows))
    )
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    small, large = (
        sorted(plan_mix(documents, weights, fraction).collect())
        for fraction in (0.5, 0.52)
    )
    assert_near_targets(small)
    assert (
        all(
            small_row.copies <= large_row.copies
            for small_row, large_row in zip(small, large)
        )
        and small != large
    )
    assert sorted(plan_mix(documents.repartition(5), weights, 0.5).collect()) == small


def test_mix_upsamples_rows_and_excludes_sources_without_positive_weight(spark):
    rows = [
        (1, corpus.long_text(0, 50_000)),
        (2, corpus.long_text(1, 50_000)),
        (3, "some more"),
    ]
    documents = corpus.with_colliding_columns(
        corpus.documents(spark, rows, source=["a", "unlisted", "b"])
    )
    mixed = mix_documents(
        documents,
        spark.createDataFrame(
            [("a", 1.0), ("b", -1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
        ),
    )
    result = mixed.collect()
    assert mixed.columns == [*documents.columns, "epoch"]
    assert Counter((row.doc_id, row.text, row.epoch) for row in result) == Counter(
        [(*rows[0], 0), (*rows[0], 1)]
    )
    corpus.assert_colliding_columns_preserved(result)


def test_empty_table(spark):
    documents = corpus.documents(spark, [], source=[])
    assert (
        mix_documents(documents, assign_cyclic_weights(documents, (5, 2, 1))).collect()
        == []
    )


def test_job_allocates_word_budget_by_weight(spark, corpus_dir):
    result = jobs.source_mix(spark, corpus_dir).collect()
    sources = [group[0] for _, group in sorted(group_by_source(result).items())]
    weights = [(5, 2, 1)[rank % 3] for rank in range(len(sources))]
    budget = sum(row.size for row in result)
    assert [source.target for source in sources] == pytest.approx(
        [budget * weight / sum(weights) for weight in weights]
    )
    assert all(row.taken == row.size * row.copies for row in result)
    assert_near_targets(result)

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cityshade.llm import jobs
from cityshade.llm.quality import (
    VARIANCE_FLOOR,
    fit_quality_model,
    remove_low_quality,
    score_quality,
    extract_text_features,
)
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, tmp_path):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    test_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    result = sorted(jobs.quality_scores(spark, corpus_dir).collect())
    assert all(row.held_out for row in result if row.doc_id in test_labels)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in result
                    if test_labels.get(row.doc_id) == label
                ]
            )
            >= 0.95
        )

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in test_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{corpus_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert sorted(jobs.quality_scores(spark, str(tmp_path)).collect()) == result


def test_unregularised_model_matches_per_class_sample_gaussians(spark, corpus_dir):
    documents, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(documents, labels, pooling=0, shrinkage=0)
    examples = documents.join(labels, "doc_id")
    table = examples.toArrow()
    features = extract_text_features(table["text"].combine_chunks())
    classes = table["quality"].to_numpy()
    for label, gaussian in enumerate(model):
        samples = features[classes == label]
        cov = np.cov(samples.T, bias=True) + VARIANCE_FLOOR * np.eye(samples.shape[1])
        centred = features - samples.mean(0)
        squared_mahalanobis = (centred * np.linalg.solve(cov, centred.T).T).sum(axis=1)
        expected = (
            gaussian.log_prior - (np.linalg.slogdet(cov)[1] + squared_mahalanobis) / 2
        )
        assert gaussian.log_density(features) == pytest.approx(expected, rel=1e-6)


def test_edge_case_rows_with_one_example_per_class(spark):
    rows = [
        (1, "A calm sentence, and then another one."),
        (2, "BUY!! BUY!! BUY!!"),
        (3, None),
        (4, ""),
        (5, "\n\n"),
    ]
    rows += [(6, corpus.long_text(0)), (None, rows[0][1]), rows[1]]
    documents = corpus.with_colliding_columns(corpus.documents(spark, rows)).withColumn(
        "score", F.lit("replaced")
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (5, 0),
        (5, 1),
        (None, 0),
        (99, 1),
    ]
    model = fit_quality_model(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    result = score_quality(documents, model).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert scores[3] == scores[4] and scores[None] == scores[1] > 0.5 > scores[2]
    corpus.assert_colliding_columns_preserved(result)
    filtered = remove_low_quality(documents, model)
    assert filtered.dtypes == documents.dtypes and filtered.count() == sum(
        row.predicted for row in result
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    documents = corpus.documents(spark, [(1, "some words"), (2, "#!#!")])
    model = fit_quality_model(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.score for row in score_quality(documents, model).collect()
    ] == pytest.approx([score, score])
    assert remove_low_quality(documents, model).count() == 2


def test_empty_table(spark):
    documents = corpus.documents(spark, [])
    assert (
        score_quality(
            documents,
            fit_quality_model(documents, spark.createDataFrame([], LABELS_SCHEMA)),
        ).collect()
        == []
    )

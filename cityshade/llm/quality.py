"""Text quality classification with regularised quadratic discriminant analysis (Friedman, 1989).

Features are document-level text statistics, transformed to log or log-odds scale so that each class is roughly
Gaussian. Each class has its own covariance, because prose is homogeneous while low-quality text varies widely.
"""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.llm.documents import limit_arrow_batch_size
from cityshade.llm.words import Words, iter_chunks, map_chunks

# Byte classes whose frequencies are features: uppercase, digits, sentence punctuation, other symbols and newlines.
_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION),
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(code) in byte_class for byte_class in BYTE_CLASSES] for code in range(256)],
    float,
)

# Additional features: word count, mean word length, and fractions of short, consecutively repeated and duplicate words.
NUM_FEATURES = len(BYTE_CLASSES) + 5
SHORT_WORD_BYTES = 3

# Smooth features with a pseudocount of typical words, so that noise does not give short texts extreme values.
PRIOR_WORDS = 10
PRIOR_WORD_BYTES = 5

# Keeps the covariance matrix invertible when a feature is constant across all examples.
VARIANCE_FLOOR = 1e-4


class ClassGaussian(NamedTuple):
    """Gaussian for one class. Stores the covariance's inverse Cholesky factor so that scoring is a matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by both classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.inverse_factor)).sum()
            - mahalanobis / 2
        )


class QualityModel(NamedTuple):
    """Fitted Gaussians for label 0 (`junk`) and label 1 (`prose`)."""

    junk: ClassGaussian
    prose: ClassGaussian

    def score(self, text: Column) -> Column:
        """Return the probability of label 1."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            log_odds = self.prose.log_density(features) - self.junk.log_density(
                features
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return map_chunks(predict_proba, texts)

        return quality_score(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on documents whose `quality` in `labels` is 0 or 1, sampling up to `max_examples` ids by hash.

    Each covariance is shrunk towards the pooled covariance by `pooling`, then towards its own diagonal by `shrinkage`.

    Other labels, null ids and ids with conflicting labels are ignored. Document rows are not deduplicated. If either
    class has no examples, the model scores every text as the smoothed prior of label 1, which is 0.5 if both are empty.
    """
    limit_arrow_batch_size(documents.sparkSession)
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.where(F.col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "label")
    )
    moment_sums = (
        examples.mapInArrow(_compute_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, NUM_FEATURES + 1, NUM_FEATURES + 1))
    for flat_idx, total in moment_sums.collect():
        moments.flat[flat_idx] = total
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5). Reads only `text` and does not shuffle.

    Null text is scored as an empty string. All rows are preserved, so empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored = documents.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.where(model.score(F.col("text")) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of `NUM_FEATURES` finite values per text."""
    words = Words.of(texts)
    codes = np.frombuffer(words.data, np.uint8)
    counts = words.counts
    lengths = words.stops - words.starts
    histograms = [
        np.bincount(codes[start:stop], minlength=256)
        for start, stop in pairwise(words.offsets.tolist())
    ]
    row_idx = np.repeat(np.arange(len(texts)), counts)
    # Pack the row index into the high bits so that words only match, and sort, within their own text.
    word_keys = row_idx << 40 | (words.hashes() >> 24).view(np.int64)
    smoothed_counts = counts + PRIOR_WORDS
    prior_bytes = PRIOR_WORDS * PRIOR_WORD_BYTES

    def word_log_odds(mask: np.ndarray) -> np.ndarray:
        return _log_odds(
            np.bincount(row_idx[mask], minlength=len(texts)), smoothed_counts
        )

    return np.column_stack(
        [
            _log_odds(
                np.array(histograms) @ _BYTE_CLASS_MATRIX,
                np.diff(words.offsets)[:, None] + prior_bytes,
            ),
            np.log(smoothed_counts),
            np.log(
                (np.bincount(row_idx, lengths, len(texts)) + prior_bytes)
                / smoothed_counts
            ),
            word_log_odds(lengths <= SHORT_WORD_BYTES),
            word_log_odds(np.diff(word_keys, prepend=-1) == 0),
            word_log_odds(np.diff(np.sort(word_keys), prepend=-1) == 0),
        ]
    )


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the log-odds of `counts / totals`, smoothed to stay finite and limit the effect of a single character."""
    fraction = counts / np.maximum(totals, 1)
    smoothing = 0.02
    return np.log((fraction + smoothing) / (1 - fraction + smoothing))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's Gram matrix (sums of pairwise feature products), with a constant 1 as first feature."""
    moments = np.zeros((2, NUM_FEATURES + 1, NUM_FEATURES + 1))
    for chunk in iter_chunks(batches):
        features = np.insert(extract_text_features(chunk["text"]), 0, 1, axis=1)
        labels = chunk["label"].to_numpy()
        for label, class_moments in enumerate(moments):
            class_moments += features[labels == label].T @ features[labels == label]
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    identity = np.eye(NUM_FEATURES)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                ClassGaussian(np.zeros(NUM_FEATURES), identity, log_prior)
                for log_prior in log_priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    shrunk = (1 - shrinkage) * pooled + (shrinkage * pooled + VARIANCE_FLOOR) * identity
    return QualityModel(
        *map(
            ClassGaussian, means, np.linalg.inv(np.linalg.cholesky(shrunk)), log_priors
        )
    )

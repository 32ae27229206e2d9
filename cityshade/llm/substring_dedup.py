"""Substring deduplication: remove long passages that occur more than once in a corpus.

1. Recompression assigns each window of words an anchor: a high-level symbol shared by identical windows. Consecutive
   windows with the same anchor form a run, so only about one row per thirteen words is shuffled.
2. A run is unique if its anchor occurs once. If an anchor recurs and all its runs have the same fingerprint
   (`wording`), they are duplicates.
3. Runs with differing fingerprints, e.g. at the edges of a repeated passage, are ambiguous. Their windows are
   fingerprinted and counted individually.

Both counts use partial aggregation, so even a passage shared by a third of the corpus is reduced before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.llm.documents import (
    ROW_KEY,
    limit_arrow_batch_size,
    select_keyed_texts,
    expand_struct,
    join_document_results,
)
from cityshade.llm.recompression import MAX_WINDOW, NO_ANCHOR, window_anchors
from cityshade.llm.skew import with_group_totals
from cityshade.llm.staging import Materialiser, materialise, scratch
from cityshade.llm.words import (
    Fingerprints,
    Words,
    iter_chunks,
    map_chunks,
    to_list_array,
    concat_ranges,
)

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_ANCHOR_RUN_SCHEMA = (
    "doc_id bigint, revision int, anchor bigint, wording bigint, first int, windows int"
)
_WINDOW_SCHEMA = (
    "doc_id bigint, revision int, anchor bigint, wording bigint, position int"
)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs at another position in any document.

    Duplicates are detected on the original input, and all occurrences are removed. Words are compared without
    normalisation, and the remaining words are joined by single spaces. Adds `n_words` (before removal), `n_removed`
    and `removed_spans` (see `find_repeated_spans`).

    Null text has no words and is returned as an empty string. Duplicate rows count as repeats of each other. Rows with
    a null id are not searched and keep all their words. All rows are preserved, so empty input produces empty output.
    """
    spans = find_repeated_spans(documents, window)
    with_spans = join_document_results(
        documents,
        spans,
        lambda result: {"removed_spans": F.coalesce(result["spans"], F.array())},
    )

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def remove_spans_udf(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return map_chunks(_remove_spans, texts, removed_spans)

    return expand_struct(with_spans, remove_spans_udf("text", "removed_spans"))


def find_repeated_spans(documents: DataFrame, window: int = 35) -> DataFrame:
    """Return the `doc_id`, `revision` and `spans` of repeated passages, as zero-based `[start, stop)` word ranges."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW} words.")
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_keyed_texts(documents)

    @F.arrow_udf(_SPANS_TYPE)
    def merge_windows_udf(candidates: pa.Array, unique_windows: pa.Array) -> pa.Array:
        return _merge_windows_into_spans(candidates, unique_windows, window)

    with scratch(documents.sparkSession) as stage:
        with scratch(documents.sparkSession) as stage_intermediate:
            candidates = stage(_find_candidate_runs(texts, window, stage_intermediate))
        joined = candidates.join(
            _find_unique_windows(texts, candidates, window), ROW_KEY, "left"
        )
        spans = materialise(
            joined.select(
                *ROW_KEY, merge_windows_udf("stretches", "cleared").alias("spans")
            )
        )
    return spans.where(F.size("spans") > 0)


def _find_candidate_runs(
    texts: DataFrame, window: int, stage: Materialiser
) -> DataFrame:
    """Return each document's runs with a repeated or missing anchor, flagging those that need a per-window check."""
    candidates = with_group_totals(
        stage(
            texts.mapInArrow(
                partial(_extract_anchor_runs, window=window), _ANCHOR_RUN_SCHEMA
            )
        ),
        "anchor",
        ["doc_id", "first"],
        stage,
        having="population > 1 OR is_disputed",
        is_disputed=(F.min("wording") != F.max("wording"))
        | (F.col("anchor") == NO_ANCHOR),
    )
    run = F.struct(
        "first",
        "windows",
        F.when(F.col("is_disputed"), F.col("anchor")).alias("disputed_anchor"),
    )
    return (
        candidates.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(run).alias("stretches"))
    )


def _find_unique_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the positions of each document's ambiguous windows that occur only once in the corpus."""
    ambiguous = candidates.withColumn(
        "stretches",
        F.filter("stretches", lambda run: run["disputed_anchor"].isNotNull()),
    )
    ambiguous_texts = texts.join(ambiguous.where(F.size("stretches") > 0), ROW_KEY)
    windows = ambiguous_texts.mapInArrow(
        partial(_expand_ambiguous_windows, window=window), _WINDOW_SCHEMA
    )
    location_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "position"))
    unique = (
        windows.groupBy("anchor", "wording")
        .agg(F.count("*").alias("count"), *location_aggs)
        .where("count = 1")
    )
    return (
        unique.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("position").alias("cleared"))
    )


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        hashes = words.hashes()
        anchors, anchor_starts = window_anchors(hashes, window)
        num_windows = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], num_windows)
        row_idx = np.repeat(np.arange(len(chunk)), num_windows)
        run_keys = np.stack(
            [row_idx, anchor_starts[starts], anchors[starts].view(np.int64)]
        )
        run_heads = np.flatnonzero(np.diff(run_keys, prepend=-1).any(axis=0))
        run_starts = starts[run_heads]
        run_lengths = np.diff(run_heads, append=len(starts))
        row_idx = row_idx[run_heads]
        yield _build_keyed_batch(
            chunk,
            row_idx,
            anchor=anchors[run_starts].view(np.int64),
            wording=Fingerprints(hashes)
            .of(run_starts, run_starts + run_lengths + window - 1)
            .view(np.int64),
            first=(run_starts - words.bounds[row_idx]).astype(np.int32),
            windows=run_lengths.astype(np.int32),
        )


def _expand_ambiguous_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        row_idx, (run_starts, run_lengths, anchors) = _flatten_struct_lists(
            chunk["stretches"]
        )
        row_idx = np.repeat(row_idx, run_lengths)
        positions = concat_ranges(run_starts, run_lengths)
        starts = words.bounds[row_idx] + positions
        yield _build_keyed_batch(
            chunk,
            row_idx,
            anchor=np.repeat(anchors, run_lengths),
            wording=Fingerprints(words.hashes())
            .of(starts, starts + window)
            .view(np.int64),
            position=positions.astype(np.int32),
        )


def _merge_windows_into_spans(
    candidates: pa.Array, unique_windows: pa.Array, window: int
) -> pa.Array:
    """Merge each document's candidate windows into contiguous word spans, excluding the unique windows."""
    span_bounds = [np.empty((0, 2), np.int32)]
    for runs, unique_positions in zip(candidates, unique_windows):
        run_starts, run_lengths, _ = (
            field.to_numpy(zero_copy_only=False) for field in runs.values.flatten()
        )
        positions = np.sort(concat_ranges(run_starts, run_lengths))
        if unique_positions.is_valid:
            positions = np.delete(
                positions,
                np.searchsorted(positions, unique_positions.values.to_numpy()),
            )
        gaps = np.flatnonzero(np.diff(positions) > window)
        starts = np.append(positions[:1], positions[gaps + 1])
        last_starts = np.append(positions[gaps], positions[-1:])
        span_bounds.append(np.column_stack([starts, last_starts + window]))
    spans = pa.StructArray.from_arrays(
        np.concatenate(span_bounds).astype(np.int32).T, ["start", "stop"]
    )
    return to_list_array(
        spans, np.array([len(doc_spans) for doc_spans in span_bounds[1:]], np.int32)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned, n_words, n_removed = [], [], []
    for text, doc_spans in zip(
        texts.cast(pa.binary()).fill_null(b"").to_pylist(), spans.to_pylist()
    ):
        words = text.split()
        n_words.append(len(words))
        for span in reversed(doc_spans):
            del words[span["start"] : span["stop"]]
        cleaned.append(b" ".join(words))
        n_removed.append(n_words[-1] - len(words))
    columns = [
        pa.array(cleaned, pa.binary()).view(pa.string()),
        pa.array(n_words, "int64"),
        pa.array(n_removed, "int64"),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs, returning each struct's parent row index and one array per field."""
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_idx, [field.to_numpy() for field in lists.flatten().flatten()]


def _build_keyed_batch(
    chunk: pa.RecordBatch, row_idx: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: chunk[name].take(row_idx) for name in ROW_KEY} | columns
    )

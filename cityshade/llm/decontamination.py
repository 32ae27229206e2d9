"""Detect benchmark contamination in a corpus using approximate word-level matching.

An item that allows k edits is split into k + 1 pieces, so every match contains at least one piece unchanged. Each task
looks up its words in an index of the pieces and computes edit distance only around the hits. The search does not
shuffle any text.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.llm.documents import limit_arrow_batch_size
from cityshade.llm.edit_distance import find_closest_match
from cityshade.llm.staging import materialise
from cityshade.llm.words import Fingerprints, Words, iter_chunks, concat_ranges

# Approximate limit on benchmark text per broadcast index. Larger benchmarks are sharded, with one corpus scan each.
INDEX_BYTES = 16 << 20

_LEAK_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "digest", "item_id", "distance", "start", "stop")
    ]
)


class PieceIndex(NamedTuple):
    """Word hashes for a shard of benchmark items, with their pieces sorted by fingerprint."""

    item_ids: list[int | None]
    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    fingerprints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    piece_lengths: np.ndarray
    # Bitmap filter of hashed piece prefixes. The prefix length is that of the shortest piece.
    openings: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
) -> DataFrame:
    """Return one row per matching document and item: `doc_id`, `item_id`, `distance` and word offsets `start`, `stop`.

    Texts are compared word by word, lowercased and without ASCII punctuation. An item matches if some span of the
    document is within `error_rate` edits per item word; the closest span is reported.

    Null items are ignored, as are items shorter than `min_words` words, which would match by chance. Null texts never
    match. Null ids are preserved, and duplicate document rows produce duplicate results. If either input is empty, so
    is the output.
    """
    return _find_leaks_by_text(documents, benchmark, error_rate, min_words).drop(
        "digest"
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and minimum `distance` (null if clean) per document row.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    leaks = _find_leaks_by_text(documents, benchmark, error_rate, min_words)
    leak_summary = leaks.groupBy(F.struct("doc_id", "digest").alias("row")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    joined = documents.select(F.struct(*_document_key(documents)).alias("row")).join(
        leak_summary, "row", "left"
    )
    flag_expr = "distance IS NOT NULL AS contaminated"
    item_ids_expr = "coalesce(item_ids, array()) AS item_ids"
    return joined.selectExpr("row.doc_id", flag_expr, item_ids_expr, "distance")


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
) -> DataFrame:
    """Drop rows in which `find_leaks` finds an item. Clean rows are kept, even if their id is null or duplicated."""
    leaks = _find_leaks_by_text(documents, benchmark, error_rate, min_words)
    doc_id, digest = _document_key(documents)
    return documents.join(
        leaks, doc_id.eqNullSafe(leaks["doc_id"]) & (digest == leaks["digest"]), "anti"
    )


def _document_key(documents: DataFrame) -> tuple[Column, Column]:
    """Return the join key: the id, plus a text hash to distinguish rows with duplicate or null ids."""
    return documents["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(
        documents["text"]
    ).alias("digest")


def _find_leaks_by_text(
    documents: DataFrame, benchmark: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "The error rate must be from 0 to below 1, and min_words positive."
        )
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    text = F.make_valid_utf8("text").alias("text")
    texts = documents.select(*_document_key(documents), text)
    items = benchmark.select(F.col("item_id").cast("bigint"), text).where(
        F.col("text").isNotNull()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / INDEX_BYTES
    )
    shard_leaks = []
    for shard in range(n_shards):
        shard_items = (
            items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard)
            .distinct()
            .toArrow()
        )
        index = spark.sparkContext.broadcast(
            _build_piece_index(shard_items, error_rate, min_words)
        )
        schema = ", ".join(f"{name} bigint" for name in _LEAK_SCHEMA.names)
        shard_leaks.append(
            materialise(
                texts.mapInArrow(partial(_find_leaks_in_batches, index=index), schema)
            )
        )
        index.unpersist()
    return reduce(DataFrame.union, shard_leaks)


def _build_piece_index(benchmark: pa.Table, error_rate: float, min_words: int) -> tuple:
    """Build the `PieceIndex` fields as a plain tuple, which executors can deserialise without this package."""
    words = Words.normalised(benchmark["text"].combine_chunks())
    hashes = words.hashes()
    eligible = np.flatnonzero(words.counts >= min_words)
    item_starts = words.bounds[eligible]
    lengths = words.counts[eligible]
    max_edits = np.floor(np.round(lengths * error_rate, 9)).astype(np.int64)
    items = np.repeat(np.arange(len(eligible)), max_edits + 1)
    ordinals = concat_ranges(np.zeros_like(max_edits), max_edits + 1)
    offsets, ends = (
        boundary * lengths[items] // (max_edits[items] + 1)
        for boundary in (ordinals, ordinals + 1)
    )
    starts = item_starts[items] + offsets
    piece_lengths = np.unique(ends - offsets)
    hasher = Fingerprints(hashes)
    prefix_bitmap = np.zeros(1 << min(26, 8 + len(items).bit_length()), bool)
    if len(items):
        prefix_bitmap[
            hasher.of(starts, starts + piece_lengths[0]) & len(prefix_bitmap) - 1
        ] = True
    fingerprints = hasher.of(starts, item_starts[items] + ends)
    order = np.argsort(fingerprints)
    piece_fields = (
        fingerprints[order],
        items[order],
        offsets[order],
        piece_lengths,
        prefix_bitmap,
    )
    return (
        benchmark["item_id"].take(eligible).to_pylist(),
        hashes,
        item_starts,
        lengths,
        max_edits,
        *piece_fields,
    )


def _find_leaks_in_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    piece_index = PieceIndex(*index.value)
    for chunk in iter_chunks(batches if piece_index.item_ids else []):
        words = Words.normalised(chunk["text"])
        hashes, best_matches = words.hashes(), {}
        for row, item, start, stop in _find_candidate_regions(
            words, hashes, piece_index
        ).tolist():
            pattern = piece_index.words[piece_index.firsts[item] :][
                : piece_index.lengths[item]
            ]
            if match := find_closest_match(
                pattern.tolist(), hashes[start:stop].tolist(), piece_index.budgets[item]
            ):
                offset = start - words.bounds[row]
                doc_match = (match.distance, match.start + offset, match.stop + offset)
                best_matches[row, item] = min(
                    doc_match, best_matches.get((row, item), doc_match)
                )
        if best_matches:
            keys = list(zip(chunk["doc_id"].to_pylist(), chunk["digest"].to_pylist()))
            rows = [
                (*keys[row], piece_index.item_ids[item], *match)
                for (row, item), match in best_matches.items()
            ]
            yield pa.record_batch([list(column) for column in zip(*rows)], _LEAK_SCHEMA)


def _find_piece_hits(
    hashes: np.ndarray, index: PieceIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and matching piece of every index hit, as parallel arrays."""
    hasher = Fingerprints(hashes)
    min_length = index.piece_lengths[0]
    starts = np.arange(len(hashes) - min_length + 1)
    starts = starts[
        index.openings[
            (hasher.of(starts, starts + min_length) & len(index.openings) - 1).view(
                np.int64
            )
        ]
    ]
    positions, pieces = [], []
    for length in index.piece_lengths:
        starts = starts[starts + length <= len(hashes)]
        fingerprints = hasher.of(starts, starts + length)
        left, right = (
            np.searchsorted(index.fingerprints, fingerprints, side)
            for side in ("left", "right")
        )
        positions.append(np.repeat(starts, right - left))
        pieces.append(concat_ranges(left, right - left))
    return np.concatenate(positions), np.concatenate(pieces)


def _find_candidate_regions(
    words: Words, hashes: np.ndarray, index: PieceIndex
) -> np.ndarray:
    """Return (row, item, start, stop) for each word range around a hit that could hold a match, merging overlaps."""
    positions, pieces = _find_piece_hits(hashes, index)
    rows = words.text_of(positions)
    items = index.items[pieces]
    aligned_starts = positions - index.offsets[pieces]
    starts = np.maximum(aligned_starts - index.budgets[items], words.bounds[rows])
    stops = np.minimum(
        aligned_starts + index.lengths[items] + index.budgets[items],
        words.bounds[rows + 1],
    )
    regions = np.unique(np.column_stack([rows, items, starts, stops]), axis=0)
    is_new_region = np.ones(len(regions), bool)
    is_new_region[1:] = (regions[1:, :2] != regions[:-1, :2]).any(axis=1) | (
        regions[1:, 2] >= regions[:-1, 3]
    )
    return np.column_stack(
        [regions[is_new_region, :3], regions[np.roll(is_new_region, -1), 3]]
    )

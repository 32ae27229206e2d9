"""Deduplicate lines repeated across documents, such as menus and footers, using only built-in Spark functions.

Lines are compared by hash only. The hashes are range-partitioned and sorted by document and position, so a window can
stream over each line's occurrences, starting with the document that retains the line (the `keeper`). The result is
joined back to each document as a run-length encoded bitmap.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    expand_struct,
    join_document_results,
)
from cityshade.llm.skew import shuffle_partitions
from cityshade.llm.staging import materialise, scratch
from cityshade.llm.text import ascii_lower

# Number of lines sampled per shuffle partition to detect hot keys that are too large for one task.
SAMPLES_PER_PARTITION = 100


def remove_repeated_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Drop repeated lines from `text`, and add `n_lines` (before dropping) and `n_dropped`.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of
    at least `min_length` code points that occurs in at least `min_documents` documents is retained only in the
    document with the largest id, which keeps all of its occurrences.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the same id count as
    one document. Rows with a null id are not counted and keep all their lines. Every input row is returned, so empty
    input produces empty output.
    """
    bitmaps = build_keep_bitmaps(documents, min_length, min_documents)

    def apply_bitmap(lines: Column, flips: Column) -> Column:
        boundaries = F.concat(
            F.array(F.lit(0)), F.coalesce(flips, F.array()), F.array(F.size(lines))
        )
        return bind(
            bind(boundaries, lambda bounds: _slice_line_ranges(lines, bounds)),
            lambda kept_lines: _build_dedup_result(lines, kept_lines),
        )

    # Store the result struct temporarily in `n_lines`, which is overwritten anyway.
    deduplicated = join_document_results(
        documents,
        bitmaps,
        lambda bitmap: {
            "n_lines": bind(
                _lines(), lambda lines: apply_bitmap(lines, bitmap["flips"])
            )
        },
    )
    return expand_struct(deduplicated, F.col("n_lines"))


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the `doc_id`, `revision` and keep bitmap of each document that has lines to drop.

    The bitmap is run-length encoded: `flips` holds the zero-based line positions at which it switches between keeping
    and dropping.
    """
    with scratch(documents.sparkSession) as store:
        occurrences = store(_extract_line_occurrences(documents, min_length))
        with_hot_stats = occurrences.join(
            F.broadcast(store(_aggregate_hot_lines(occurrences))), "hash", "left"
        )
        # Hot lines are already aggregated, so they can be salted by document id to avoid skew.
        salted = with_hot_stats.withColumn(
            "lane", F.when(F.col("keeper").isNotNull(), F.col("doc_id"))
        )
        line_window = Window.partitionBy("hash", "lane")
        ordered_window = line_window.orderBy(F.desc("doc_id"))
        ranked = (
            salted.repartitionByRange("hash", "lane")
            .sortWithinPartitions("hash", "lane", F.desc("doc_id"), "position")
            .withColumn(
                "keeper", F.coalesce("keeper", F.first("doc_id").over(ordered_window))
            )
            .withColumn("holder", F.dense_rank().over(ordered_window))
            .withColumn(
                "holders", F.coalesce("holders", F.max("holder").over(line_window))
            )
        )
        duplicates = ranked.where(
            (F.col("holders") >= min_documents) & (F.col("doc_id") != F.col("keeper"))
        )
        positions = duplicates.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_set("position")).alias("positions")
        )
        return materialise(
            positions.select(
                *ROW_KEY, _run_boundaries(F.col("positions")).alias("flips")
            )
        )


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _extract_line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(documents).select(
        *ROW_KEY, F.posexplode(_lines()).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    meets_min_length = (
        F.substring(trimmed, min_length, 1) != "" if min_length else F.lit(True)
    )
    return lines.where(meets_min_length).select(
        F.unhex(F.md5(ascii_lower(trimmed))).alias("hash"), *ROW_KEY, "position"
    )


def _aggregate_hot_lines(occurrences: DataFrame) -> DataFrame:
    """Compute the exact largest document id and document count for lines that would fill at least half a partition.

    Sampling only determines which lines are handled by this aggregation instead of the window.
    """
    num_partitions = shuffle_partitions(occurrences)
    stride = max(1, occurrences.count() // (num_partitions * SAMPLES_PER_PARTITION))
    sample_counts = (
        occurrences.where(F.pmod(F.xxhash64("doc_id", "position"), F.lit(stride)) == 0)
        .groupBy("hash")
        .count()
    )
    hot_keys = sample_counts.where(2 * F.col("count") >= SAMPLES_PER_PARTITION).orderBy(
        F.desc("count"), "hash"
    )
    hot_lines = occurrences.join(
        F.broadcast(hot_keys.limit(2 * num_partitions)), "hash", "semi"
    )
    return hot_lines.groupBy("hash").agg(
        F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("holders")
    )


def _run_boundaries(positions: Column) -> Column:
    """Return the start and exclusive end of each run of consecutive values in the sorted `positions`."""
    run_starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    run_ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.flatten(
        F.zip_with(run_starts, run_ends, lambda start, end: F.array(start, end + 1))
    )


def _slice_line_ranges(lines: Column, bounds: Column) -> Column:
    """Return the lines in the ranges [bounds[0], bounds[1]), [bounds[2], bounds[3]), and so on."""
    start_indices = F.sequence(F.lit(0), F.size(bounds) - 2, F.lit(2))
    return F.flatten(
        F.transform(
            start_indices,
            lambda i: F.slice(lines, bounds[i] + 1, bounds[i + 1] - bounds[i]),
        )
    )


def _build_dedup_result(lines: Column, kept_lines: Column) -> Column:
    return F.struct(
        F.array_join(kept_lines, "\n").alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(kept_lines)).cast("bigint").alias("n_dropped"),
    )

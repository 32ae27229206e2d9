"""Mix sources according to target weights, without sorting the documents.

Each source's target is met by full passes over the source, plus the documents whose hash is below a threshold. The
threshold comes from a histogram of word counts by source and hash bucket, in which only the boundary bucket, where the
budget runs out, is split further. Samples are nested: a smaller budget selects a subset of what a larger one selects.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.llm.documents import limit_arrow_batch_size, unused_column_name
from cityshade.llm.skew import salted_join
from cityshade.llm.staging import Materialiser, materialise, scratch
from cityshade.llm.words import Words, map_chunks
from cityshade.operators.sequences import Sequences, sum_before

HASH_BITS = 60
BITS_PER_LEVEL = 12


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` from `cycle`, round-robin in code-point order with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "is_null": F.isnull("source")})
    )
    ranked = (
        Sequences.of(sources, "all", ["is_null", "source"])
        .with_running(rank=sum_before(F.lit(1)))
        .rows
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words and its `copies` in the mix, and its source's `source_size` and `target`.

    The budget is `share` times the total word count, allocated to sources in proportion to their `weight` in
    `weights`. Each target is capped at `max_repeats` times the source's size, and the excess is redistributed. A
    source's sampled word count is within half a document of its target.

    A null text has size 0. A null source is treated as a regular source. A source with no words or no positive weight
    gets no copies, and duplicate weight entries are summed. Within a source, rows with the same id, including null,
    get the same number of copies. Every input row is returned, so empty input produces empty output.
    """
    if share < 0 or max_repeats <= 0:
        raise ValueError(
            "The share must not be negative, and max_repeats must be positive."
        )
    limit_arrow_batch_size(documents.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("source"))
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS
    )
    size = word_count(F.col("text"))
    with scratch(documents.sparkSession) as store:
        doc_sizes = store(
            documents.select(
                source_key.alias("origin"),
                sample_hash.alias("draw"),
                size.alias("size"),
            )
        )
        source_totals = doc_sizes.groupBy("origin").agg(
            F.count("*").alias("documents"), F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(source_key.alias("origin")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        targets = _with_targets(
            store(source_totals.join(source_weights, "origin", "left")),
            share,
            max_repeats,
        )
        plans = materialise(_with_thresholds(targets, doc_sizes, store))

    join_key = unused_column_name(documents, "origin")
    plan_column = unused_column_name(documents, "plan")
    plan = F.col(plan_column)
    plans = plans.select(
        F.col("origin").alias(join_key), F.struct("*").alias(plan_column)
    )
    joined = salted_join(
        documents.withColumn(join_key, source_key),
        plans,
        join_key,
        plan["documents"],
        ["doc_id"],
    )
    copies = plan["passes"] + (sample_hash < plan["threshold"]).cast("bigint")
    new_columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return joined.withColumns(new_columns).drop(join_key, plan_column)


def mix_documents(
    documents: DataFrame, weights: DataFrame, **options: float
) -> DataFrame:
    """Return one row per document copy assigned by `plan_mix`, numbering the copies with a zero-based `epoch`."""
    rows = documents.select("doc_id", "source", "text", F.struct("*").alias("row"))
    sampled = plan_mix(rows, weights, **options).where("copies > 0")
    epoch_column = unused_column_name(documents, "epoch")
    repeated = sampled.select(
        "row.*",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias(epoch_column),
    )
    return repeated.withColumn("epoch", F.col(epoch_column)).drop(epoch_column)


def word_count(text: Column) -> Column:
    """Count the words in `text`, splitting on ASCII whitespace. Return 0 for null."""

    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return map_chunks(lambda chunk: pa.array(Words.of(chunk).counts), texts)

    return count_words(text)


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    The words per unit of weight increase until the sources still below their cap absorb the remaining budget.
    """
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = (
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)) * max_repeats
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = next_scale


def _with_thresholds(
    targets: DataFrame, doc_sizes: DataFrame, store: Materialiser
) -> DataFrame:
    """Add each source's number of full `passes` and the hash `threshold` below which a document gets an extra copy."""
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    # `wanted` is the number of words still to sample from the bucket that starts at the threshold, or 0 when done.
    remaining_words = F.col("target") - passes * F.col("source_size")
    plans = targets.withColumns(
        {
            "passes": passes,
            "threshold": F.lit(0).cast("bigint"),
            "wanted": remaining_words,
        }
    )
    for bits in range(HASH_BITS, 0, -BITS_PER_LEVEL):
        pending_plans = plans.where("wanted > 0")
        if pending_plans.isEmpty():
            break
        refined = plans.join(
            _split_boundary_buckets(pending_plans, doc_sizes, bits), "origin", "left"
        )
        updates = {
            "threshold": F.coalesce("cut.threshold", "threshold"),
            "wanted": F.zeroifnull("cut.wanted"),
        }
        plans = store(refined.withColumns(updates).drop("cut"))
    return plans.drop("wanted")


def _split_boundary_buckets(
    plans: DataFrame, doc_sizes: DataFrame, bits: int
) -> DataFrame:
    """Split each source's `bits`-bit boundary bucket and return a `cut` at the sub-bucket where its budget runs out."""
    joined = salted_join(doc_sizes, plans, "origin", F.col("documents"), ["draw"])
    bucket_docs = joined.where(
        F.shiftright("draw", bits) == F.shiftright("threshold", bits)
    )
    width = 1 << bits - BITS_PER_LEVEL
    histogram = bucket_docs.groupBy(
        "origin", "wanted", F.col("draw").bitwiseAND(-width).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        (F.min("draw") == F.max("draw")).alias("is_single"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - F.col("words")
    boundary = histogram.withColumn("wanted", F.col("wanted") - preceding_words).where(
        "wanted > 0 AND wanted <= words"
    )
    # A single-document bucket cannot be split. Include it if that brings the total closer to the target.
    threshold = F.col("bucket") + F.when(
        F.expr("is_single AND 2 * wanted >= words"), width
    ).otherwise(0)
    remaining_words = F.when(F.col("is_single"), 0.0).otherwise(F.col("wanted"))
    return boundary.select(
        "origin",
        F.struct(threshold.alias("threshold"), remaining_words.alias("wanted")).alias(
            "cut"
        ),
    )

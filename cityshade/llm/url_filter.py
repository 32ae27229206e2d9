"""Rule-based URL filtering with a fallback classifier for unmatched URLs, using only built-in Spark functions.

One variable-order character Markov model is trained on accepted URLs and another on rejected URLs. A context is used
only if it is frequent enough, and its estimate is smoothed towards that of the next shorter context. The
per-character log-likelihood ratio is calibrated into a probability on a holdout set.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.binding import bind
from cityshade.llm.documents import unused_column_name
from cityshade.llm.skew import salted_join, shuffle_partitions
from cityshade.llm.staging import materialise
from cityshade.llm.text import ascii_lower

# Pads both ends of each URL so that the models learn how URLs begin and end.
BOUNDARY_CHAR = "\n"

# Defines the uniform prior: each character has a base probability of 1 / ALPHABET_SIZE.
ALPHABET_SIZE = 256

# One in this many labelled URLs is held out from training for calibration.
CALIBRATION_FOLDS = 5

# Maximum number of n-grams to broadcast. The rest are looked up with a shuffle join.
MAX_BROADCAST_GRAMS = 200_000

_CLASS_COUNT_COLUMNS = ("in_accepted", "in_rejected")


class Rule(NamedTuple):
    """An `allow` or `block` rule for paths that start with `path`, on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram counts (`gram`, `in_accepted`, `in_rejected`) and a linear calibration from score to log-odds.

    `max_grams` limits the broadcast size during scoring and does not affect the scores.
    """

    grams: DataFrame
    order: int
    smoothing: float
    slope: float = 1.0
    intercept: float = 0.0
    max_grams: int = MAX_BROADCAST_GRAMS


def filter_urls(
    pages_df: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None
) -> DataFrame:
    """Classify each `url`, adding `p_allow` and the columns from `apply_rules` with a non-null `verdict`.

    A URL that matches no rule is allowed if `p_allow` is at least 0.5. If `model` is omitted, one is fitted on all
    URLs that match a rule. Null URLs are treated as empty strings. All rows are preserved and duplicates get the
    same verdict, so empty input produces empty output.
    """
    labelled_df = apply_rules(pages_df, rules)
    model = model or fit_url_model(
        labelled_df.select("url", (F.col("verdict") == "allow").alias("accepted"))
    )
    join_key = unused_column_name(pages_df, "digest")
    stats_col = unused_column_name(pages_df, "found")
    url_stats = F.col(stats_col)
    url_counts_df = pages_df.groupBy(_url_or_empty().alias("url")).count()
    scores_df = materialise(_scores(url_counts_df, model)).select(
        F.col("digest").alias(join_key), F.struct("count", "score").alias(stats_col)
    )
    hashable_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name, dtype in pages_df.dtypes
        if "map<" not in dtype
    ]
    scored_df = salted_join(
        labelled_df.withColumn(join_key, _digest(_url_or_empty())),
        scores_df,
        join_key,
        url_stats["count"],
        hashable_cols,
    )
    p_allow = 1 / (1 + F.exp(-(url_stats["score"] * model.slope + model.intercept)))
    verdict = F.coalesce("verdict", F.when(p_allow >= 0.5, "allow").otherwise("block"))
    return scored_df.withColumns({"verdict": verdict, "p_allow": p_allow}).drop(
        join_key, stats_col
    )


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, plus the longest matching `rule` and its `verdict` (null if none match).

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path continues to `?`
    or `#`. Both are empty if the URL is null or has no `://`. Block rules win ties between rules of equal length.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block.")
    host, path = (
        F.regexp_extract(_url_or_empty(), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages_df.withColumns({"host": ascii_lower(host), "path": path})
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    )

    def get_first_match(values: Sequence[str]) -> Column:
        dotted_host = F.concat(F.lit("."), "host")
        path = F.col("path")
        conditions = (
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path)
            for rule in sorted_rules
        )
        return F.coalesce(*map(F.when, conditions, values), F.lit(None).cast("string"))

    rule_names = [rule.host + rule.path for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return parsed_df.withColumns(
        {"rule": get_first_match(rule_names), "verdict": get_first_match(verdicts)}
    )


def fit_url_model(
    examples_df: DataFrame,
    order: int = 4,
    smoothing: float = 4.0,
    min_count: int = 2,
    max_grams: int = MAX_BROADCAST_GRAMS,
) -> UrlModel:
    """Fit a model on all distinct pairs of `url` and boolean `accepted`, ignoring null labels.

    Contexts have up to `order` characters, and `smoothing` is the pseudo-count given to the next shorter context.
    The model keeps every n-gram seen at least `min_count` times. At most `max_grams` are broadcast, but all of them
    contribute to the score. If either class has no examples, every URL gets a probability of 0.5.
    """
    labelled_df = materialise(
        examples_df.where(F.col("accepted").isNotNull())
        .select(_url_or_empty().alias("url"), "accepted")
        .distinct()
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    steps = labelled_df.where(~is_holdout).select(
        "accepted", F.explode(_extract_ngrams(F.col("url"), order)).alias("step")
    )
    ngrams = F.explode(
        F.array(*(_ngram_suffix(length) for length in range(order + 1)))
    ).alias("gram")
    class_counts = F.count_if("accepted").alias("in_accepted"), F.count_if(
        ~F.col("accepted")
    ).alias("in_rejected")
    ngram_counts_df = (
        steps.select("accepted", ngrams).groupBy("gram").agg(*class_counts)
    )
    total_count = F.col("in_accepted") + F.col("in_rejected")
    model = UrlModel(
        materialise(ngram_counts_df.where(total_count >= min_count)),
        order,
        smoothing,
        max_grams=max_grams,
    )
    if not all(model.grams.agg(F.sum("in_accepted"), F.sum("in_rejected")).first()):
        return replace(model, slope=0.0)
    return _calibrate_model(model, labelled_df.where(is_holdout))


def _calibrate_model(model: UrlModel, holdout_df: DataFrame) -> UrlModel:
    """Fit a linear mapping from score to log-odds, assuming normal per-class scores with a shared variance.

    If the holdout set is too small to separate the classes, the raw score is kept as the log-odds.
    """
    class_stats_df = (
        _scores(holdout_df, model)
        .groupBy("accepted")
        .agg(F.count("*"), F.avg("score"), F.var_pop("score"))
    )
    class_stats = sorted(class_stats_df.collect())
    if len(class_stats) < 2:
        return model
    (_, rejected_count, rejected_mean, rejected_variance), (
        _,
        accepted_count,
        accepted_mean,
        accepted_variance,
    ) = class_stats
    pooled_variance = (
        rejected_count * rejected_variance + accepted_count * accepted_variance
    ) / (rejected_count + accepted_count)
    if accepted_mean <= rejected_mean or pooled_variance == 0:
        return model
    slope = (accepted_mean - rejected_mean) / pooled_variance
    return replace(
        model,
        slope=slope,
        intercept=math.log(accepted_count / rejected_count)
        - slope * (accepted_mean + rejected_mean) / 2,
    )


def _scores(urls_df: DataFrame, model: UrlModel) -> DataFrame:
    """Replace each distinct row's `url` with its `digest`, and add its mean log-likelihood ratio as `score`."""
    passthrough_cols = urls_df.drop("url").columns
    keyed_df = urls_df.select(
        *passthrough_cols, "url", _digest(F.col("url")).alias("digest")
    )
    # Scoring a URL is expensive relative to its size, so Spark must not coalesce these partitions.
    keyed_df = keyed_df.repartition(shuffle_partitions(urls_df), "digest")
    steps = keyed_df.select(
        *passthrough_cols,
        "digest",
        F.explode(_extract_ngrams(F.col("url"), model.order)).alias("step"),
    )
    score_fn = (
        _score_with_broadcast_join
        if model.grams.count() <= model.max_grams
        else _score_with_shuffle_join
    )
    return (
        score_fn(steps, model)
        .groupBy(*passthrough_cols, "digest")
        .agg(F.avg("log_ratio").alias("score"))
    )


def _score_with_broadcast_join(steps: DataFrame, model: UrlModel) -> DataFrame:
    """Add the `log_ratio` of each n-gram (`step`), using a model that is small enough to broadcast."""
    contexts_df = _count_contexts(model)
    probabilities = dict.fromkeys(_CLASS_COUNT_COLUMNS, F.lit(1 / ALPHABET_SIZE))
    for length in range(model.order + 1):
        ngram_alias = f"hit_{length}"
        context_alias = f"total_{length}"
        context = F.substring("step", model.order + 1 - length, length)
        steps = steps.join(
            F.broadcast(model.grams.alias(ngram_alias)),
            F.col(f"{ngram_alias}.gram") == _ngram_suffix(length),
            "left",
        )
        steps = steps.join(
            F.broadcast(contexts_df.alias(context_alias)),
            F.col(f"{context_alias}.gram") == context,
            "left",
        )
        probabilities = _smoothed_probabilities(
            probabilities, ngram_alias, context_alias, model.smoothing
        )
    return steps.withColumn(
        "log_ratio", F.log(probabilities["in_accepted"] / probabilities["in_rejected"])
    )


def _score_with_shuffle_join(steps: DataFrame, model: UrlModel) -> DataFrame:
    """Add the `log_ratio` of each n-gram (`step`), using a model of any size.

    Each distinct n-gram is scored once. The most frequent are broadcast, so the shuffle join for the remainder has
    no hot keys.
    """
    ngram_counts_df = materialise(steps.groupBy("step").count())
    log_ratios_df = materialise(
        ngram_counts_df.join(_compute_log_ratios(ngram_counts_df, model), "step")
    )
    frequent_df = F.broadcast(
        materialise(
            log_ratios_df.orderBy(F.desc("count"), "step")
            .limit(model.max_grams)
            .drop("count")
        )
    )
    remaining_df = steps.join(frequent_df, "step", "left_anti").join(
        log_ratios_df.drop("count"), "step"
    )
    return steps.join(frequent_df, "step").unionByName(remaining_df)


def _compute_log_ratios(steps: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the `log_ratio` of each distinct n-gram (`step`) from its successively longer suffixes.

    Suffixes that share a join key differ in only one character, so the alphabet size bounds the rows per key.
    """
    contexts_df = _count_contexts(model)
    suffix_probs_df = None
    for length in range(model.order + 1):
        suffixes_df = steps.select(_ngram_suffix(length).alias("step")).distinct()
        probabilities = dict.fromkeys(_CLASS_COUNT_COLUMNS, F.lit(1 / ALPHABET_SIZE))
        if suffix_probs_df is not None:
            suffixes_df = suffixes_df.join(
                suffix_probs_df.alias("shorter"),
                F.col("ending") == _ngram_suffix(length - 1),
            )
            probabilities = {
                name: F.col(f"shorter.{name}") for name in _CLASS_COUNT_COLUMNS
            }
        suffixes_df = suffixes_df.join(
            model.grams.alias("hit"), F.col("hit.gram") == F.col("step"), "left"
        )
        suffixes_df = suffixes_df.join(
            contexts_df.alias("total"),
            F.col("total.gram") == F.substring("step", 1, length),
            "left",
        )
        probabilities = _smoothed_probabilities(
            probabilities, "hit", "total", model.smoothing
        )
        suffix_probs_df = suffixes_df.select(
            F.col("step").alias("ending"),
            *(probabilities[name].alias(name) for name in _CLASS_COUNT_COLUMNS),
        )
    return suffix_probs_df.selectExpr(
        "ending AS step", "ln(in_accepted / in_rejected) AS log_ratio"
    )


def _count_contexts(model: UrlModel) -> DataFrame:
    """Count, per class, how often each context (returned as `gram`) is followed by any character."""
    context = F.left("gram", F.length("gram") - 1).alias("gram")
    return model.grams.groupBy(context).agg(
        *(F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS)
    )


def _smoothed_probabilities(
    lower_order_probs: Mapping[str, Column],
    ngram_alias: str,
    context_alias: str,
    smoothing: float,
) -> dict[str, Column]:
    """Return per-class character probabilities from n-gram and context counts, smoothed towards `lower_order_probs`."""
    return {
        name: (F.zeroifnull(f"{ngram_alias}.{name}") + smoothing * probability)
        / (F.zeroifnull(f"{context_alias}.{name}") + smoothing)
        for name, probability in lower_order_probs.items()
    }


def _extract_ngrams(url: Column, order: int) -> Column:
    """Return one n-gram for each character of a URL and its end marker, including the `order` preceding characters."""

    def build_sliding_windows(characters: Column) -> Column:
        start_positions = F.sequence(F.lit(1), F.size(characters) - order)
        return F.transform(
            start_positions,
            lambda start: F.array_join(F.slice(characters, start, order + 1), ""),
        )

    # Slice a character array, because each substring call would scan the string from the start.
    return bind(
        F.split(F.concat(F.lit(BOUNDARY_CHAR * order), url, F.lit(BOUNDARY_CHAR)), ""),
        build_sliding_windows,
    )


def _ngram_suffix(context_length: int) -> Column:
    return F.substring("step", -context_length - 1, context_length + 1)


def _url_or_empty() -> Column:
    return F.coalesce("url", F.lit(""))


def _digest(url: Column) -> Column:
    return F.unhex(F.md5(url))

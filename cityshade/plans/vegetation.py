"""Vegetation metrics derived from the tree register: basal area, genus diversity and tree height."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.text import normalise_category, facet
from cityshade.operators.districts import DISTRICT_COLUMN, aggregate_by_district
from cityshade.operators.lookup import LookupTable
from cityshade.plans.indicators import clean_tree_districts, green_space_area
from cityshade.plans.revisions import distinct_trees
from cityshade.workspace import materialize

# Measurements outside these ranges are unknown (0) or were entered in the wrong unit.
PLAUSIBLE_GIRTH_CM = (1, 1000)
PLAUSIBLE_HEIGHT_M = (1, 60)

# One in this many measured trees is held out of training to evaluate the predictions.
HOLDOUT_MODULUS = 5

# Girth is binned on a log scale, increasing by about 10 percent per size class.
SIZE_CLASSES_PER_LOG_UNIT = 10

# Smoothing pseudo-count that shrinks the estimates for a rare size class or genus towards the global prior.
PRIOR_TREES = 3

# Fallback estimate when the training set is empty.
DEFAULT_HEIGHT_M = 10.0


def measured_height() -> Column:
    """Return the tree height in metres, or null if it is outside the plausible range."""
    height = F.col("hauteurenm")
    return F.when(height.between(*PLAUSIBLE_HEIGHT_M), height)


def valid_girth() -> Column:
    """Return the tree girth in centimetres, or null if it is outside the plausible range."""
    girth = F.col("circonferenceencm")
    return F.when(girth.between(*PLAUSIBLE_GIRTH_CM), girth)


def summarize_district_vegetation(
    trees: DataFrame, green_spaces: DataFrame
) -> DataFrame:
    """Compute each district's total basal area, Shannon diversity of genera and green area."""
    features = {
        "girth_m": valid_girth() / 100,
        "genus": normalise_category(F.col("genre")),
    }
    per_genus = (
        distinct_trees(
            clean_tree_districts(trees).withColumns(features),
            DISTRICT_COLUMN,
            *features
        )
        .groupBy(DISTRICT_COLUMN, "genus")
        .agg(
            *map(
                F.expr,
                (
                    "count(genus) named",
                    "count(girth_m) measured",
                    "sum(girth_m * girth_m) squared_girths",
                ),
            )
        )
    )
    # Shannon index, -sum(p * ln(p)), rearranged to avoid a second pass for the proportions p.
    diversity = F.expr(
        "if(count(genus) > 1, ln(sum(named)) - sum(named * ln(named)) / sum(named), 0)"
    )
    vegetation = aggregate_by_district(
        per_genus,
        measured_trees=F.sum("measured"),
        basal_area_m2=F.sum("squared_girths") / (4 * math.pi),
        genus_count=F.count("genus"),
        genus_diversity=diversity,
    )
    return vegetation.join(
        green_space_area(green_spaces).selectExpr(
            DISTRICT_COLUMN, "area_km2 AS green_km2"
        ),
        DISTRICT_COLUMN,
    )


def estimate_heights(trees: DataFrame) -> DataFrame:
    """Predict each tree's height as the smoothed mean height of its size class times a genus factor.

    The size class is a girth bin, or the growth stage if the girth is unknown. `data_role` indicates whether a tree
    was used for training (`train`), was held out (`test`) or has no valid height (`impute`).
    """
    height = measured_height()
    girth_class = F.floor(F.log(valid_girth()) * SIZE_CLASSES_PER_LOG_UNIT).cast(
        "string"
    )
    data_role = (
        F.when(height.isNull(), "impute")
        .when(F.col("idbase") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    model_columns = {
        "data_role": data_role,
        "measured_height": height,
        "size_class": F.coalesce(
            girth_class, F.concat(F.lit("stage "), facet(F.col("stadedeveloppement")))
        ),
        "genus": facet(F.col("genre")),
    }
    model_input = materialize(
        distinct_trees(trees.withColumns(model_columns), *model_columns)
    )

    train_height = F.when(F.col("data_role") == "train", F.col("measured_height"))
    group_stats = materialize(
        model_input.groupBy("size_class", "genus").agg(
            F.count(train_height).alias("trees"),
            F.zeroifnull(F.sum(train_height)).alias("heights"),
        )
    )
    global_mean = (
        group_stats.selectExpr("try_divide(sum(heights), sum(trees))").first()[0]
        or DEFAULT_HEIGHT_M
    )
    prior_sum = PRIOR_TREES * global_mean
    # Cast to decimal so that later sums do not depend on row order.
    smoothed_mean = (
        (F.sum("heights") + prior_sum) / (F.sum("trees") + PRIOR_TREES)
    ).cast("decimal(8, 6)")
    size_lookup = LookupTable(
        group_stats.groupBy("size_class").agg(smoothed_mean.alias("usual")),
        "size_class",
    )
    genus_factor = (F.sum("heights") + prior_sum) / (
        F.sum(F.col("usual") * F.col("trees")) + prior_sum
    )
    genus_lookup = LookupTable(
        size_lookup.attach(group_stats, ["genus"])
        .groupBy("genus")
        .agg(genus_factor.alias("factor")),
        "genus",
    )

    min_height, max_height = (F.lit(float(bound)) for bound in PLAUSIBLE_HEIGHT_M)
    prediction = F.least(
        F.greatest(F.col("usual") * F.col("factor"), min_height), max_height
    )
    enriched = genus_lookup.attach(
        size_lookup.attach(model_input, ["idbase"]), ["idbase"]
    )
    return enriched.select(
        "idbase", "data_role", "measured_height", prediction.alias("predicted_height")
    )

"""District rankings and correlations. The tables have one row per district, so window partitions stay small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.functions.numbers import density
from cityshade.operators.districts import DISTRICT_COLUMN

RANK_METRICS = {
    "tree_rank": "tree_density",
    "green_rank": "green_share",
    "cooling_rank": "cooling_per_km2",
}
CORRELATED_PAIRS = (
    ("green_km2", "tree_density"),
    ("tree_density", "cooling_space_count"),
    ("green_km2", "cooling_space_count"),
)
MIN_DISTRICTS_FOR_CORRELATION = 3


def build_scorecard(
    trees: DataFrame, green: DataFrame, cooling: DataFrame
) -> DataFrame:
    """Join the three indicator tables, normalise by district area and rank each metric in descending order."""

    def rank_descending(metric: str) -> Column:
        return F.when(
            F.isnotnull(metric), F.rank().over(Window.orderBy(F.desc(metric)))
        )

    area = F.col("area_km2")
    return (
        trees.join(
            green.selectExpr(DISTRICT_COLUMN, "area_km2 AS green_km2"), DISTRICT_COLUMN
        )
        .join(cooling, DISTRICT_COLUMN)
        .select(
            DISTRICT_COLUMN,
            area,
            "tree_count",
            "tree_density",
            "green_km2",
            density(F.col("green_km2"), area).alias("green_share"),
            "cooling_space_count",
            density(F.col("cooling_space_count"), area).alias("cooling_per_km2"),
        )
        .withColumns(
            {name: rank_descending(metric) for name, metric in RANK_METRICS.items()}
        )
    )


def compute_correlations(scorecard: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and a least-squares fit for pairs of scorecard columns.

    Each pair uses only the districts in which both values are positive.
    """

    def average_rank(column: str) -> Column:
        min_rank = F.rank().over(
            Window.partitionBy("x_name", "y_name").orderBy(F.asc_nulls_last(column))
        )
        tie_count = F.count(column).over(Window.partitionBy("x_name", "y_name", column))
        return F.when(F.isnotnull(column), min_rank + (tie_count - 1) / 2)

    def correlation(x: str, y: str) -> Column:
        return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))

    pairs = ", ".join(
        f"struct('{x}' AS x_name, '{y}' AS y_name, double({x}) AS x, double({y}) AS y)"
        for x, y in CORRELATED_PAIRS
    )
    observations = (
        scorecard.selectExpr(f"inline(array({pairs}))")
        .withColumns(
            {name: F.expr(f"if(x > 0 AND y > 0, {name}, NULL)") for name in "xy"}
        )
        .withColumns({"x_rank": average_rank("x"), "y_rank": average_rank("y")})
    )
    is_defined = F.expr(
        f"count(x) >= {MIN_DISTRICTS_FOR_CORRELATION} AND min(x) < max(x) AND min(y) < max(y)"
    )
    statistics = {
        "pearson": correlation("x", "y"),
        "spearman": correlation("x_rank", "y_rank"),
        "slope": F.regr_slope("y", "x"),
        "intercept": F.regr_intercept("y", "x"),
    }
    return observations.groupBy("x_name", "y_name").agg(
        F.count("x").cast("int").alias("district_count"),
        *(
            F.when(is_defined, statistic).alias(name)
            for name, statistic in statistics.items()
        ),
    )

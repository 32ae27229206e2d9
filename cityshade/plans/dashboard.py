"""Dashboard KPIs and chart series, computed from indicator tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.operators.relational import (
    only_positive,
    union_batches,
    with_global_mean,
)

NO_DISTRICT = "N/A"


def top_district(cooling: DataFrame) -> DataFrame:
    """Return the district with the most cooling spaces, breaking ties by lowest district code."""
    return cooling.orderBy(F.desc("cooling_space_count"), DISTRICT_COLUMN).limit(1)


def compute_kpis(
    air: DataFrame, green: DataFrame, trees: DataFrame, cooling: DataFrame
) -> DataFrame:
    """Return the five dashboard KPIs as a single row, even if every table is empty.

    Means are unweighted over years or districts, and exclude districts that have no trees or no green area.
    """
    metrics = union_batches(
        [
            air.select("avg_code_qual"),
            only_positive(green, "area_km2").select("area_km2"),
            only_positive(trees, "tree_count").select("tree_density"),
            top_district(cooling).select(DISTRICT_COLUMN),
        ]
    )
    return metrics.agg(
        F.zeroifnull(F.avg("avg_code_qual")).alias("avg_air_quality"),
        F.zeroifnull(F.sum("area_km2")).alias("total_green_area"),
        F.zeroifnull(F.avg("tree_density")).alias("avg_tree_density"),
        F.coalesce(F.min(DISTRICT_COLUMN), F.lit(NO_DISTRICT)).alias(
            "max_cooling_spaces_arr"
        ),
        F.zeroifnull(F.avg("area_km2")).alias("avg_area_km2"),
    )


def build_green_series(green: DataFrame) -> DataFrame:
    """Return the districts that have green area, sorted by district code."""
    return (
        only_positive(green, "area_km2")
        .select(DISTRICT_COLUMN, "area_km2")
        .orderBy(DISTRICT_COLUMN)
    )


def build_cooling_series(cooling: DataFrame) -> DataFrame:
    """Return the districts that have cooling spaces, sorted by district code."""
    return (
        only_positive(cooling, "cooling_space_count")
        .select(DISTRICT_COLUMN, "cooling_space_count")
        .orderBy(DISTRICT_COLUMN)
    )


def join_indicators(green: DataFrame, trees: DataFrame) -> DataFrame:
    """Join each district's green `area_km2` with its tree count and density."""
    return green.select(DISTRICT_COLUMN, "area_km2").join(
        trees.select(DISTRICT_COLUMN, "tree_count", "tree_density"), DISTRICT_COLUMN
    )


def compare_density_to_green_area(green: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the districts that have both trees and green area, sorted by ascending green area."""
    districts = only_positive(join_indicators(green, trees), "area_km2", "tree_count")
    return districts.drop("tree_count").orderBy("area_km2", DISTRICT_COLUMN)


def build_air_trend(air: DataFrame) -> DataFrame:
    """Return the yearly index in chronological order, with the mean over all rows as `series_mean`."""
    series = with_global_mean(
        air.select("year", "avg_code_qual"), "avg_code_qual", "series_mean"
    )
    return series.orderBy(F.asc_nulls_last("year"))

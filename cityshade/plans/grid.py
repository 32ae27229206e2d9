"""Spatial analysis on a 100-metre grid, for patterns below district level."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.operators.kmeans import ROUNDING_DECIMALS, fit_centres, nearest_centre
from cityshade.operators.outlines import project_valid_points
from cityshade.operators.proximity import join_nearest_site
from cityshade.plans.trees import get_tree_positions
from cityshade.workspace import materialize

CELL_COLUMNS = ("cell_x", "cell_y")
CELL_SIZE_M = 100
CLUSTER_COUNT = 5

_NEIGHBOURHOOD_OFFSETS = tuple(product((-1, 0, 1), repeat=2))
_NEIGHBOURHOOD_KM2 = len(_NEIGHBOURHOOD_OFFSETS) * CELL_SIZE_M**2 / 1_000_000


def with_grid_cell(points_df: DataFrame) -> DataFrame:
    """Add the grid cell of each point."""
    return points_df.withColumns(
        {
            f"cell_{axis}": F.floor(F.col(axis) / CELL_SIZE_M).cast("int")
            for axis in "xy"
        }
    )


def with_cell_centre(cells_df: DataFrame) -> DataFrame:
    """Add the `x` and `y` of each cell's centre."""
    return cells_df.withColumns(
        {axis: (F.col(f"cell_{axis}") + 0.5) * CELL_SIZE_M for axis in "xy"}
    )


def explode_cell_offsets(
    cells_df: DataFrame, offsets: Iterable[tuple[int, int]]
) -> DataFrame:
    """Explode each row to one shifted cell per offset. `step_no` is the offset index, and `is_own` flags (0, 0).

    Grouping the result by cell aggregates every neighbourhood in one shuffle, without a self-join.
    """
    offsets_sql = ", ".join(
        f"struct({east} AS east, {north} AS north)" for east, north in offsets
    )
    exploded_df = cells_df.select(
        "*", F.posexplode(F.expr(f"array({offsets_sql})")).alias("step_no", "step")
    )
    shifted_df = exploded_df.withColumns(
        {
            "cell_x": F.expr("cell_x + step.east"),
            "cell_y": F.expr("cell_y + step.north"),
        }
    )
    return shifted_df.withColumn(
        "is_own", F.expr("step.east = 0 AND step.north = 0")
    ).drop("step")


def get_tree_cells(trees_df: DataFrame) -> DataFrame:
    """Return the distinct cells that contain a tree. Nothing is counted, so trees need no prior deduplication."""
    return (
        with_grid_cell(project_valid_points(trees_df)).select(*CELL_COLUMNS).distinct()
    )


def count_trees_by_cell(trees_df: DataFrame) -> DataFrame:
    """Return the `tree_count` of each cell that contains a tree."""
    return (
        with_grid_cell(get_tree_positions(trees_df))
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("tree_count"))
    )


def build_density_grid(trees_df: DataFrame) -> DataFrame:
    """Return the occupied cells, with trees per square kilometre over each cell and its eight neighbours."""
    cell_tree_count = F.sum(F.when(F.col("is_own"), F.col("tree_count")))
    return (
        explode_cell_offsets(count_trees_by_cell(trees_df), _NEIGHBOURHOOD_OFFSETS)
        .groupBy(*CELL_COLUMNS)
        .agg(
            cell_tree_count.alias("tree_count"),
            (F.sum("tree_count") / _NEIGHBOURHOOD_KM2).alias("smoothed_density"),
        )
        .where(F.isnotnull("tree_count"))
    )


def with_nearest_cooling(
    cells_df: DataFrame, cooling_spaces_df: DataFrame
) -> DataFrame:
    """Add the `recordid` and `distance_m` of the cooling space nearest to each cell's centre."""
    sites_df = project_valid_points(cooling_spaces_df.select("recordid", "lon", "lat"))
    return join_nearest_site(with_cell_centre(cells_df), sites_df, "recordid").drop(
        "x", "y"
    )


def cluster_cells(
    trees_df: DataFrame,
    cooling_spaces_df: DataFrame,
    cluster_count: int = CLUSTER_COUNT,
) -> DataFrame:
    """Cluster occupied cells with k-means on tree cover and cooling distance. Type 1 has the lowest mean tree count."""
    cells_df = materialize(
        with_nearest_cooling(build_density_grid(trees_df), cooling_spaces_df).drop(
            "recordid"
        )
    )
    log_features = {
        f"z_{name}": F.log1p(name)
        for name in ("tree_count", "smoothed_density", "distance_m")
    }
    stats_df = cells_df.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in log_features.values()
        )
    )
    scaled_features = {
        name: (
            (feature - round(mean, ROUNDING_DECIMALS))
            / float(f"{stddev:.{ROUNDING_DECIMALS}g}")
            if has_variance
            else F.lit(0.0)
        )
        for (name, feature), (mean, stddev, has_variance) in zip(
            log_features.items(), stats_df.first()
        )
    }
    scaled_df = cells_df.withColumns(scaled_features)
    centres = fit_centres(scaled_df, list(scaled_features), CELL_COLUMNS, cluster_count)
    clustered_df = scaled_df.withColumn(
        "centre", nearest_centre(list(scaled_features), centres)
    )
    cluster_means = (
        clustered_df.groupBy("centre").agg(F.avg("tree_count").alias("mean")).collect()
    )
    sorted_cluster_ids = [
        row.centre
        for row in sorted(cluster_means, key=lambda row: (row.mean, row.centre))
    ]
    cell_type = F.array_position(
        F.lit(sorted_cluster_ids).cast("array<int>"), F.col("centre")
    ).cast("int")
    return clustered_df.select(*cells_df.columns, cell_type.alias("cell_type"))

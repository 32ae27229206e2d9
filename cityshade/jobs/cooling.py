"""Analyses of cooling spaces and their accessibility."""

from pyspark.sql import DataFrame, SparkSession

from cityshade.plans import cooling, grid, revisions
from cityshade.sinks.versioned import replace_table
from cityshade.sources.tables import read_table, read_tables
from cityshade.workspace import resolve_output_folder


def cooling_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's cooling spaces by type, opening status and heatwave opening."""
    return cooling.count_by_facet(read_table(spark, data_dir, "raw_cooling_spaces"))


def cooling_space_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history table that tracks changes to each site's district or opening status."""
    history_df = revisions.build_site_history(
        read_table(spark, data_dir, "raw_cooling_spaces")
    )
    return replace_table(
        history_df, f"{resolve_output_folder(spark, output_dir)}/cooling_space_history"
    )


def trees_near_cooling_spaces(
    spark: SparkSession, data_dir: str, radius_m: float = cooling.SHADE_RADIUS_M
) -> DataFrame:
    """Measure the tree cover around each cooling space."""
    return cooling.summarize_nearby_trees(
        *_read_trees_and_sites(spark, data_dir), radius_m
    )


def nearest_cooling_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest cooling space for every grid cell that contains a tree."""
    trees_df, sites_df = _read_trees_and_sites(spark, data_dir)
    return grid.with_nearest_cooling(grid.get_tree_cells(trees_df), sites_df)


def cooling_access_gaps(
    spark: SparkSession, data_dir: str, distance_m: float = cooling.WALKING_DISTANCE_M
) -> DataFrame:
    """Estimate how much of each district has no heatwave refuge within walking distance."""
    return cooling.compute_access_gaps(
        *_read_trees_and_sites(spark, data_dir), distance_m
    )


def cooling_site_selection(
    spark: SparkSession, data_dir: str, site_count: int = cooling.NEW_SITE_COUNT
) -> DataFrame:
    """Propose locations for new cooling spaces, each maximising coverage of the remaining unserved area."""
    return cooling.propose_sites(*_read_trees_and_sites(spark, data_dir), site_count)


def neighbourhood_types(
    spark: SparkSession, data_dir: str, type_count: int = grid.CLUSTER_COUNT
) -> DataFrame:
    """Cluster grid cells by tree cover and distance to cooling spaces to identify heat-exposed neighbourhoods."""
    return grid.cluster_cells(*_read_trees_and_sites(spark, data_dir), type_count)


def _read_trees_and_sites(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_trees", "raw_cooling_spaces")

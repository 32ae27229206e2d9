"""Tree inventory analysis and planting recommendation jobs."""

from pyspark.sql import DataFrame, SparkSession

from cityshade.plans import grid, planting, trees, vegetation
from cityshade.sources.tables import read_table, read_tables


def locate_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tree to a district by its coordinates, to audit labels and recover trees without a valid label."""
    return trees.compare_district_assignments(
        *read_tables(spark, data_dir, "raw_trees", "raw_arrondissements")
    )


def trees_per_green_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trees within each green space."""
    return trees.count_trees_in_spaces(
        *read_tables(spark, data_dir, "raw_trees", "raw_green_spaces")
    )


def tree_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tree density on a 100-metre grid, with a smoothed value for heat maps."""
    return grid.build_density_grid(read_table(spark, data_dir, "raw_trees"))


def tree_groves(
    spark: SparkSession, data_dir: str, gap_m: float = trees.GROVE_GAP_M
) -> DataFrame:
    """Cluster nearby trees into groves and tree lines to identify continuous shade and isolated trees."""
    return trees.find_groves(read_table(spark, data_dir, "raw_trees"), gap_m)


def approx_distinct_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tree and address counts per district, as a cheap check on duplicates and coverage."""
    return trees.estimate_distinct_counts(read_table(spark, data_dir, "raw_trees"))


def tree_audit_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = trees.AUDIT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of trees, stratified by district, for a field audit."""
    return trees.draw_audit_sample(read_table(spark, data_dir, "raw_trees"), size, seed)


def vegetation_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize green area, trunk cross-sectional area and tree diversity per district."""
    return vegetation.summarize_district_vegetation(
        *read_tables(spark, data_dir, "raw_trees", "raw_green_spaces")
    )


def tree_height_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and implausible tree heights from circumference and genus."""
    return vegetation.estimate_heights(read_table(spark, data_dir, "raw_trees"))


def planting_need_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model tree count as a function of green-space area, and flag spaces far below their predicted count."""
    return planting.estimate_planting_needs(
        *read_tables(spark, data_dir, "raw_trees", "raw_green_spaces")
    )


def tree_planting_plan(
    spark: SparkSession, data_dir: str, budget: int = planting.TREE_BUDGET
) -> DataFrame:
    """Recommend the grid cells where `budget` new trees would most reduce shade, green-area and cooling deficits."""
    tables = read_tables(
        spark,
        data_dir,
        "raw_trees",
        "raw_green_spaces",
        "raw_cooling_spaces",
        "raw_arrondissements",
    )
    return planting.build_planting_plan(*tables, budget)

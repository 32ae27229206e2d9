"""Green-space analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from cityshade.plans import corridors, green_area, land
from cityshade.sources.tables import read_table, read_tables


def green_area_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate green area by district and space type, with subtotals and a city total."""
    return green_area.aggregate_area_by_type(
        read_table(spark, data_dir, "raw_green_spaces")
    )


def approx_green_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of green-space area per district."""
    return green_area.estimate_area_percentiles(
        read_table(spark, data_dir, "raw_green_spaces")
    )


def largest_green_spaces(
    spark: SparkSession, data_dir: str, count: int = green_area.LARGEST_SPACE_COUNT
) -> DataFrame:
    """List each district's largest green spaces with their share of its green area."""
    return green_area.find_largest_spaces(
        read_table(spark, data_dir, "raw_green_spaces"), count
    )


def green_area_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how polygon holes, dropped multipolygons, duplicates and stale revisions affect each district's published area."""
    return green_area.reconcile_areas(read_table(spark, data_dir, "raw_green_spaces"))


def green_space_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping green spaces, whose intersection is double-counted in the district total."""
    return green_area.find_overlaps(read_table(spark, data_dir, "raw_green_spaces"))


def dissolved_green_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's dissolved green area, counting polygon overlaps once."""
    return green_area.compute_dissolved_area(
        read_table(spark, data_dir, "raw_green_spaces")
    )


def green_area_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate green area to districts by boundary rather than by postcode."""
    return green_area.allocate_area_by_boundary(
        *read_tables(spark, data_dir, "raw_green_spaces", "raw_arrondissements")
    )


def heatwave_green_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the green area that is open during heatwaves in each district."""
    return green_area.compute_heatwave_refuge_area(
        *read_tables(spark, data_dir, "raw_cooling_spaces", "raw_green_spaces")
    )


def green_corridors(
    spark: SparkSession, data_dir: str, gap_m: float = corridors.CORRIDOR_GAP_M
) -> DataFrame:
    """Cluster nearby green spaces into corridors to identify connected and isolated spaces."""
    return corridors.find_corridors(
        read_table(spark, data_dir, "raw_green_spaces"), gap_m
    )


def green_area_per_resident(
    spark: SparkSession, data_dir: str, distance_m: float = land.WALKING_DISTANCE_M
) -> DataFrame:
    """Allocate each green space's area to nearby residents to show where green space is overcrowded or missing."""
    return land.compute_area_per_resident(
        *read_tables(spark, data_dir, "raw_residents", "raw_green_spaces"), distance_m
    )


def land_cover_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the water, building, paved, green and plantable area of each 100-metre grid cell."""
    return land.build_land_cover_grid(
        *read_tables(spark, data_dir, "raw_land_cover", "raw_green_spaces")
    )

"""Individual steps of the indicator and dashboard jobs, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.functions import districts, numbers, text
from cityshade.functions.air import BEST_LEVEL, WORST_LEVEL
from cityshade.functions.wkt import rings_to_wkt
from cityshade.jobs.indicators import compute
from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.operators.relational import (
    only_positive,
    union_batches,
    with_global_mean,
)
from cityshade.plans import air, dashboard, indicators
from cityshade.plans.indicators import AIR_QUALITY, GREEN_SPACES, TREE_DENSITY
from cityshade.schemas import DAY_COUNT_COLUMNS
from cityshade.sinks.files import write_csv
from cityshade.sources.exports import extract_export_headers
from cityshade.sources.files import read_csv_with_schema
from cityshade.sources.tables import read_table, read_tables
from cityshade.workspace import resolve_output_folder, repartition_if_small


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "raw_trees",
) -> DataFrame:
    """Write an input table to CSV and return the rows read back from it."""
    df = read_table(spark, data_dir, table)
    path = f"{resolve_output_folder(spark, output_dir)}/{table}.csv"
    write_csv(df, path)
    return read_csv_with_schema(spark, path, df.schema)


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and normalized column names of each export."""
    headers = extract_export_headers(read_table(spark, data_dir, "export_lines"))
    names = headers.select(
        "run_id", F.posexplode("header").alias("position", "written_name")
    )
    return names.withColumn("column_name", text.header_name(F.col("written_name")))


def district_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree row's label and the district parsed from it."""
    labels = read_table(spark, data_dir, "raw_trees").selectExpr(
        "idbase", "arrondissement AS raw_key"
    )
    return labels.withColumn(
        DISTRICT_COLUMN, districts.district_from_label(F.col("raw_key"))
    )


def district_from_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each green-space row's postcode and the district parsed from it."""
    postcodes = read_table(spark, data_dir, "raw_green_spaces").selectExpr(
        "recordid", "adresse_codepostal AS raw_key"
    )
    return postcodes.withColumn(
        DISTRICT_COLUMN, districts.district_from_postcode(F.col("raw_key"))
    )


def district_from_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cooling-space row's free-form code and the district parsed from it."""
    codes = read_table(spark, data_dir, "raw_cooling_spaces").selectExpr(
        "recordid", "arrondissement AS raw_key"
    )
    return codes.withColumn(
        DISTRICT_COLUMN, districts.district_from_any(F.col("raw_key"))
    )


def district_from_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw district number, its code, and the tree count joined on that code."""
    raw_districts, trees = read_tables(
        spark, data_dir, "raw_arrondissements", "raw_trees"
    )
    codes = raw_districts.select(
        "c_ar", districts.district_from_number(F.col("c_ar")).alias(DISTRICT_COLUMN)
    )
    return codes.join(
        indicators.count_trees_by_district(trees), DISTRICT_COLUMN, "left"
    ).select("c_ar", DISTRICT_COLUMN, "tree_count")


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and title-cased name of each district and green-space row."""
    raw_districts, spaces = read_tables(
        spark, data_dir, "raw_arrondissements", "raw_green_spaces"
    )
    names = raw_districts.selectExpr("recordid", "l_aroff AS written_name").union(
        spaces.select("recordid", "nom_ev")
    )
    return names.withColumn("name", text.title_case(F.col("written_name")))


def geometry_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert district and green-space geometries to WKT, skipping rows without a geometry."""
    df = union_batches(
        read_tables(spark, data_dir, "raw_arrondissements", "raw_green_spaces")
    )
    return indicators.parse_valid_rings(repartition_if_small(df)).select(
        "recordid", rings_to_wkt(F.col("rings")).alias("geometry")
    )


def filter_in_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree rows that map to a valid district."""
    return indicators.clean_tree_districts(read_table(spark, data_dir, "raw_trees"))


def count_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tree rows per district, omitting districts without trees."""
    return (
        filter_in_domain(spark, data_dir)
        .groupBy(DISTRICT_COLUMN)
        .agg(F.count("*").alias("tree_count"))
    )


def densify_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tree rows per district, zero-filling districts without trees."""
    return indicators.count_trees_by_district(read_table(spark, data_dir, "raw_trees"))


def lookup_district_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each district's declared area to its tree count."""
    trees, raw_districts = read_tables(
        spark, data_dir, "raw_trees", "raw_arrondissements"
    )
    return indicators.with_district_area(
        indicators.count_trees_by_district(trees), raw_districts
    )


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each district's tree count by its area, without writing the processed file."""
    return compute(TREE_DENSITY, spark, data_dir)


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts included in the mean tree density: those with a positive tree count."""
    return only_positive(density(spark, data_dir), "tree_count")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green-space rows that have both a district and a geometry, with their areas."""
    space_areas = indicators.measure_green_spaces(
        read_table(spark, data_dir, "raw_green_spaces")
    )
    return space_areas.select("recordid", DISTRICT_COLUMN, "area_m2")


def sum_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum green area per district, omitting districts without green spaces."""
    return (
        filter_not_null(spark, data_dir)
        .groupBy(DISTRICT_COLUMN)
        .agg(F.sum("area_m2").alias("area_m2"))
    )


def m2_to_km2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid green space's area in square metres and square kilometres."""
    return filter_not_null(spark, data_dir).withColumn(
        "area_km2", numbers.m2_to_km2(F.col("area_m2"))
    )


def join_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join green area to tree count and density for every district, including those where either is 0."""
    return dashboard.join_indicators(
        compute(GREEN_SPACES, spark, data_dir), density(spark, data_dir)
    )


def filtered_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of the districts' positive green areas."""
    positive_areas = only_positive(compute(GREEN_SPACES, spark, data_dir), "area_km2")
    return positive_areas.selectExpr(
        "count(*) district_count",
        "sum(area_km2) total_green_area",
        "avg(area_km2) avg_area_km2",
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each zone's daily readings to match the city's yearly day-count schema, zero-filling missing levels."""
    readings = air.get_latest_readings(read_table(spark, data_dir, "raw_air_daily"))
    by_zone_year = readings.groupBy("code_zone", F.year("date_ech").alias("annee"))
    counts = by_zone_year.pivot(
        "indice", list(range(BEST_LEVEL, WORST_LEVEL + 1))
    ).count()
    return counts.toDF("code_zone", "annee", *DAY_COUNT_COLUMNS).fillna(0)


def weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's yearly day counts with the resulting weighted index."""
    return quality_band(spark, data_dir).drop("lib_qual")


def quality_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's yearly day counts, weighted index and air-quality band."""
    return indicators.with_air_index(fill_nulls(spark, data_dir), DAY_COUNT_COLUMNS)


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's yearly index using the column names of the published air-quality table."""
    return (
        quality_band(spark, data_dir)
        .withColumnRenamed("annee", "year")
        .select("code_zone", *AIR_QUALITY.columns)
    )


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and unweighted mean of the zones' yearly indexes."""
    return select_rename(spark, data_dir).selectExpr(
        "count(avg_code_qual) zone_years", "avg(avg_code_qual) mean_index"
    )


def series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the global mean tree density to each district included in that mean."""
    return with_global_mean(
        filter_positive(spark, data_dir), "tree_density", "series_mean"
    )


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort districts by ascending tree density, nulls last."""
    return density(spark, data_dir).orderBy(
        F.asc_nulls_last("tree_density"), DISTRICT_COLUMN
    )

"""Dashboard KPIs, chart series, exports and district comparisons.

These jobs compute the indicators from the raw tables in `data_dir`. With `from_published`, they treat `data_dir` as
an output directory and read its published tables, raising an error if a table was never accepted for publishing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.jobs.indicators import compute
from cityshade.jobs.publish import published
from cityshade.operators.columns import get_published_types
from cityshade.operators.districts import DISTRICT_COLUMN
from cityshade.plans import dashboard, scorecard
from cityshade.plans.indicators import (
    AIR_QUALITY,
    COOLING_SPACES,
    GREEN_SPACES,
    TREE_DENSITY,
    Indicator,
)
from cityshade.schemas import to_ddl
from cityshade.sinks.files import write_csv, write_json
from cityshade.workspace import run_concurrently, new_folder_path, resolve_output_folder


def dashboard_kpis(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Compute the five dashboard KPIs."""
    indicators = AIR_QUALITY, GREEN_SPACES, TREE_DENSITY, COOLING_SPACES
    return dashboard.compute_kpis(
        *_load_indicators(spark, data_dir, from_published, *indicators)
    )


def green_spaces_series(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Return the green area per district for the bar chart, excluding districts with none."""
    return dashboard.build_green_series(
        *_load_indicators(spark, data_dir, from_published, GREEN_SPACES)
    )


def tree_density_vs_green(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Return each district's tree density and green area for the scatter chart."""
    return dashboard.compare_density_to_green_area(
        *_load_indicators(spark, data_dir, from_published, GREEN_SPACES, TREE_DENSITY)
    )


def cooling_spaces_series(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Return the cooling space count per district for the radar chart, excluding districts with none."""
    return dashboard.build_cooling_series(
        *_load_indicators(spark, data_dir, from_published, COOLING_SPACES)
    )


def air_quality_trend(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Return the yearly air-quality index in chronological order, with the overall mean, for the line chart."""
    return dashboard.build_air_trend(
        *_load_indicators(spark, data_dir, from_published, AIR_QUALITY)
    )


def top_district(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Find the district with the most cooling spaces."""
    return dashboard.top_district(
        *_load_indicators(spark, data_dir, from_published, COOLING_SPACES)
    )


def air_quality_json_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_published: bool = False,
) -> DataFrame:
    """Export the air-quality table as JSON, then read back and return each record with its key count."""
    path = f"{resolve_output_folder(spark, output_dir)}/exports/air_quality.json"
    write_json(*_load_indicators(spark, data_dir, from_published, AIR_QUALITY), path)
    records_df = spark.read.text(path).select(
        F.from_json("value", to_ddl(AIR_QUALITY.columns)).alias("record"),
        F.array_size(F.json_object_keys("value")).alias("member_count"),
    )
    return records_df.select("record.*", "member_count")


def green_spaces_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_published: bool = False,
) -> DataFrame:
    """Export the published green areas above 0 to a single sorted CSV file, then read back and return its rows."""
    path = f"{resolve_output_folder(spark, output_dir)}/exports/green_spaces.csv"
    series_df = dashboard.build_green_series(
        table_scan(spark, data_dir, from_published)
    )
    # There is at most one row per district, so it is safe to write a single partition and read it back as one row.
    write_csv(series_df.coalesce(1), path)
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", "\n")).alias("line_no", "line")
    )
    parsed_row = F.from_csv("line", series_df.schema.toDDL())
    return (
        lines_df.where("line_no > 0 AND line != ''")
        .select("line_no", parsed_row.alias("row"))
        .select("line_no", "row.*")
    )


def table_scan(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Read each district's green area from the catalog, staging it in a separate database when using raw tables."""
    warehouse = published(
        spark, data_dir if from_published else new_folder_path(spark, "private")
    )
    if not from_published:
        green_spaces_df = compute(GREEN_SPACES, spark, data_dir)
        warehouse.replace(
            GREEN_SPACES.table, green_spaces_df, get_published_types(green_spaces_df)
        )
    return warehouse.read(GREEN_SPACES.table, DISTRICT_COLUMN, "area_km2")


def district_scorecard(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Combine the indicators by district and rank the districts on each one."""
    indicators = TREE_DENSITY, GREEN_SPACES, COOLING_SPACES
    return scorecard.build_scorecard(
        *_load_indicators(spark, data_dir, from_published, *indicators)
    )


def indicator_correlations(
    spark: SparkSession, data_dir: str, from_published: bool = False
) -> DataFrame:
    """Compute correlations between green area, tree density and cooling spaces across districts."""
    return scorecard.compute_correlations(
        district_scorecard(spark, data_dir, from_published)
    )


def _load_indicators(
    spark: SparkSession, data_dir: str, from_published: bool, *indicators: Indicator
) -> list[DataFrame]:
    if from_published:
        return [
            published(spark, data_dir).read(indicator.table) for indicator in indicators
        ]
    return run_concurrently(
        spark, indicators, lambda indicator: compute(indicator, spark, data_dir)
    )

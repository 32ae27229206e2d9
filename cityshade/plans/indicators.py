"""The five indicator tables.

Rows are counted as delivered, including duplicates and superseded revisions. `plans.green_area` quantifies the impact.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityshade.functions.air import quality_band, weighted_index
from cityshade.functions.districts import (
    district_from_any,
    district_from_label,
    district_from_number,
    district_from_postcode,
)
from cityshade.functions.numbers import density, m2_to_km2
from cityshade.functions.planar import summed_area
from cityshade.functions.rings import valid_rings
from cityshade.functions.text import title_case
from cityshade.functions.wkt import rings_to_wkt
from cityshade.operators.districts import (
    DISTRICT_COLUMN,
    aggregate_by_district,
    assign_districts,
)
from cityshade.operators.relational import with_column_evaluated_once
from cityshade.schemas import DAY_COUNT_COLUMNS
from cityshade.workspace import repartition_if_small


def clean_tree_districts(trees: DataFrame) -> DataFrame:
    """Replace each tree's district label with the district code, dropping unmatched rows."""
    return assign_districts(trees, district_from_label(F.col("arrondissement")))


def clean_green_space_districts(green_spaces: DataFrame) -> DataFrame:
    """Derive each green space's district code from its postcode, dropping unmatched rows."""
    return assign_districts(
        green_spaces, district_from_postcode(F.col("adresse_codepostal"))
    )


def clean_cooling_space_districts(cooling_spaces: DataFrame) -> DataFrame:
    """Normalise each cooling space's free-form district code, dropping unmatched rows."""
    return assign_districts(cooling_spaces, district_from_any(F.col("arrondissement")))


def parse_valid_rings(df: DataFrame) -> DataFrame:
    """Parse the coordinates into valid `rings`, dropping rows that have none."""
    return with_column_evaluated_once(
        df, "rings", valid_rings(F.col("geom_coordinates"))
    ).where("array_size(rings) > 0")


def measure_green_spaces(green_spaces: DataFrame) -> DataFrame:
    """Return the rows that count towards a district's green area, with their district and `area_m2`."""
    parsed_df = parse_valid_rings(
        repartition_if_small(clean_green_space_districts(green_spaces))
    )
    return parsed_df.withColumn("area_m2", summed_area(F.col("rings")))


def with_district_area(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add each district's declared `area_km2`, or null if it is missing from `districts`."""
    areas_df = districts.select(
        district_from_number(F.col("c_ar")).alias(DISTRICT_COLUMN),
        m2_to_km2(F.col("surface")).alias("area_km2"),
    )
    return df.join(areas_df, DISTRICT_COLUMN, "left")


def count_trees_by_district(trees: DataFrame) -> DataFrame:
    """Return the `tree_count` of every district. Pre-aggregating by label means each label is cleaned only once."""
    return aggregate_by_district(
        clean_tree_districts(trees.groupBy("arrondissement").count()),
        tree_count=F.sum("count"),
    )


def with_tree_density(counts_df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the district area and trees per square kilometre to the tree counts."""
    trees_per_km2 = density(F.col("tree_count"), F.col("area_km2"))
    return with_district_area(counts_df, districts).withColumn(
        "tree_density", trees_per_km2
    )


def tree_density(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the tree count, declared area and trees per square kilometre of every district."""
    return with_tree_density(count_trees_by_district(trees), districts)


def green_space_area(green_spaces: DataFrame) -> DataFrame:
    """Sum the projected green area per district. Holes add to the area, and four-level multipolygons are excluded."""
    totals_df = aggregate_by_district(
        measure_green_spaces(green_spaces), area_m2=F.sum("area_m2")
    )
    return totals_df.withColumn("area_km2", m2_to_km2(F.col("area_m2")))


def with_air_index(df: DataFrame, day_count_columns: Iterable[str]) -> DataFrame:
    """Add the weighted air quality index and its band, from six columns that count the days at each level."""
    indexed_df = df.withColumn(
        "avg_code_qual", weighted_index([F.col(name) for name in day_count_columns])
    )
    return indexed_df.withColumn("lib_qual", quality_band(F.col("avg_code_qual")))


def air_quality_index(air_quality: DataFrame) -> DataFrame:
    """Compute the weighted air quality index and its band for each row of yearly day counts."""
    return with_air_index(air_quality, DAY_COUNT_COLUMNS).selectExpr(
        "annee AS year", "avg_code_qual", "lib_qual"
    )


def cooling_space_counts(cooling_spaces: DataFrame) -> DataFrame:
    """Count the cooling-space records in every district."""
    return aggregate_by_district(
        clean_cooling_space_districts(cooling_spaces), cooling_space_count=F.count("*")
    )


def district_dimension(districts: DataFrame) -> DataFrame:
    """Return the code, name, declared area and WKT boundary (in degrees) of each numbered district with a boundary."""
    return parse_valid_rings(districts.where(F.isnotnull("c_ar"))).select(
        district_from_number(F.col("c_ar")).alias(DISTRICT_COLUMN),
        title_case(F.col("l_aroff")).alias("name"),
        m2_to_km2(F.col("surface")).alias("area_km2"),
        rings_to_wkt(F.col("rings")).alias("geometry"),
    )


class Indicator(NamedTuple):
    """Definition of how an indicator is computed, stored and published. The first of `columns` is the primary key."""

    table: str
    file_name: str
    datasets: tuple[str, ...]
    compute: Callable[..., DataFrame]
    columns: Mapping[str, str]
    measure: str

    @property
    def key(self) -> str:
        """The primary key column, which must be unique and non-null in the published table."""
        return next(iter(self.columns))

    def path(self, output_dir: str) -> str:
        """Return the path of the indicator's processed CSV."""
        return f"{output_dir}/processed/{self.file_name}.csv"


TREE_DENSITY = Indicator(
    table="tree_density",
    file_name="processed_tree_density",
    datasets=("trees", "arrondissements"),
    compute=tree_density,
    columns={
        DISTRICT_COLUMN: "string",
        "tree_count": "bigint",
        "area_km2": "double",
        "tree_density": "double",
    },
    measure="tree_count",
)
GREEN_SPACES = Indicator(
    table="green_spaces",
    file_name="processed_green_spaces",
    datasets=("green_spaces",),
    compute=green_space_area,
    columns={DISTRICT_COLUMN: "string", "area_m2": "double", "area_km2": "double"},
    measure="area_m2",
)
AIR_QUALITY = Indicator(
    table="air_quality",
    file_name="processed_air_quality",
    datasets=("air_quality",),
    compute=air_quality_index,
    columns={"year": "int", "avg_code_qual": "double", "lib_qual": "string"},
    measure="avg_code_qual",
)
COOLING_SPACES = Indicator(
    table="cooling_spaces_counts",
    file_name="processed_cooling_spaces",
    datasets=("cooling_spaces",),
    compute=cooling_space_counts,
    columns={DISTRICT_COLUMN: "string", "cooling_space_count": "bigint"},
    measure="cooling_space_count",
)
DISTRICTS = Indicator(
    table="arrondissements",
    file_name="processed_arrondissements",
    datasets=("arrondissements",),
    compute=district_dimension,
    columns={
        DISTRICT_COLUMN: "string",
        "name": "string",
        "area_km2": "double",
        "geometry": "string",
    },
    measure="area_km2",
)
INDICATORS = (TREE_DENSITY, GREEN_SPACES, AIR_QUALITY, COOLING_SPACES, DISTRICTS)

"""Helpers for building tables with one row per district."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.functions.districts import district_codes
from cityshade.operators.relational import with_non_null_column

DISTRICT_COLUMN = "arrondissement"


def build_district_codes(spark: SparkSession) -> DataFrame:
    """Return a DataFrame of the valid district codes."""
    return spark.range(1, numPartitions=1).select(
        F.explode(district_codes()).alias(DISTRICT_COLUMN)
    )


def assign_districts(df: DataFrame, district_code: Column) -> DataFrame:
    """Set the district column to the cleaned `district_code`, and drop rows where it is null."""
    return with_non_null_column(df, DISTRICT_COLUMN, district_code)


def fill_missing_districts(totals: DataFrame) -> DataFrame:
    """Return `totals` with a row for every district, filling missing values with 0."""
    filled_columns = {
        name: F.coalesce(name, F.lit(0))
        for name in totals.columns
        if name != DISTRICT_COLUMN
    }
    return (
        build_district_codes(totals.sparkSession)
        .join(totals, DISTRICT_COLUMN, "left")
        .withColumns(filled_columns)
    )


def aggregate_by_district(df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate by district, filling districts that have no rows with 0.

    Only partial aggregates are shuffled, so skew across districts does not matter.
    """
    return fill_missing_districts(
        df.groupBy(DISTRICT_COLUMN).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
    )

"""Analyses of the daily air-quality bulletins."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from cityshade.jobs.indicators import compute
from cityshade.plans import air, forecast
from cityshade.plans.indicators import TREE_DENSITY
from cityshade.sources.tables import read_table


def air_quality_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily bulletins into yearly day counts, index and band for each zone."""
    return air.compute_yearly_index(read_table(spark, data_dir, "raw_air_daily"))


def air_quality_rolling_mean(
    spark: SparkSession, data_dir: str, days: int = air.ROLLING_DAYS
) -> DataFrame:
    """Compute each zone's rolling air-quality index and its overall mean."""
    return air.compute_rolling_index(read_table(spark, data_dir, "raw_air_daily"), days)


def air_pollution_episodes(
    spark: SparkSession, data_dir: str, shortest_days: int = air.MIN_EPISODE_DAYS
) -> DataFrame:
    """Find runs of consecutive days with poor air quality in each zone."""
    return air.find_pollution_episodes(
        read_table(spark, data_dir, "raw_air_daily"), shortest_days
    )


def tree_density_vs_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's yearly index with its tree density to test whether trees correlate with cleaner air."""
    return air.compare_index_to_tree_density(
        read_table(spark, data_dir, "raw_air_daily"),
        compute(TREE_DENSITY, spark, data_dir),
    )


def air_quality_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = forecast.FIRST_FORECAST_DAY,
) -> DataFrame:
    """Forecast each zone's next-day level from `first_day` onwards, alongside the observed level."""
    return forecast.next_day_forecast(
        read_table(spark, data_dir, "raw_air_daily"), first_day
    )

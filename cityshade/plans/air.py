"""Air quality metrics computed from the daily bulletins.

Bulletins are first deduplicated to one reading per zone and day. This bounds the size of each window partitioned by
zone, regardless of how many bulletins the zone had.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityshade.functions.air import (
    BEST_LEVEL,
    FIRST_BAD_LEVEL,
    WORST_LEVEL,
    level_weight,
)
from cityshade.functions.districts import district_from_postcode
from cityshade.operators.districts import DISTRICT_COLUMN, assign_districts
from cityshade.operators.relational import max_row_per_key
from cityshade.plans.indicators import with_air_index
from cityshade.schemas import AIR_LEVELS

READING_KEY = ("code_zone", "date_ech")
ROLLING_DAYS = 30
MIN_EPISODE_DAYS = 3


def get_latest_readings(bulletins: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid bulletin per zone and day, breaking ties by worst level, then by greatest `columns`."""
    order_columns = ["date_dif", "indice", *columns]
    valid_bulletins = bulletins.where(F.col("indice").between(BEST_LEVEL, WORST_LEVEL))
    return max_row_per_key(
        valid_bulletins.select(*READING_KEY, *order_columns), READING_KEY, order_columns
    )


def get_district_readings(readings: DataFrame) -> DataFrame:
    """Return the readings whose postcode maps to a district, adding the district code and the level's `weight`."""
    weighted = readings.withColumn("weight", level_weight(F.col("indice")))
    return assign_districts(weighted, district_from_postcode(F.col("code_postal")))


def compute_yearly_index(bulletins: DataFrame) -> DataFrame:
    """Count the days at each level per zone and year, and add the weighted index and its band."""
    level_by_column = {
        f"days_{name}": level for level, name in enumerate(AIR_LEVELS, BEST_LEVEL)
    }
    by_zone_year = get_latest_readings(bulletins).groupBy(
        "code_zone", F.year("date_ech").alias("year")
    )
    counts = by_zone_year.agg(
        *(
            F.count_if(F.col("indice") == level).alias(name)
            for name, level in level_by_column.items()
        )
    )
    return with_air_index(counts, level_by_column)


def compute_rolling_index(
    bulletins: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """For each reading, compute the zone's index over the trailing `window_days` calendar days and over all time."""
    zone_window = Window.partitionBy("code_zone").orderBy(F.unix_date("date_ech"))
    rolling_window = zone_window.rangeBetween(1 - window_days, 0)
    unbounded_window = zone_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted = get_latest_readings(bulletins).withColumn(
        "weight", level_weight(F.col("indice"))
    )
    return weighted.select(
        *READING_KEY,
        F.count("*").over(rolling_window).cast("int").alias("window_days"),
        F.avg("weight").over(rolling_window).alias("rolling_code_qual"),
        F.avg("weight").over(unbounded_window).alias("zone_mean"),
    )


def find_pollution_episodes(
    bulletins: DataFrame, min_days: int = MIN_EPISODE_DAYS
) -> DataFrame:
    """Find episodes of consecutive days with bad air quality per zone. A day without a reading ends an episode."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    episode_id = F.unix_date("date_ech") - F.row_number().over(
        Window.partitionBy("code_zone").orderBy("date_ech")
    )
    return (
        get_latest_readings(bulletins)
        .where(F.col("indice") >= FIRST_BAD_LEVEL)
        .withColumn("spell", episode_id)
        .groupBy("code_zone", "spell")
        .agg(
            F.min("date_ech").alias("first_day"),
            F.max("date_ech").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("indice").alias("peak_indice"),
        )
        .where(F.col("day_count") >= min_days)
        .drop("spell")
    )


def compare_index_to_tree_density(
    bulletins: DataFrame, tree_density: DataFrame
) -> DataFrame:
    """Return each district's yearly index with the citywide index for that year and the district's tree density."""
    yearly_totals = (
        get_district_readings(get_latest_readings(bulletins, "code_postal"))
        .groupBy(DISTRICT_COLUMN, F.year("date_ech").alias("year"))
        .agg(F.count("*").alias("zone_days"), F.sum("weight").alias("weight"))
    )
    year_window = Window.partitionBy("year")
    return yearly_totals.select(
        DISTRICT_COLUMN,
        "year",
        "zone_days",
        (F.col("weight") / F.col("zone_days")).alias("avg_code_qual"),
        (
            F.sum("weight").over(year_window) / F.sum("zone_days").over(year_window)
        ).alias("city_avg_code_qual"),
    ).join(tree_density.select(DISTRICT_COLUMN, "tree_density"), DISTRICT_COLUMN)

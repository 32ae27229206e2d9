"""Forecast each zone's air-quality level one day ahead."""

import datetime
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityshade.functions.air import BEST_LEVEL, WORST_LEVEL
from cityshade.operators.lookup import LookupTable
from cityshade.plans.air import READING_KEY, get_latest_readings
from cityshade.workspace import materialize

FIRST_FORECAST_DAY = datetime.date(2024, 7, 1)

# Pseudo-count, in days, that shrinks a zone's mean offset from the citywide level towards 0.
PRIOR_DAYS = 10

# A small ridge penalty keeps the fit well-defined when there are few training days.
RIDGE_PENALTY = 0.001

# Coefficients are rounded so that floating-point summation order does not affect the forecasts.
COEFFICIENT_DECIMALS = 6

_DAYS_PER_YEAR = 365.25


def next_day_forecast(
    bulletins: DataFrame, start_date: datetime.date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return predicted and actual levels for each reading from `start_date` onwards that has a previous-day reading.

    A linear model is trained on the earlier days. Without training data, the forecast is the previous day's level.
    """
    samples = materialize(
        _cases(
            materialize(get_latest_readings(bulletins).select(*READING_KEY, "indice"))
        )
    )
    training_samples = samples.where(F.col("date_ech") < start_date)
    forecast = (
        F.col("previous_indice")
        if training_samples.isEmpty()
        else _fitted(training_samples)
    )
    clamped = F.least(
        F.greatest(forecast, F.lit(float(BEST_LEVEL))), F.lit(float(WORST_LEVEL))
    )
    return (
        samples.where(F.col("date_ech") >= start_date)
        .withColumn("predicted_indice", clamped)
        .drop("features")
    )


def _cases(readings: DataFrame) -> DataFrame:
    """Build samples whose `features` are all known a day ahead: past zone and citywide levels, and seasonality."""
    city_levels = LookupTable(
        readings.groupBy("date_ech").agg(F.avg("indice").alias("city_level")),
        "date_ech",
    )
    zone_window = Window.partitionBy("code_zone").orderBy("date_ech")
    preceding_window = zone_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed_offset = F.sum(F.col("indice") - F.col("city_level")).over(
        preceding_window
    ) / (F.count("*").over(preceding_window) + PRIOR_DAYS)
    seasonal_phase = F.dayofyear("date_ech") * (2 * math.pi / _DAYS_PER_YEAR)

    features = [smoothed_offset, F.sin(seasonal_phase), F.cos(seasonal_phase)]
    for level_column in ("indice", "city_level"):
        previous_level = F.lag(level_column).over(zone_window)
        features += [
            previous_level,
            F.coalesce(F.lag(level_column, 2).over(zone_window), previous_level),
        ]
    return (
        city_levels.attach(readings, ["code_zone"])
        .select(
            *READING_KEY,
            F.lag("indice").over(zone_window).alias("previous_indice"),
            F.col("indice").alias("actual_indice"),
            F.array(*features).alias("features"),
            F.date_diff("date_ech", F.lag("date_ech").over(zone_window)).alias(
                "days_since_last"
            ),
        )
        .where("days_since_last = 1")
        .drop("days_since_last")
    )


def _fitted(training_samples: DataFrame) -> Column:
    regression = LinearRegression(
        labelCol="actual_indice", solver="normal", regParam=RIDGE_PENALTY
    )
    model = regression.fit(
        training_samples.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    terms = (F.get("features", index) * weight for index, weight in enumerate(weights))
    return sum(terms, round(model.intercept, COEFFICIENT_DECIMALS))

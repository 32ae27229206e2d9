"""Test the air quality forecast on held-out days."""

import datetime
import math

from cityshade.jobs.air import air_quality_forecast
from tests.support import assert_rows, append_tables, collect_rows

FIRST_DAY = datetime.date(2024, 7, 1)
ONE_DAY = datetime.timedelta(days=1)


def test_forecasts_every_reading_with_previous_day_data(spark, city):
    valid_rows = [row for row in city["raw_air_daily"] if row["indice"] in range(1, 7)]
    sorted_rows = sorted(valid_rows, key=lambda row: (row["date_dif"], row["indice"]))
    levels = {(row["code_zone"], row["date_ech"]): row["indice"] for row in sorted_rows}
    expected = [
        (zone, day, levels[zone, day - ONE_DAY], level)
        for (zone, day), level in levels.items()
        if day >= FIRST_DAY and (zone, day - ONE_DAY) in levels
    ]
    rows = collect_rows(air_quality_forecast(spark, city.folder))
    assert_rows([row[:4] for row in rows], expected)
    assert all(1 <= row[4] <= 6 for row in rows)


def test_forecast_beats_persistence_baseline(spark, data_root):
    *_, previous, actual, predicted = zip(
        *collect_rows(air_quality_forecast(spark, str(data_root / "sf0.01")))
    )
    assert math.dist(predicted, actual) <= 0.95 * math.dist(previous, actual)


def test_forecast_does_not_leak_same_day_or_future_data(spark, sample, tmp_path):
    cutoff = datetime.date(2024, 7, 20)
    perturbed_rows = [
        (
            row | {"indice": 7 - row["indice"]}
            if row["date_ech"] >= cutoff and row["indice"]
            else row
        )
        for row in sample["raw_air_daily"][::-1]
    ]
    before, after = (
        {
            row[:2]: row[4]
            for row in collect_rows(air_quality_forecast(spark, folder))
            if row[1] <= cutoff
        }
        for folder in (
            sample.folder,
            append_tables(tmp_path, raw_air_daily=perturbed_rows),
        )
    )
    assert before and before == after


def test_falls_back_to_persistence_without_training_data(spark, sample):
    rows = air_quality_forecast(
        spark, sample.folder, first_day=datetime.date(2000, 1, 1)
    ).collect()
    assert rows and all(row.predicted_indice == row.previous_indice for row in rows)


def test_handles_single_training_day(spark, tmp_path):
    bulletin = {"code_zone": 1, "date_dif": datetime.datetime(2024, 8, 1), "indice": 3}
    bulletins = [bulletin | {"date_ech": FIRST_DAY - i * ONE_DAY} for i in range(3)]
    assert_rows(
        air_quality_forecast(spark, append_tables(tmp_path, raw_air_daily=bulletins)),
        [(1, FIRST_DAY, 3, 3, 3.0)],
    )

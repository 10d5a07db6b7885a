"""Values of the quality and forecast reports on rows that break or bend each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from heliograph.production import forecast as FC
from heliograph.quality.checks import Models, dq_accepted_values, dq_not_null, dq_unique
from heliograph.schemas import DIM_LOCATION, DIM_TIME, FCT_METEO_HOURLY, SITES, STG_METEO_HOURLY

T = dt.datetime(2025, 5, 1, 3, tzinfo=dt.timezone.utc)
DAY = [dt.date(2025, 5, d) for d in range(1, 5)]


@pytest.fixture(scope="module")
def models(spark):
    """Models made up for the tests, each with bad rows."""
    hour = [("t1", T, T.date(), 3, 4, 5, "spring", False), ("t1", T, T.date(), None, 4, 5, "monsoon", False), (None, T, T.date(), 3, 4, 5, None, False)]
    return Models(
        spark.createDataFrame([("k", T, 1.0, None, 1.0, 1.0, 1.0, 1.0)], STG_METEO_HOURLY),
        spark.createDataFrame([("p", 1.0, 2.0), ("p", 1.0, 3.0)], DIM_LOCATION),
        spark.createDataFrame(hour, DIM_TIME),
        spark.createDataFrame([(None, "t1", "p", T, 1.0, 1.0, 1.0, 1.0)] * 2, FCT_METEO_HOURLY),
    )


def test_not_null_counts_rows_per_column(models):
    rows = dq_not_null(models).collect()
    assert len(rows) == 13 and all(r.passed == (r.failures == 0) for r in rows)
    assert {(r.model, r.column_name, r.failures) for r in rows if not r.passed} == {
        ("stg_meteo_hourly", "longitude", 1), ("dim_time", "time_key", 1), ("dim_time", "hour_of_day", 1), ("fct_meteo_hourly", "meteo_hourly_key", 2),
    }


def test_unique_ignores_null_and_accepted_values_lists_strangers(models):
    got = {(r.table_name, r.column_name, r.occurrences) for r in dq_unique(models).collect()}
    assert got == {("dim_location", "location_key", 2), ("dim_time", "time_key", 2), ("dim_time", "timestamp_utc", 3)}
    assert [tuple(r) for r in dq_accepted_values(models).collect()] == [("monsoon", 1)]


def sites(spark, places):
    return spark.createDataFrame([(i + 1, f"site {i + 1}", *p, None, None, None, 5.0, None, True) for i, p in enumerate(places)], SITES)


def errors(spark, rows):
    return FC.forecast_error(
        spark.createDataFrame([(s, DAY[d], a) for s, d, a, _ in rows], "site_id long, date_day date, actual_kwh double"),
        spark.createDataFrame([(s, DAY[d], f) for s, d, _, f in rows], "site_id long, date_day date, forecast_kwh double"),
    )


def test_errors_of_sites_at_one_place_cancel(spark):
    found = errors(spark, [(1, 0, 5.0, 3.0), (2, 0, 1.0, 4.0), (1, 1, 2.0, 1.0), (2, 1, None, 9.0), (3, 0, 7.0, 3.0)])
    rows = FC.forecast_by_location(found, sites(spark, [(0.0, 1.0), (-0.0, 1.0), (8.0, 9.0), (4.0, 4.0)])).collect()
    assert {tuple(r) for r in rows} == {(0.0, 1.0, 2, 2, 1.0, 3.0), (8.0, 9.0, 1, 1, 4.0, 4.0)}


def test_running_mae_ends_at_the_mae(spark):
    found = errors(spark, [(1, 0, 5.0, 3.0), (1, 1, 1.0, 5.0), (1, 3, 4.0, 4.0)])
    assert {(r.date_day, r.mae_kwh) for r in FC.running_mae(found).collect()} == {(DAY[0], 2.0), (DAY[1], 3.0), (DAY[3], 2.0)}
    assert [(r.days, r.mae_kwh, r.status) for r in FC.forecast_mae(found).collect()] == [(3, 2.0, "red")]


def test_series_keep_dates_of_either_side_within_the_window(spark):
    daily = spark.createDataFrame([(1, DAY[0], 1.0), (1, DAY[2], 3.0)], "site_id long, date_day date, actual_kwh double")
    forecast = spark.createDataFrame([(1, DAY[1], 2.0), (1, DAY[2], 4.0), (1, DAY[3], 5.0)], "site_id long, date_day date, forecast_kwh double")
    assert {tuple(r) for r in FC.actual_vs_forecast(daily, forecast, days=2).collect()} == {(1, DAY[1], None, 2.0), (1, DAY[2], 3.0, 4.0)}

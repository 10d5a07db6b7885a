"""Forecast, approximate aggregates and telemetry measures against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from heliograph.analysis import reference_sql as AS
from heliograph.plans import analysis
from heliograph.production import forecast as FC
from tests.conftest import data_root
from tests.helpers import duckdb_rows

D0 = dt.date(2025, 3, 1)


def daily_frames(spark, days=40):
    """A made-up site with production roughly linear in radiation, and gaps."""
    rng = np.random.default_rng(7)
    weather, daily = [], []
    for i in range(days):
        d = D0 + dt.timedelta(days=i)
        x = None if i % 11 == 5 else float(50 + 10 * (i % 7))
        y = None if i % 9 == 4 else float(2 + 0.05 * (50 + 10 * (i % 7)) + rng.normal(0, 0.1))
        weather.append((1, d, 0.0, x, 0.0, 50.0, 24))
        daily.append((1, d, y, 96))
    w = spark.createDataFrame(weather, "site_id bigint, date_day date, sunshine_duration_s double, shortwave_radiation_wm2 double, direct_radiation_wm2 double, cloud_cover_pct double, hours bigint")
    p = spark.createDataFrame(daily, "site_id bigint, date_day date, actual_kwh double, intervals bigint")
    return w, p, weather, daily


def brute_forecast(weather, daily, window):
    ys = {d: y for _, d, y, _ in daily}
    xs = {d: x for _, d, _, x, *_ in weather}
    out = {}
    for _, d, _, x, *_ in weather:
        if x is None:
            continue
        train = [(xs[e], ys[e]) for e in (d - dt.timedelta(days=k) for k in range(1, window + 1))
                 if xs.get(e) is not None and ys.get(e) is not None]
        n = len(train)
        f = None
        if n >= 3 and len({a for a, _ in train}) > 1:
            a_, b_ = np.array([a for a, _ in train]), np.array([b for _, b in train])
            slope = ((a_ - a_.mean()) * (b_ - b_.mean())).sum() / ((a_ - a_.mean()) ** 2).sum()
            f = max(0.0, b_.mean() + slope * (x - a_.mean()))
        out[d] = (f, n)
    return out


def test_forecast_matches_least_squares_by_hand(spark):
    w, p, weather, daily = daily_frames(spark)
    got = {r.date_day: (r.forecast_kwh, r.training_days) for r in FC.next_day_forecast(w, p).collect()}
    want = brute_forecast(weather, daily, 14)
    assert got.keys() == want.keys()
    for d, (f, n) in want.items():
        assert got[d][1] == n
        assert (got[d][0] is None) == (f is None)
        if f is not None:
            assert math.isclose(got[d][0], f, rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_never_sees_its_own_day(spark):
    w, p, _, _ = daily_frames(spark)
    base = {r.date_day: r.forecast_kwh for r in FC.next_day_forecast(w, p).collect()}
    target = D0 + dt.timedelta(days=30)
    changed = p.withColumn("actual_kwh", F.when(F.col("date_day") >= F.lit(target), F.lit(1e6)).otherwise(F.col("actual_kwh")))
    after = {r.date_day: r.forecast_kwh for r in FC.next_day_forecast(w, changed).collect()}
    assert after[target] == base[target]


def test_backtest_marks_one_best_window(spark):
    w, p, weather, daily = daily_frames(spark)
    rows = FC.forecast_backtest(w, p).collect()
    assert sorted(r.window_days for r in rows) == [7, 14, 21, 28]
    assert sum(r.best for r in rows) == 1
    for r in rows:
        fc = brute_forecast(weather, daily, r.window_days)
        ys = {d: y for _, d, y, _ in daily}
        errs = [abs(ys[d] - f) for d, (f, _) in fc.items() if f is not None and ys.get(d) is not None]
        assert r.days == len(errs) and math.isclose(r.mae_kwh, sum(errs) / len(errs), rel_tol=1e-9)


def test_weather_impact_nulls_constant_metrics(spark):
    w, p, _, _ = daily_frames(spark)
    got = {r.metric: (r.days, r.correlation) for r in FC.weather_impact(w, p).collect()}
    assert got["sunshine_duration_s"][1] is None and got["cloud_cover_pct"][1] is None
    assert got["shortwave_radiation_wm2"][1] > 0.9


def test_approx_daily_locations_within_five_percent(spark):
    tables_dir = str(data_root() / "sf0.01")
    approx = {r.ingest_day: r for r in analysis.approx_daily_locations(spark, tables_dir).collect()}
    exact = duckdb_rows(AS.APPROX_DAILY_LOCATIONS_EXACT_SQL, tables_dir, ["ingest_day", "rows", "locations", "keys"])
    assert len(approx) == len(exact)
    for day, rows, locations, keys in exact:
        got = approx[day]
        assert got.rows == rows
        assert abs(got.locations - locations) <= 0.05 * locations
        assert abs(got.keys - keys) <= 0.05 * keys


def test_approx_quantiles_within_rank_tolerance(spark):
    tables_dir = str(data_root() / "sf0.01")
    got = analysis.approx_radiation_quantiles(spark, tables_dir).collect()
    silver = analysis._silver(spark, tables_dir, "t_quantiles").toPandas()
    silver = silver[silver.shortwave_radiation_wm2.notna() & silver.timestamp_utc.dt.hour.between(6, 20)]
    silver["month_start"] = silver.timestamp_utc.dt.to_period("M").dt.start_time.dt.date
    groups = {k: np.sort(g.shortwave_radiation_wm2.to_numpy()) for k, g in silver.groupby(["latitude", "longitude", "month_start"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.latitude, r.longitude, r.month_start)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and min(abs(ranks - target)) <= 0.01 * n + 1e-9


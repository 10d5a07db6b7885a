"""Forecast ranges, joint weather effects, the production watch and the common model, on made-up days."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from heliograph.production import forecast as FC
from heliograph.production import model as PM
from heliograph.schemas import METRIC_COLUMNS

FIRST = dt.date(2025, 5, 1)
DAILY = "site_id long, date_day date, actual_kwh double"
WEATHER = "site_id long, date_day date, " + ", ".join(f"{c} double" for c in METRIC_COLUMNS)


def day(i):
    return FIRST + dt.timedelta(days=i)


@pytest.mark.parametrize("level", [0.9, 0.5])
def test_ranges_follow_past_errors(spark, level):
    rng = random.Random(2)
    days = [(s, day(i), 10.0, rng.choice([None, rng.gauss(10, 3), 10.0 + rng.randrange(3)])) for s in (1, 2) for i in range(50)]
    forecast = spark.createDataFrame([d[:3] for d in days] + [(1, day(60), None)], "site_id long, date_day date, forecast_kwh double")
    daily = spark.createDataFrame([(s, d, a) for s, d, _, a in days], DAILY)
    rows = {(r.site_id, r.date_day): r for r in FC.forecast_ranges(forecast, daily, level).collect()}
    assert len(rows) == len(days)
    for site, date, predicted, actual in days:
        past = sorted(abs(a - f) for s, d, f, a in days if s == site and d < date and a is not None)
        rank = next(k for k in range(100) if 10 * k >= round(10 * level) * (len(past) + 1))
        row = rows[site, date]
        assert row.past_days == len(past)
        if rank > len(past):
            assert (row.lower_kwh, row.upper_kwh, row.inside) == (None, None, None)
            continue
        margin = past[rank - 1]
        assert (row.lower_kwh, row.upper_kwh) == pytest.approx((max(0, predicted - margin), predicted + margin))
        assert row.inside == (None if actual is None else abs(actual - predicted) <= margin + 1e-6)


def test_joint_effects_equal_least_squares(spark):
    rng = np.random.default_rng(1)
    weather, daily, want = [], [], {}
    for site in (1, 2, 3, 4, 5):
        x = rng.normal(size=(9 if site == 2 else 40, 4)) * [3000, 200, 100, 30] + [9000, 300, 150, 50]
        if site == 3:
            x[:, 2] = 0.5 * x[:, 1] - 7
        if site == 4:
            x[:, 3] = 100
        y = 3 + x @ [0.001, 0.05, 0.02, -0.1] + rng.normal(size=len(x))
        if site == 5:
            y[:] = 4.0
        design = np.column_stack([x, np.ones(len(x))])
        fit = np.linalg.lstsq(design, y, rcond=None)[0]
        explained = None if site == 5 else 1 - ((y - design @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        want[site] = (None, None) if site in (2, 3, 4) else (fit[:4], explained)
        weather += [(site, day(i), *map(float, v)) for i, v in enumerate(x)] + [(site, day(90), 1.0, None, 1.0, 1.0)]
        daily += [(site, day(i), float(v)) for i, v in enumerate(y)] + [(site, day(90), 5.0), (site, day(91), 5.0)]
    rows = FC.joint_weather_effects(spark.createDataFrame(weather, WEATHER), spark.createDataFrame(daily, DAILY)).collect()
    assert len(rows) == 20
    for r in rows:
        effects, explained = want[r.site_id]
        assert r.days == (9 if r.site_id == 2 else 40)
        assert r.effect_kwh == (None if effects is None else pytest.approx(effects[METRIC_COLUMNS.index(r.metric)], rel=1e-6, abs=1e-9))
        assert r.r_squared == (None if explained is None else pytest.approx(explained, rel=1e-6))


def test_watch_counts_low_days(spark):
    rng = random.Random(6)
    days = [(i, rng.uniform(50, 300)) for i in range(60) if i % 9]
    made = [(i, x, x * 0.1 * (0.5 if i % 7 < 3 else rng.uniform(0.9, 1.1))) for i, x in days]
    weather = [(1, day(i), None, x, None, None) for i, x in days] + [(1, day(70), None, 0.0, None, None), (1, day(71), None, -5.0, None, None)]
    daily = [(1, day(i), y) for i, _, y in made] + [(1, day(70), 1.0), (1, day(71), 1.0), (1, day(72), 1.0)]
    rows = sorted(FC.production_watch(spark.createDataFrame(weather, WEATHER), spark.createDataFrame(daily, DAILY)).collect(), key=lambda r: r.date_day)
    usual, low = statistics.median(y / x for _, x, y in made), 0
    assert len(rows) == len(made)
    for row, (i, x, y) in zip(rows, made):
        low = low + 1 if y < 0.7 * usual * x else 0
        assert (row.date_day, row.expected_kwh, row.low_days, row.alarm) == (day(i), pytest.approx(usual * x), low, low >= 2)
    assert any(r.alarm for r in rows)


def test_model_predicts_sites_without_history(spark, scratch_dir):
    rng = random.Random(8)
    sites, weather, daily = [], [], []
    for site in range(1, 9):
        sites.append((site, 50.0 + site, 10.0, None if site == 8 else 2.0 * site))
        for i in range(0 if site != 7 else 48, 60):
            sun = rng.uniform(20, 300)
            weather.append((site, day(i), None, sun, None, rng.choice([None, 40.0])))
            spike = 1000 if rng.random() < 0.03 else 1
            daily.append((site, day(i), spike * sun * 0.0008 * 48 * site * rng.uniform(0.95, 1.05)))
    days = PM.site_days(spark.createDataFrame(daily, DAILY), spark.createDataFrame(weather, WEATHER), spark.createDataFrame(sites, "site_id long, latitude double, longitude double, capacity_kwp double")).cache()
    kept = sorted(r.date_day for r in days.collect())
    split = PM.split_date(days)
    assert sum(d <= split for d in kept) >= 0.8 * len(kept) > sum(d < split for d in kept)
    earlier, later = days.where(days.date_day <= split), days.where(days.date_day > split)
    PM.train(earlier, f"{scratch_dir}/model")
    rows = PM.predict(later, f"{scratch_dir}/model").collect()
    usual = statistics.mean(r.capacity_factor for r in earlier.collect())
    assert {r.site_id for r in rows} == set(range(1, 8))
    assert all(0 <= r.predicted <= 1 for r in rows)
    assert statistics.mean(abs(r.capacity_factor - r.predicted) for r in rows) < 0.3 * statistics.mean(abs(r.capacity_factor - usual) for r in rows)
    assert PM.split_date(days.limit(0)) is None

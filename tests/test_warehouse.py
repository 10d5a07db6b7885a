"""Bronze merges, the silver pivot, incremental fact loads and the quality checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from heliograph.models.gold import dim_location, dim_time, fct_meteo_hourly
from heliograph.models.silver import silver_view_sql, stg_meteo_hourly
from heliograph.plans.bronze import load_readings, prefixed_write, read_bronze, replay_batches
from heliograph.plans.common import Run
from heliograph.plans.warehouse import load_fact_incremental, load_fact_per_location, read_fact, refresh, write_fact_full
from heliograph.quality.checks import Models, dq_between, dq_relationships, dq_suite
from heliograph.schemas import WEATHER_READINGS

UTC = dt.timezone.utc


def ts(day, hour, minute=0):
    return dt.datetime(2025, 6, day, hour, minute, tzinfo=UTC)


def readings(spark, rows):
    """rows: (seq, batch, timestamp, lat, lon, variable, value, unit); made up for the test."""
    full = [(s, b, t, la, lo, v, x, u, ts(1, 0)) for s, b, t, la, lo, v, x, u in rows]
    return spark.createDataFrame(full, WEATHER_READINGS)


def bronze_rows(run):
    return {(r.timestamp_utc, r.latitude, r.longitude, r.variable_name): (r.value, r.ingest_seq) for r in read_bronze(run).collect()}


def test_last_write_wins_including_null_and_rejects_batches(spark):
    run = Run.fresh(spark, "t_lww")
    df = readings(spark, [
        (1, 10, ts(1, 0), 58.0, 22.0, "cloud_cover", 5.0, "%"),
        (2, 11, ts(1, 0), 58.0, 22.0, "cloud_cover", None, "%"),
        (3, 12, ts(1, 1), 58.0, 22.0, "cloud_cover", 7.0, "%"),
        (4, 12, ts(1, 2), 58.0, 22.0, "cloud_cover", 8.0, None),
        (5, 13, ts(1, 0), -0.0, 0.0001, "Cloud_Cover", 1.0, "%"),
        (6, 14, ts(1, 0), 0.0, 0.0001, "Cloud_Cover", 2.0, "%"),
        (6, 14, ts(1, 0), 0.0, 0.0001, "Cloud_Cover", 2.0, "%"),
    ])
    report = load_readings(run, df)
    assert report.rows_read == 7
    got = bronze_rows(run)
    assert got == {
        (dt.datetime(2025, 6, 1, 0), 58.0, 22.0, "cloud_cover"): (None, 2),
        (dt.datetime(2025, 6, 1, 0), 0.0, 0.0001, "Cloud_Cover"): (2.0, 6),
    }
    rejected = spark.read.parquet(report.rejected_path).collect()
    assert [(r.batch_id, r.column_name, r.null_rows) for r in rejected] == [(12, "unit", 1)]


def test_merge_is_order_free_idempotent_and_rewrites_only_touched_dates(spark):
    rows = [(i, i, ts(1 + i % 3, i % 24), 58.0, 22.0, "cloud_cover", float(i), "%") for i in range(1, 40)]
    all_at_once = Run.fresh(spark, "t_once")
    load_readings(all_at_once, readings(spark, rows))
    expected = bronze_rows(all_at_once)
    piecewise = Run.fresh(spark, "t_pieces")
    load_readings(piecewise, readings(spark, [r for r in rows if r[0] % 2 == 0]), tag="a")
    load_readings(piecewise, readings(spark, [r for r in rows if r[0] % 2 == 1]), tag="b")
    load_readings(piecewise, readings(spark, [r for r in rows if r[0] < 10]), tag="c")
    assert bronze_rows(piecewise) == expected
    untouched = f"{piecewise.bronze_path}/date_day=2025-06-03"
    before = {f: os.path.getmtime(f"{untouched}/{f}") for f in os.listdir(untouched)}
    load_readings(piecewise, readings(spark, [(100, 100, ts(1, 5), 58.0, 22.0, "cloud_cover", 1.0, "%")]), tag="d")
    assert {f: os.path.getmtime(f"{untouched}/{f}") for f in os.listdir(untouched)} == before
    assert bronze_rows(piecewise)[(dt.datetime(2025, 6, 1, 5), 58.0, 22.0, "cloud_cover")] == (1.0, 100)


def test_replay_in_batch_ranges_equals_one_load(spark):
    rows = [(i, i // 3, ts(1 + i % 4, i % 24), 58.0, 22.0, "cloud_cover", float(i), "%") for i in range(1, 60)]
    once = Run.fresh(spark, "t_replay_once")
    load_readings(once, readings(spark, rows))
    replayed = Run.fresh(spark, "t_replay")
    applied = replay_batches(replayed, readings(spark, rows), chunks=3)
    assert bronze_rows(replayed) == bronze_rows(once)
    assert applied == len({r[1] for r in rows})


def test_prefixed_write_validates_the_name(spark):
    run = Run.fresh(spark, "t_prefix")
    df = readings(spark, [(1, 1, ts(1, 0), 58.0, 22.0, "cloud_cover", 5.0, "%")])
    assert prefixed_write(run, df, "smoke_test_").first().asDict() == {"target_table": "smoke_test_meteo_raw", "rows_written": 1}
    with pytest.raises(ValueError):
        prefixed_write(run, df, "Bad-")
    empty = df.where(F.lit(False))
    assert prefixed_write(run, empty, "Bad-").first().rows_written == 0


def test_silver_drops_null_hours_and_keeps_unknown_only_hours(spark):
    run = Run.fresh(spark, "t_silver")
    load_readings(run, readings(spark, [
        (1, 1, ts(1, 0), 58.0, 22.0, "cloud_cover", None, "%"),
        (2, 1, ts(1, 1), 58.0, 22.0, "temperature_2m", 7.0, "°C"),
        (3, 1, ts(1, 2), 58.0, 22.0, "cloud_cover", 40.0, "%"),
        (4, 1, ts(1, 2), 58.0, 22.0, "shortwave_radiation", 100.0, "W/m²"),
        (5, 1, ts(1, 2, 30), 58.0, 22.0, "cloud_cover", 41.0, "%"),
    ]))
    silver = {r.timestamp_utc: r for r in stg_meteo_hourly(read_bronze(run)).collect()}
    assert sorted(silver) == [dt.datetime(2025, 6, 1, 1), dt.datetime(2025, 6, 1, 2), dt.datetime(2025, 6, 1, 2, 30)]
    assert silver[dt.datetime(2025, 6, 1, 1)].cloud_cover_pct is None
    assert silver[dt.datetime(2025, 6, 1, 2)].shortwave_radiation_wm2 == 100.0
    view = {r.timestamp_utc: tuple(r) for r in spark.sql(silver_view_sql({"readings": run.bronze_path})).collect()}
    assert view == {k: tuple(v) for k, v in silver.items()}


def test_view_reflects_later_writes(spark):
    run = Run.fresh(spark, "t_view")
    load_readings(run, readings(spark, [(1, 1, ts(1, 0), 58.0, 22.0, "cloud_cover", 1.0, "%")]), tag="a")
    refresh(run, run_checks=False)
    load_readings(run, readings(spark, [(2, 2, ts(2, 0), 58.0, 22.0, "cloud_cover", 2.0, "%")]), tag="b")
    assert spark.table("silver.stg_meteo_hourly").count() == 2


def _fact_run(spark, name, rows):
    run = Run.fresh(spark, name)
    load_readings(run, readings(spark, rows), tag="first")
    write_fact_full(run, stg_meteo_hourly(read_bronze(run)))
    return run


def test_incremental_cutoff_is_strict_and_keeps_other_rows(spark):
    run = _fact_run(spark, "t_incr", [
        (1, 1, ts(1, 0), 58.0, 22.0, "cloud_cover", 1.0, "%"),
        (2, 1, ts(1, 23), 58.0, 22.0, "cloud_cover", 2.0, "%"),
        (3, 1, ts(2, 23), 58.0, 22.0, "cloud_cover", 3.0, "%"),
    ])
    load_readings(run, readings(spark, [
        (10, 2, ts(1, 23), 58.0, 22.0, "cloud_cover", 20.0, "%"),
        (11, 2, ts(2, 0), 58.0, 22.0, "cloud_cover", 21.0, "%"),
        (12, 2, ts(2, 23), 58.0, 22.0, "cloud_cover", 30.0, "%"),
    ]), tag="second")
    load_fact_incremental(run, stg_meteo_hourly(read_bronze(run)))
    got = {r.timestamp_utc: r.cloud_cover_pct for r in read_fact(run).collect()}
    assert got == {
        dt.datetime(2025, 6, 1, 0): 1.0,
        dt.datetime(2025, 6, 1, 23): 2.0,
        dt.datetime(2025, 6, 2, 0): 21.0,
        dt.datetime(2025, 6, 2, 23): 30.0,
    }


def test_empty_fact_loads_nothing_but_per_location_loads_all(spark):
    run = _fact_run(spark, "t_empty", [(1, 1, ts(1, 0), 58.0, 22.0, "cloud_cover", None, "%")])
    load_readings(run, readings(spark, [(2, 2, ts(1, 1), 58.0, 22.0, "cloud_cover", 1.0, "%")]), tag="second")
    silver = stg_meteo_hourly(read_bronze(run))
    load_fact_incremental(run, silver)
    assert read_fact(run).count() == 0
    load_fact_per_location(run, silver)
    assert read_fact(run).count() == 1


def test_quality_checks_find_range_and_orphan_rows(spark):
    rows = [(i, 1, ts(1, i), 58.0, 22.0, "cloud_cover", v, "%") for i, v in enumerate([-1.0, 0.0, 100.0, 101.0, None], start=1)]
    rows.append((9, 1, ts(1, 5), 58.0, 22.0, "sunshine_duration", 1.0, "s"))
    run = Run.fresh(spark, "t_dq")
    load_readings(run, readings(spark, rows))
    silver = stg_meteo_hourly(read_bronze(run))
    fact = fct_meteo_hourly(silver)
    stale = fact.withColumn("time_key", F.when(F.col("cloud_cover_pct") == 0, F.lit("nope")).otherwise(F.col("time_key")))
    models = Models(silver, dim_location(silver), dim_time(silver), stale)
    bad = sorted(r.value for r in dq_between(models).collect())
    assert bad == [-1.0, 101.0]
    orphans = dq_relationships(models).collect()
    assert [(r.column_name, r.value) for r in orphans] == [("time_key", "nope")]
    report = {(r.model, r.column_name, r.check_name): r.failures for r in dq_suite(models).collect()}
    assert len(report) == 23
    assert report[("fct_meteo_hourly", "cloud_cover_pct", "between")] == 2
    assert report[("fct_meteo_hourly", "time_key", "relationships")] == 1
    assert sum(report.values()) == 3


def test_per_location_cutoffs_do_not_hide_a_slow_site(spark):
    run = _fact_run(spark, "t_per_loc", [
        (1, 1, ts(1, 0), 58.0, 22.0, "cloud_cover", 1.0, "%"),
        (2, 1, ts(5, 0), 60.0, 7.0, "cloud_cover", 2.0, "%"),
    ])
    load_readings(run, readings(spark, [
        (10, 2, ts(1, 0), 58.0, 22.0, "cloud_cover", 10.0, "%"),
        (11, 2, ts(1, 1), 58.0, 22.0, "cloud_cover", 11.0, "%"),
        (12, 2, ts(4, 12), 60.0, 7.0, "cloud_cover", 20.0, "%"),
        (13, 3, ts(2, 0), -0.0, 0.0001, "cloud_cover", 30.0, "%"),
    ]), tag="second")
    silver = stg_meteo_hourly(read_bronze(run))
    load_fact_per_location(run, silver)
    got = {(r.timestamp_utc, r.location_key): r.cloud_cover_pct for r in read_fact(run).collect()}
    by_time = {t: v for (t, _), v in got.items()}
    assert by_time[dt.datetime(2025, 6, 1, 0)] == 10.0
    assert by_time[dt.datetime(2025, 6, 1, 1)] == 11.0
    assert by_time[dt.datetime(2025, 6, 4, 12)] == 20.0
    assert by_time[dt.datetime(2025, 6, 5, 0)] == 2.0
    assert by_time[dt.datetime(2025, 6, 2, 0)] == 30.0
    assert len(got) == 5

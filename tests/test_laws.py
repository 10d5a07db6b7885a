"""Queries without SQL of their own equal the result they are defined by."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from heliograph.plans import bronze, payloads, production, warehouse
from heliograph.plans.replay import daily_schedule_replay
from heliograph.schemas import WEATHER_PAYLOADS
from heliograph.sources import payloads as P
from heliograph.streaming import jobs as streaming
from tests.conftest import data_root
from tests.helpers import spark_rows

TABLE_SETS = ["sf0.001", "odd"]
BRONZE_COLUMNS = ["timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "ingest_seq"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_merges_and_replays_equal_one_load(spark, table_set):
    src = str(data_root() / table_set)
    once = spark_rows(bronze.readings_ingest(spark, src), BRONZE_COLUMNS)
    assert spark_rows(bronze.bronze_upsert(spark, src), BRONZE_COLUMNS) == once
    backfill = bronze.batch_replay_backfill(spark, src)
    assert spark_rows(backfill, BRONZE_COLUMNS) == once
    assert backfill.select("applied_batches").distinct().count() == 1


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_streams_equal_their_batch_jobs(spark, table_set):
    src = str(data_root() / table_set)
    cols = ["timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "payload_id"]
    assert spark_rows(streaming.stream_ingest(spark, src), cols) == spark_rows(payloads.ingest_job(spark, src), cols)
    assert spark_rows(streaming.stream_silver_hourly(spark, src)) == spark_rows(warehouse.stg_meteo_hourly(spark, src))
    assert spark_rows(streaming.stream_telemetry_ingest(spark, src)) == spark_rows(production.telemetry_ingest(spark, src))
    assert spark_rows(streaming.stream_daily_production(spark, src)) == spark_rows(production.daily_production(spark, src))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_incremental_variants_and_stale_rows(spark, table_set):
    src = str(data_root() / table_set)
    full = {r.meteo_hourly_key: r for r in warehouse.fct_meteo_hourly_table(spark, src).collect()}
    incremental = {r.meteo_hourly_key: r for r in warehouse.fact_incremental(spark, src).collect()}
    per_location = {r.meteo_hourly_key: r for r in warehouse.fact_incremental_per_location(spark, src).collect()}
    replayed = {r.meteo_hourly_key: r for r in daily_schedule_replay(spark, src).collect()}
    for fact in (incremental, per_location, replayed):
        assert len(fact) == len(set(fact))
    stale = {r.meteo_hourly_key: r.reason for r in warehouse.stale_fact_rows(spark, src).collect()}
    for key, row in incremental.items():
        if key not in full:
            assert stale[key] == "missing"
        elif tuple(row) != tuple(full[key]):
            assert stale[key] == "outdated"
        else:
            assert key not in stale
    orphans = {(r.meteo_hourly_key, r.column_name) for r in warehouse.dq_relationships(spark, src).collect()}
    assert {k for k, _ in orphans} <= {k for k, reason in stale.items() if reason == "missing"}


def test_rebuild_equals_a_fresh_fact(spark):
    src = str(data_root() / "odd")
    assert spark_rows(warehouse.gold_table_rebuild(spark, src)) == spark_rows(warehouse.fct_meteo_hourly_table(spark, src))


def test_long_rows_round_trip_through_payload_bodies(spark):
    """Bronze rows written as payload bodies (one per place and day) flatten back to themselves."""
    src = str(data_root() / "sf0.001")
    rows = warehouse.bronze_scan_non_null(spark, src).toPandas()
    rows["day"] = rows.timestamp_utc.dt.date
    bodies, expected = [], set()
    for i, ((lat, lon, _), g) in enumerate(rows.groupby(["latitude", "longitude", "day"])):
        times = sorted(g.timestamp_utc.unique())
        hourly = {"time": [t.strftime("%Y-%m-%dT%H:%M") for t in times]}
        for var, gv in g.groupby("variable_name"):
            by_time = dict(zip(gv.timestamp_utc, gv.value))
            hourly[var] = [None if by_time.get(t) is None else float(by_time[t]) for t in times]
            expected |= {(t.to_pydatetime().replace(tzinfo=None), float(lat), float(lon), var, float(by_time[t])) for t in times if t in by_time}
        units = {v: "u" for v in hourly if v != "time"}
        bodies.append((i, 1, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), float(lat), float(lon), "UTC", 24, 24, 200,
                       json.dumps({"hourly": hourly, "hourly_units": units})))
    flat = P.flatten_hourly(spark.createDataFrame(bodies, WEATHER_PAYLOADS)).where(F.col("value").isNotNull())
    got = {(r.timestamp_utc, r.latitude, r.longitude, r.variable_name, r.value) for r in flat.collect()}
    assert got == expected

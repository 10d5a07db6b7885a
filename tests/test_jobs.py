"""The daily pipeline's gate, fetching on executors, and partition independence."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heliograph.operators.dedup import latest_per_key, latest_values
from heliograph.plans.common import Run
from heliograph.plans.pipeline import daily_pipeline
from heliograph.quality.checks import QualityCheckFailed
from heliograph.sources import tables
from heliograph.sources.requests import fetch_weather, request_plan
from tests.conftest import data_root


def test_pipeline_stops_before_the_forecast_when_a_check_fails(spark):
    src = str(data_root() / "sf0.001")
    run = Run.fresh(spark, "t_pipeline_fail")
    with pytest.raises(QualityCheckFailed):
        daily_pipeline(run, tables.weather_readings(spark, src), tables.telemetry(spark, src), tables.sites(spark, src))
    report = spark.read.parquet(run.audit_path("dq_report"))
    assert report.count() == 23 and report.where(~F.col("passed")).count() >= 1
    assert spark.read.parquet(run.fact_path).count() > 0


def test_pipeline_forecasts_when_checks_pass(spark):
    src = str(data_root() / "sf0.001")
    clamped = tables.weather_readings(spark, src).withColumn(
        "value",
        F.when(F.col("variable_name") == "cloud_cover", F.least(F.greatest(F.col("value"), F.lit(0.0)), F.lit(100.0))).otherwise(F.col("value")),
    )
    run = Run.fresh(spark, "t_pipeline_pass")
    result = daily_pipeline(run, clamped, tables.telemetry(spark, src), tables.sites(spark, src))
    assert result.refresh.passed
    assert spark.read.parquet(result.forecast_path).count() > 0


class EchoClient:
    """A made-up weather service: echoes the request as a one-hour payload."""

    def __call__(self, params):
        body = {"hourly": {"time": ["2025-06-01T00:00"], "cloud_cover": [float(params["past_hours"])]},
                "hourly_units": {"cloud_cover": "%"}, "echo": params}
        return 200, json.dumps(body)


def test_fetch_runs_one_request_per_site_on_executors(spark):
    sites = tables.sites(spark, str(data_root() / "sf0.001"))
    fetched = fetch_weather(request_plan(sites), EchoClient(), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), parallelism=2)
    rows = fetched.collect()
    assert sorted(r.site_id for r in rows) == sorted(r.site_id for r in sites.collect())
    for r in rows:
        echo = json.loads(r.body)["echo"]
        assert r.http_status == 200 and echo["hourly"] == "sunshine_duration,shortwave_radiation,direct_radiation,cloud_cover"
        assert echo["latitude"] == r.latitude and echo["past_hours"] == r.past_hours


writes = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(1, 40), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=1, max_size=40, unique_by=lambda t: t[2],
)


@settings(max_examples=15, deadline=None)
@given(rows=writes, parts=st.integers(1, 5))
def test_last_write_wins_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, j int, seq int, v double").repartition(parts)
    want = {}
    for k, j, seq, v in rows:
        if (k, j) not in want or seq > want[(k, j)][0]:
            want[(k, j)] = (seq, v)
    got_struct = {(r.k, r.j): (r.seq, r.v) for r in latest_per_key(df, ["k", "j"], ["seq"]).collect()}
    got_values = {(r.k, r.j): (r.seq, r.v) for r in latest_values(df, ["k", "j"], "seq", ["v"]).collect()}
    assert got_struct == want == got_values

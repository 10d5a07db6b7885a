"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heliograph.models.silver import stg_meteo_hourly
from heliograph.plans import payloads, warehouse
from heliograph.plans.bronze import load_readings
from heliograph.plans.warehouse import recent_silver
from heliograph.plans.common import Run
from heliograph.schemas import BRONZE_READINGS
from heliograph.sources import tables
from heliograph.storage.tables import read_table
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(text: str) -> int:
    return text.count("Exchange hashpartitioning")


def test_silver_runs_without_python_and_two_shuffles(spark):
    df = warehouse.stg_meteo_hourly(spark, str(data_root() / "sf0.001"))
    text = plan_text(df)
    assert "Python" not in text and "ArrowEval" not in text
    assert shuffles(text) == 2
    assert "HashAggregate" in text and "SortAggregate" not in text
    scan = [line for line in text.split("\n") if "FileScan" in line and "weather_readings" in line][0]
    assert "unit#" not in scan and "ingested_at#" not in scan


def test_rejected_batches_are_broadcast_by_size(spark):
    text = plan_text(warehouse.stg_meteo_hourly(spark, str(data_root() / "sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_payload_ingest_plan_has_no_python(spark):
    df = payloads.flatten_hourly(spark, str(data_root() / "sf0.001"))
    assert "Python" not in plan_text(df)


def test_merge_reads_only_touched_dates(spark):
    run = Run.fresh(spark, "t_plan_merge")
    load_readings(run, tables.weather_readings(spark, str(data_root() / "sf0.001")))
    day = dt.date(2025, 6, 1)
    stored = read_table(spark, run.bronze_path, BRONZE_READINGS).where(F.col("date_day").isin([day]))
    text = stored._jdf.queryExecution().executedPlan().toString()
    filters = text[text.find("PartitionFilters"):].split("]")[0]
    assert "date_day" in filters and "2025-06-01" in filters


def test_pivot_over_stored_bronze_prunes_columns(spark):
    run = Run.fresh(spark, "t_plan_prune")
    load_readings(run, tables.weather_readings(spark, str(data_root() / "sf0.001")))
    silver = stg_meteo_hourly(read_table(spark, run.bronze_path, BRONZE_READINGS))
    text = plan_text(silver)
    scan = [line for line in text.split("\n") if "FileScan" in line][0]
    assert "unit#" not in scan and "ingested_at#" not in scan
    assert "IsNotNull(value)" in text


def test_incremental_refresh_opens_only_recent_dates(spark):
    run = Run.fresh(spark, "t_plan_recent")
    load_readings(run, tables.weather_readings(spark, str(data_root() / "sf0.001")))
    text = recent_silver(run, dt.datetime(2025, 6, 3, 5))._jdf.queryExecution().executedPlan().toString()
    filters = text[text.find("PartitionFilters"):].split("]")[0]
    assert "date_day" in filters and "2025-06-02" in filters

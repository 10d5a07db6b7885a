"""Streams equal their batch counterparts in any split; replays equal the schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heliograph.operators.constraints import accepted_rows
from heliograph.plans.common import Run, rejected_batch_ids
from heliograph.plans.production import read_telemetry_bronze
from heliograph.plans.replay import replay_sequentially, scheduled_fact
from heliograph.production.telemetry import daily_production, telemetry_bronze
from heliograph.schemas import WEATHER_READINGS
from heliograph.sources import tables
from heliograph.streaming import jobs as S
from tests.conftest import data_root
from tests.helpers import spark_rows


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, later rows first, so the stream sees them out of order."""
    bucket = F.pmod(F.xxhash64(order_col), F.lit(parts))
    for i in reversed(range(parts)):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def test_telemetry_stream_in_many_batches_with_restart(spark, scratch_dir):
    raw = tables.telemetry(spark, str(data_root() / "sf0.001"))
    src = f"{scratch_dir}/src"
    split_into_files(raw, f"{src}", 4, "ingest_seq")
    run = Run.fresh(spark, "t_stream_tel")
    ckpt = f"{scratch_dir}/ckpt"
    settings = S.StreamSettings(f"{src}/part=[0-1]", ckpt, max_files_per_trigger=1)
    S.daily_production_stream(run, settings)
    S.daily_production_stream(run, S.StreamSettings(f"{src}/part=*", ckpt, max_files_per_trigger=1))
    S.daily_production_stream(run, S.StreamSettings(f"{src}/part=*", ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(run.path("gold", "daily_production")).select("site_id", "date_day", "actual_kwh", "intervals")
    want = daily_production(telemetry_bronze(raw))
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(read_telemetry_bronze(run).drop("date_day")) == spark_rows(telemetry_bronze(raw).drop("date_day"))


def test_silver_stream_judges_batches_across_micro_batches(spark, scratch_dir):
    t = dt.datetime(2025, 6, 1, 0, tzinfo=dt.timezone.utc)
    # Made-up collector rows: batch 2 has its NULL-unit row in a later file than its good rows.
    rows = [
        (1, 1, t, 58.0, 22.0, "cloud_cover", 10.0, "%", t),
        (2, 2, t, 58.0, 22.0, "cloud_cover", 20.0, "%", t),
        (3, 2, t + dt.timedelta(hours=1), 58.0, 22.0, "cloud_cover", 30.0, None, t),
        (4, 3, t + dt.timedelta(hours=2), 58.0, 22.0, "cloud_cover", None, "%", t),
        (5, 4, t + dt.timedelta(hours=2), 58.0, 22.0, "cloud_cover", 5.0, "%", t),
    ]
    df = spark.createDataFrame(rows, WEATHER_READINGS)
    src = f"{scratch_dir}/src"
    df.where("ingest_seq IN (2, 4)").coalesce(1).write.parquet(f"{src}/f=0")
    df.where("ingest_seq IN (1, 3, 5)").coalesce(1).write.parquet(f"{src}/f=1")
    run = Run.fresh(spark, "t_stream_silver")
    view = S.silver_readings_stream(run, S.StreamSettings(f"{src}/f=*", f"{scratch_dir}/ckpt", max_files_per_trigger=1))
    got = {r.timestamp_utc.hour: r.cloud_cover_pct for r in spark.table(view).collect()}
    assert got == {0: 10.0, 2: 5.0}


def test_schedule_replay_matches_the_literal_schedule(spark):
    readings = tables.weather_readings(spark, str(data_root() / "sf0.001"))
    run = Run.fresh(spark, "t_replay_sets")
    fast = scheduled_fact(accepted_rows(readings, rejected_batch_ids(run, readings)))
    slow = replay_sequentially(Run.fresh(spark, "t_replay_days"), readings)
    assert spark_rows(fast) == spark_rows(slow)


def test_rows_of_a_batch_rejected_later_are_withdrawn(spark, scratch_dir):
    """A made-up batch whose good row comes first and alone on its date."""
    at = lambda day: dt.datetime(2025, 6, day, 10, tzinfo=dt.timezone.utc)
    rows = [(1, 9, at(4), 1.0, 2.0, "cloud_cover", 5.0, "%", at(8)), (2, 10, at(5), 1.0, 2.0, "cloud_cover", 6.0, "%", at(8)), (3, 10, at(6), 1.0, 2.0, "cloud_cover", 7.0, None, at(8))]
    run, views = Run.fresh(spark, "t_withdrawn"), []
    frame = spark.createDataFrame(rows, "ingest_seq long, batch_id long, timestamp_utc timestamp, latitude double, longitude double, variable_name string, value double, unit string, ingested_at timestamp").select(*WEATHER_READINGS.fieldNames())
    for part in (frame.where("ingest_seq < 3"), frame.where("ingest_seq = 3")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/late")
        view = S.silver_readings_stream(run, S.StreamSettings(f"{scratch_dir}/lat[e]", f"{scratch_dir}/late-checkpoint"))
        views.append({r.timestamp_utc.day for r in spark.table(view).collect()})
    assert views == [{4, 5}, {4}]


def test_a_row_without_a_time_rejects_its_batch(spark, scratch_dir):
    """A made-up batch in two micro-batches, whose last row has no time, and the row it had replaced."""
    at = dt.datetime(2025, 6, 4, 10, tzinfo=dt.timezone.utc)
    rows = [(1, 8, at, 1.0, 2.0, "cloud_cover", 4.0, "%", at), (2, 9, at, 1.0, 2.0, "cloud_cover", 5.0, "%", at), (3, 9, None, 1.0, 2.0, "cloud_cover", 6.0, "%", at)]
    frame = spark.createDataFrame(rows, WEATHER_READINGS)
    run, values = Run.fresh(spark, "t_no_time"), []
    for part in (frame.where("ingest_seq < 3"), frame.where("ingest_seq = 3")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/timeless")
        view = S.silver_readings_stream(run, S.StreamSettings(f"{scratch_dir}/timeles[s]", f"{scratch_dir}/timeless-checkpoint"))
        values.append([r.cloud_cover_pct for r in spark.table(view).collect()])
    assert values == [[5.0], [4.0]]


def test_streams_of_empty_telemetry(spark, scratch_dir):
    tables.telemetry(spark, str(data_root() / "sf0.001")).limit(0).write.parquet(f"{scratch_dir}/telemetry.parquet")
    assert S.stream_telemetry_ingest(spark, scratch_dir).count() == 0
    assert S.stream_daily_production(spark, scratch_dir).count() == 0

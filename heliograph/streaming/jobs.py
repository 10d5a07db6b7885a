"""Structured Streaming jobs that keep bronze, silver and production current.

Each job reads its source folder as a file stream with a fixed schema and hands
every micro-batch to ``foreachBatch``, which applies it with the same idempotent
merges the batch jobs use. The stored tables are the state: a merge keeps the
larger write order per key, so micro-batches may arrive in any order, a retried
micro-batch changes nothing, and a restart from the checkpoint resumes where the
last committed micro-batch ended. No watermark is used, so rows that arrive
weeks late still count. ``trigger(availableNow=True)`` processes everything
available and stops; any other trigger keeps the query running.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.config import AUDIT, GOLD
from heliograph.models.bronze import with_date
from heliograph.plans.common import Run
from heliograph.plans.payloads import ingest_payloads, read_payload_bronze
from heliograph.plans.production import create_telemetry_bronze, load_telemetry, read_telemetry_bronze
from heliograph.plans.warehouse import publish_silver_view, refresh
from heliograph.plans.writes import add_writes, compact, create_log, has_nulls, loads, remove_barred
from heliograph.production.telemetry import daily_production
from heliograph.schemas import BRONZE_PAYLOAD_ROWS, TELEMETRY, WEATHER_PAYLOADS, WEATHER_READINGS
from heliograph.sources.tables import stream_path
from heliograph.storage.tables import create_if_absent, replace_partitions, table_exists



@dataclass(frozen=True)
class StreamSettings:
    """Where a stream reads, keeps its checkpoint, and how much it takes per batch."""

    source: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    available_now: bool = True


def _run_stream(spark: SparkSession, schema, settings: StreamSettings, apply: Callable[[DataFrame, int], None]) -> None:
    reader = spark.readStream.schema(schema)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    stream = reader.parquet(settings.source)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", settings.checkpoint)
    writer = writer.trigger(availableNow=True) if settings.available_now else writer
    query = writer.start()
    if settings.available_now:
        query.awaitTermination()


def epoch_time(run: Run, epoch_id: int) -> dt.datetime:
    """Write time of a micro-batch, fixed the first time the epoch runs.

    A retried micro-batch reuses the recorded time, so its rows look exactly as
    if it had run once.
    """
    path = run.path(AUDIT, f"epoch_{epoch_id}_time")
    if not table_exists(run.spark, path):
        now = dt.datetime.now(dt.timezone.utc)
        run.spark.createDataFrame([(now,)], "write_time timestamp").write.mode("ignore").parquet(path)
    return run.spark.read.parquet(path).first()["write_time"]


def ingest_payload_stream(run: Run, settings: StreamSettings, refresh_gold: bool = True) -> None:
    """Keep bronze (and silver and the fact) current from landed payloads."""
    create_if_absent(run.spark, run.payload_bronze_path, BRONZE_PAYLOAD_ROWS, ["date_day"])
    publish_silver_view(run)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        report = ingest_payloads(run, batch, write_time=epoch_time(run, epoch_id), tag=f"epoch_{epoch_id}")
        if refresh_gold and report.touched_dates:
            # Silver is a view; the fact is refreshed incrementally. The dimensions
            # are full rebuilds, left to the scheduled refresh.
            refresh(run, models=["fct_meteo_hourly"], run_checks=False)

    _run_stream(run.spark, WEATHER_PAYLOADS, settings, apply)


def stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all landed payloads into a fresh bronze table and return it."""
    run = Run.fresh(spark, "stream_ingest")
    settings = StreamSettings(stream_path(source_dir, "weather_payloads"), run.path(AUDIT, "checkpoint"))
    ingest_payload_stream(run, settings)
    return read_payload_bronze(run)


def ingest_telemetry_stream(run: Run, settings: StreamSettings, on_touched: Callable[[list], None] | None = None) -> None:
    """Keep the bronze telemetry table current, merging each micro-batch by ingest_seq."""
    create_telemetry_bronze(run)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        touched = load_telemetry_dates(run, batch)
        if on_touched and touched:
            on_touched(touched)

    _run_stream(run.spark, TELEMETRY, settings, apply)


def load_telemetry_dates(run: Run, batch: DataFrame) -> list:
    """Merge a telemetry micro-batch and return the UTC dates it touched."""
    dates = [r[0] for r in with_date(batch).select("date_day").distinct().collect() if r[0] is not None]
    if dates:
        load_telemetry(run, batch)
    return sorted(dates)


def stream_telemetry_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all telemetry into a fresh bronze telemetry table and return it."""
    run = Run.fresh(spark, "stream_telemetry_ingest")
    settings = StreamSettings(stream_path(source_dir, "telemetry"), run.path(AUDIT, "checkpoint"))
    ingest_telemetry_stream(run, settings)
    return read_telemetry_bronze(run).drop("date_day")


def daily_production_stream(run: Run, settings: StreamSettings) -> str:
    """Keep gold daily production current, recomputing only the touched days."""
    path = run.path(GOLD, "daily_production")
    create_if_absent(run.spark, path, "site_id bigint, date_day date, actual_kwh double, intervals bigint", ["date_day"])

    def recompute(dates: list) -> None:
        bronze = read_telemetry_bronze(run).where(F.col("date_day").isin(dates))
        replace_partitions(daily_production(bronze), path, ["date_day"])

    ingest_telemetry_stream(run, settings, recompute)
    return path


def stream_daily_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all telemetry and return the maintained daily production table."""
    run = Run.fresh(spark, "stream_daily_production")
    settings = StreamSettings(stream_path(source_dir, "telemetry"), run.path(AUDIT, "checkpoint"))
    path = daily_production_stream(run, settings)
    return spark.read.parquet(path).select("site_id", "date_day", "actual_kwh", "intervals")


def silver_readings_stream(run: Run, settings: StreamSettings) -> str:
    """Keep bronze, and so the silver view, current from collector readings.

    Each micro-batch is one load of the log of weather writes and is merged into bronze. A
    collector batch may span several micro-batches: once a row of it breaks a constraint, what it
    had written before gives way to the writes it had replaced. So the result never depends on how
    the input was split or ordered. Returns the silver view's name.
    """
    create_log(run)
    view = publish_silver_view(run)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        add_writes(run, batch, epoch_id)
        compact(run)
        faulty = loads(run).where((F.col("load") == epoch_id) & has_nulls()).select("batch_id").distinct()
        if not faulty.isEmpty():
            remove_barred(run, faulty)

    _run_stream(run.spark, WEATHER_READINGS, settings, apply)
    return view


def stream_silver_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all collector readings and return the silver view they maintain."""
    run = Run.fresh(spark, "stream_silver_hourly")
    settings = StreamSettings(stream_path(source_dir, "weather_readings"), run.path(AUDIT, "checkpoint"))
    return spark.table(silver_readings_stream(run, settings))

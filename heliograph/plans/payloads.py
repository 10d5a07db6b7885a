"""Payload jobs: decode landed API responses and upsert them into bronze.

The ingest decodes each body once with a fixed schema, quarantines payloads that
contribute nothing (keeping their bodies unchanged for replay), rejects payloads
breaking the bronze constraints, and merges the rest into the bronze table by
payload id: per reading key the largest payload id wins, even with a NULL value.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.plans.common import Run, utc_now
from heliograph.schemas import BRONZE_PAYLOAD_ROWS, READING_KEY
from heliograph.sources import payloads as P
from heliograph.sources import tables
from heliograph.storage.tables import create_if_absent, merge_into, overwrite_table, read_table

INGEST_COLUMNS = (
    "timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "payload_id", "ingested_at",
)


@dataclass(frozen=True)
class IngestReport:
    """Rows upserted (input rows, repeats included) and the dates rewritten."""

    rows_upserted: int
    touched_dates: list
    quarantine_path: str


def ingest_payloads(
    run: Run, payloads: DataFrame, write_time: dt.datetime | None = None, target: str | None = None, tag: str = "ingest"
) -> IngestReport:
    """Quarantine, validate and merge landed payloads into the bronze table.

    Per key the largest payload id wins; re-applying a payload keeps the stored
    row, so its write time stays that of the first write. Empty input writes
    nothing and reports 0.
    """
    target = target or run.payload_bronze_path
    write_time = write_time or utc_now()
    # Decoded once and kept for the quarantine and the merge; recomputed from the
    # landed payloads if an executor holding part of it is lost.
    annotated = P.annotate(P.decode(payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine_path = run.audit_path(f"{tag}_quarantine")
        quarantined = annotated.where(F.col("reason").isNotNull()).select(
            "payload_id", "site_id", "requested_at", "http_status", "reason", "body"
        ).dropDuplicates(["payload_id"])
        overwrite_table(quarantined, quarantine_path)
        rows = P.bronze_rows_of(annotated, F.lit(write_time).cast("timestamp"))
        create_if_absent(run.spark, target, BRONZE_PAYLOAD_ROWS, ["date_day"])
        merged = merge_into(
            run.spark, rows, target, BRONZE_PAYLOAD_ROWS, READING_KEY, ["payload_id"], incoming_wins_ties=False
        )
    finally:
        annotated.unpersist()
    return IngestReport(merged.incoming_rows, merged.touched, quarantine_path)


def read_payload_bronze(run: Run) -> DataFrame:
    return read_table(run.spark, run.payload_bronze_path, BRONZE_PAYLOAD_ROWS).select(*INGEST_COLUMNS)


def ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn all landed payloads into a fresh bronze table and return it."""
    run = Run.fresh(spark, "ingest_job")
    ingest_payloads(run, tables.weather_payloads(spark, source_dir))
    return read_payload_bronze(run)


def payload_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct payload's validity flag, series map and unit map."""
    decoded = P.decode(P.distinct_payloads(tables.weather_payloads(spark, source_dir)))
    return decoded.select("payload_id", "is_valid", "hourly", "hourly_units")


def flatten_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long rows of every usable payload, keyed by payload, variable and position."""
    return P.flatten_hourly(tables.weather_payloads(spark, source_dir))


def timezone_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long rows with local times shifted to UTC by the response's offset."""
    return P.flatten_hourly(tables.weather_payloads(spark, source_dir), local_times=True)


def unit_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.unit_lookup(tables.weather_payloads(spark, source_dir))


def parse_timestamp_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.time_strings(tables.weather_payloads(spark, source_dir))


def payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.quarantine(tables.weather_payloads(spark, source_dir))

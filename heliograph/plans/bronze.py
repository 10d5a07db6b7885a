"""Bronze jobs: load collector readings, merge batches, replay, prefixed writes.

Every load validates the batch constraints first and lists rejected batches,
then merges accepted rows into the bronze table partitioned by UTC date,
rewriting only the dates the rows touch. The merge keeps the largest
``ingest_seq`` per reading key, so loads are idempotent and order-free: applying
batches in any split, in any order, or twice gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.functions.calendar import utc_date
from heliograph.models.bronze import bronze_candidates
from heliograph.operators.constraints import REQUIRED_COLUMNS
from heliograph.plans.common import Run, median_batch_id
from heliograph.schemas import BRONZE_READINGS, READING_KEY
from heliograph.sources import tables
from heliograph.storage.tables import (
    create_if_absent,
    materialize,
    merge_into,
    read_table,
    validate_table_name,
)

BRONZE_TABLE = "meteo_raw"

READINGS_INGEST_COLUMNS = (
    "timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "ingest_seq", "batch_id", "ingested_at",
)


@dataclass(frozen=True)
class LoadReport:
    """What a bronze load did."""

    rows_read: int
    touched_dates: list
    rejected_path: str
    batch_report_path: str


def load_readings(run: Run, readings: DataFrame, target: str | None = None, tag: str = "load") -> LoadReport:
    """Validate and merge collector readings into a bronze table.

    Writes the rejected batches with their failing columns and the rows read per
    batch to the audit layer, creates the target if absent, and merges the
    accepted rows. Rejected batches never reach the target.
    """
    target = target or run.bronze_path
    by_day = materialize(batch_day_report(readings), run.scratch(f"{tag}_batch_days"))
    report = materialize(batch_report_of(by_day), run.audit_path(f"{tag}_batch_report"))
    violations = materialize(violations_of(report), run.audit_path(f"{tag}_rejected_batches"))
    rejected = violations.select("batch_id")
    rows_read = report.agg(F.coalesce(F.sum("rows_read"), F.lit(0))).first()[0]
    accepted_days = by_day.join(rejected, "batch_id", "left_anti").groupBy("date_day").agg(F.sum("rows_read"))
    counts = {r[0]: r[1] for r in accepted_days.collect() if r[0] is not None}
    create_if_absent(run.spark, target, BRONZE_READINGS, ["date_day"])
    merged = merge_into(
        run.spark, bronze_candidates(readings, rejected), target, BRONZE_READINGS, READING_KEY, ["ingest_seq"],
        incoming_counts=counts,
    )
    return LoadReport(int(rows_read), merged.touched, run.audit_path(f"{tag}_rejected_batches"), run.audit_path(f"{tag}_batch_report"))


def batch_day_report(readings: DataFrame) -> DataFrame:
    """Per batch and UTC date: rows and NULL counts of each required column, in one pass.

    A batch spans a couple of days, so this stays small; it gives both the batch
    report and the rows per date a merge will rewrite, without another pass.
    """
    return readings.groupBy("batch_id", utc_date("timestamp_utc").alias("date_day")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_COLUMNS],
    )


def batch_report_of(by_day: DataFrame) -> DataFrame:
    """Per batch: rows read and NULL counts of each required column."""
    return by_day.groupBy("batch_id").agg(
        F.sum("rows_read").alias("rows_read"),
        *[F.sum(f"null_{c}").alias(f"null_{c}") for c in REQUIRED_COLUMNS],
    )


def batch_report(readings: DataFrame) -> DataFrame:
    """Per batch: rows read and NULL counts of each required column, in one pass."""
    return batch_report_of(batch_day_report(readings))


def violations_of(report: DataFrame) -> DataFrame:
    """(batch_id, column_name, null_rows) for each required column with NULLs."""
    stacked = report.select(
        "batch_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("null_rows")) for c in REQUIRED_COLUMNS
        ])).alias("_v"),
    )
    return stacked.select("batch_id", "_v.column_name", "_v.null_rows").where(F.col("null_rows") > 0)


def read_bronze(run: Run, path: str | None = None) -> DataFrame:
    return read_table(run.spark, path or run.bronze_path, BRONZE_READINGS)


def readings_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all collector readings into a fresh bronze table and return it."""
    run = Run.fresh(spark, "readings_ingest")
    load_readings(run, tables.weather_readings(spark, source_dir))
    return read_bronze(run).select(*READINGS_INGEST_COLUMNS)


def batch_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collector batch: rows read, NULLs per required column, and whether it is rejected."""
    report = batch_report(tables.weather_readings(spark, source_dir))
    nulls = [F.col(f"null_{c}") for c in REQUIRED_COLUMNS]
    rejected = F.greatest(*nulls) > 0
    return report.select("batch_id", "rows_read", *nulls, rejected.alias("rejected"))


def split_by_median(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows below the median batch_id, and the rest."""
    m = median_batch_id(readings)
    return readings.where(F.col("batch_id") < F.lit(m)), readings.where(F.col("batch_id") >= F.lit(m))


def bronze_upsert(spark: SparkSession, source_dir: str, incoming_batches: int = 2) -> DataFrame:
    """Load the older half of the batches, then merge the rest in several merges.

    The result equals a single load of everything; dates the later merges do not
    touch are never rewritten.
    """
    run = Run.fresh(spark, "bronze_upsert")
    readings = tables.weather_readings(spark, source_dir)
    older, newer = split_by_median(readings)
    load_readings(run, older, tag="initial")
    for i in range(incoming_batches):
        part = newer.where(F.pmod(F.col("batch_id"), F.lit(incoming_batches)) == i)
        load_readings(run, part, tag=f"incoming_{i}")
    return read_bronze(run).select(
        "timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "ingest_seq", "ingested_at"
    )


def prefixed_write(run: Run, readings: DataFrame, prefix: str = "") -> DataFrame:
    """Upsert ``readings`` into ``{prefix}meteo_raw``; report (target_table, rows_written).

    Empty input returns 0 and touches nothing, before the name is even checked.
    ``rows_written`` counts every input row, repeats and rejected batches included.
    """
    target = f"{prefix}{BRONZE_TABLE}"
    rows = readings.count()
    if rows == 0:
        return run.spark.createDataFrame([(target, 0)], "target_table string, rows_written bigint")
    validate_table_name(target)
    load_readings(run, readings, target=run.path("bronze", target), tag=f"{target}_load")
    return run.spark.createDataFrame([(target, rows)], "target_table string, rows_written bigint")


def bronze_prefixed_write(spark: SparkSession, source_dir: str, prefix: str = "") -> DataFrame:
    """Upsert all readings into a prefixed bronze table and report the write."""
    run = Run.fresh(spark, "bronze_prefixed_write")
    return prefixed_write(run, tables.weather_readings(spark, source_dir), prefix)


def batch_ranges(readings: DataFrame, chunks: int) -> list[tuple[int, int]]:
    """Consecutive batch-id ranges with about equal numbers of batches."""
    ids = readings.select("batch_id").distinct()
    qs = [i / chunks for i in range(1, chunks)]
    bounds = ids.agg(
        F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi"),
        F.percentile_approx("batch_id", qs, 10000).alias("q") if qs else F.array().alias("q"),
    ).first()
    if bounds["lo"] is None:
        return []
    edges = sorted({bounds["lo"], *[int(q) for q in (bounds["q"] or [])], bounds["hi"] + 1})
    return list(zip(edges[:-1], edges[1:]))


def replay_batches(run: Run, readings: DataFrame, chunks: int = 4) -> int:
    """Rebuild bronze by merging batches in increasing batch order.

    Batches are applied in consecutive id ranges, each range as one merge. Because
    every merge keeps the larger ``ingest_seq`` per key, merging a range at once
    gives exactly the table that merging its batches one by one would; an
    interrupted replay is simply run again. Returns the number of batches applied
    (rejected batches are skipped).
    """
    applied = 0
    for lo, hi in batch_ranges(readings, chunks):
        part = readings.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi))
        report = load_readings(run, part, tag=f"replay_{lo}")
        rejected = run.spark.read.parquet(report.rejected_path).select("batch_id").distinct().count()
        applied += part.select("batch_id").distinct().count() - rejected
    return applied


def batch_replay_backfill(spark: SparkSession, source_dir: str, chunks: int = 4) -> DataFrame:
    """Recover bronze from the collector batches, in batch order, into an empty table."""
    run = Run.fresh(spark, "batch_replay_backfill")
    applied = replay_batches(run, tables.weather_readings(spark, source_dir), chunks)
    return read_bronze(run).select(
        "timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "ingest_seq",
        F.lit(applied).cast("bigint").alias("applied_batches"),
    )


"""Warehouse jobs: publish silver, rebuild dimensions, load the fact, run checks.

``refresh`` is the transform step of the pipeline. Silver is published as a view
over the stored bronze folder, so it always reflects the latest bronze writes.
The dimensions are rebuilt as tables on every run. The fact is built in full on
first run or on request, and otherwise refreshed incrementally, rewriting only
the UTC dates its slice touches. The 23 declared checks run after publishing; a
failure is reported (and raised on request) but does not undo the publish.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.config import GOLD, SILVER
from heliograph.models.gold import dim_location, dim_time, fact_for_storage, fct_meteo_hourly, without_storage_columns
from heliograph.models.incremental import (
    DEFAULT_LOOKBACK_HOURS,
    apply_slice,
    cutoff_column,
    lookback_filter,
    per_location_slice,
    read_cutoff,
    stale_fact_rows as stale_rows_of,
)
from heliograph.models.silver import bronze_scan_non_null as scan_non_null, silver_view_sql, stg_meteo_hourly as pivot
from heliograph.plans.bronze import load_readings, read_bronze, split_by_median
from heliograph.plans.common import SILVER_INPUT, Run, bronze_plan
from heliograph.plans.feeds import stored_bronze
from heliograph.quality.checks import (
    Models,
    QualityCheckFailed,
    dq_accepted_values as accepted_values_of,
    dq_between as between_of,
    dq_not_null as not_null_of,
    dq_relationships as relationships_of,
    dq_suite as suite_of,
    dq_unique as unique_of,
)
from heliograph.schemas import DIM_LOCATION, DIM_TIME, FCT_METEO_HOURLY_STORED
from heliograph.sources import tables
from heliograph.storage.tables import materialize, overwrite_table, read_table, table_exists, touched_values, write_partitioned

MODELS = ("stg_meteo_hourly", "dim_location", "dim_time", "fct_meteo_hourly")
SILVER_DATABASE = "silver"


@dataclass(frozen=True)
class RefreshResult:
    """Outcome of one refresh: which models were built and the check report."""

    built: tuple[str, ...]
    fact_mode: str
    report_path: str
    passed: bool
    view: str


def publish_silver_view(run: Run, database: str = SILVER_DATABASE) -> str:
    """Register ``{database}.stg_meteo_hourly`` as a view over the stored bronze folder.

    The view holds SQL text, so every query re-reads the bronze folder and sees
    later writes without republishing. It covers the feeds stored by now: readings,
    landed payloads and collected weather. Returns the qualified view name.
    """
    spark = run.spark
    location = run.path(SILVER, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{database}.stg_meteo_hourly"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {silver_view_sql(run.feed_paths)}")
    return name


def read_fact(run: Run) -> DataFrame:
    return without_storage_columns(read_table(run.spark, run.fact_path, FCT_METEO_HOURLY_STORED))


def write_fact_full(run: Run, silver: DataFrame) -> None:
    """Rebuild the fact table from scratch (static overwrite of the whole table)."""
    fact = fact_for_storage(fct_meteo_hourly(silver))
    write_partitioned(fact, run.fact_path, "date_day", ["meteo_hourly_key"])


def write_fact_slice(run: Run, slice_fact: DataFrame) -> list:
    """Replace fact rows whose key is in ``slice_fact``, rewriting only touched dates."""
    # Written once: its dates, its row counts and the merge all read it.
    slice_stored = materialize(fact_for_storage(slice_fact), run.scratch("fact_slice"))
    touched = touched_values(slice_stored, "date_day")
    if not touched:
        return []
    stored = read_table(run.spark, run.fact_path, FCT_METEO_HOURLY_STORED).where(F.col("date_day").isin(touched))
    merged = apply_slice(stored, slice_stored.select(*stored.columns))
    write_partitioned(merged, run.fact_path, "date_day", ["meteo_hourly_key"], dynamic=True)
    return touched


def recent_silver(run: Run, cutoff: dt.datetime | None) -> DataFrame:
    """Silver over the stored bronze dates that can hold rows past ``cutoff``; older ones are never opened."""
    # A day of slack covers any session time zone; the exact cutoff is applied to the hours.
    first_day = cutoff.date() - dt.timedelta(days=1) if cutoff else dt.date.max
    return pivot(stored_bronze(run, F.col("date_day") >= F.lit(first_day)))


def load_fact_incremental(run: Run, silver: DataFrame | None = None, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> list:
    """Incremental refresh with one cutoff read from the target before writing.

    Reads the stored bronze table past the cutoff unless ``silver`` is given.
    """
    cutoff = read_cutoff(read_fact(run), lookback_hours)
    silver = recent_silver(run, cutoff) if silver is None else silver
    return write_fact_slice(run, fct_meteo_hourly(lookback_filter(silver, cutoff)))


def load_fact_per_location(run: Run, silver: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> list:
    """Incremental refresh with a separate cutoff for each location."""
    return write_fact_slice(run, per_location_slice(read_fact(run), silver, lookback_hours))


def published_models(run: Run, view: str) -> Models:
    spark = run.spark
    return Models(
        stg_meteo_hourly=spark.table(view),
        dim_location=read_table(spark, run.path(GOLD, "dim_location"), DIM_LOCATION),
        dim_time=read_table(spark, run.path(GOLD, "dim_time"), DIM_TIME),
        fct_meteo_hourly=read_fact(run),
    )


def refresh(
    run: Run,
    models: Iterable[str] | None = None,
    full_refresh: bool = False,
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
    raise_on_failure: bool = False,
    run_checks: bool = True,
    database: str = SILVER_DATABASE,
) -> RefreshResult:
    """Build silver and gold from the stored bronze tables, then run the checks.

    Warehouses that share a catalog need a ``database`` each for their silver view.
    """
    selected = tuple(m for m in MODELS if models is None or m in set(models))
    view = publish_silver_view(run, database)
    silver = run.spark.table(view)
    full = "fct_meteo_hourly" in selected and (full_refresh or not table_exists(run.spark, run.fact_path))
    # Only the dimensions, a full load and the checks read all of silver.
    whole = full or run_checks or bool({"dim_location", "dim_time"} & set(selected))
    if whole:
        silver = silver.persist()
    try:
        if "dim_location" in selected:
            overwrite_table(dim_location(silver), run.path(GOLD, "dim_location"))
        if "dim_time" in selected:
            overwrite_table(dim_time(silver), run.path(GOLD, "dim_time"))
        mode = "skipped"
        if "fct_meteo_hourly" in selected:
            if full:
                write_fact_full(run, silver)
                mode = "full"
            else:
                load_fact_incremental(run, lookback_hours=lookback_hours)
                mode = "incremental"
        report_path = run.audit_path("dq_report")
        if not run_checks:
            return RefreshResult(selected, mode, report_path, True, view)
        # The view is read once, before any other write, so the persisted frame is
        # exactly what it returns; checking it spares a second pivot of bronze.
        published = published_models(run, view)
        checked = Models(silver, published.dim_location, published.dim_time, published.fct_meteo_hourly)
        overwrite_table(suite_of(checked).coalesce(1), report_path)
    finally:
        if whole:
            silver.unpersist()
    passed = run.spark.read.parquet(report_path).where(~F.col("passed")).count() == 0
    if raise_on_failure and not passed:
        raise QualityCheckFailed(f"data-quality checks failed; see {report_path}")
    return RefreshResult(selected, mode, report_path, passed, view)


def _loaded(spark: SparkSession, source_dir: str, name: str) -> Run:
    """A fresh run whose bronze holds all readings of ``source_dir``."""
    run = Run.fresh(spark, name)
    load_readings(run, tables.weather_readings(spark, source_dir))
    return run


def _silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Silver over bronze derived from all readings, as a plan."""
    run = Run.fresh(spark, name)
    return pivot(bronze_plan(run, tables.weather_readings(spark, source_dir), SILVER_INPUT))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze, run a first refresh, and return the published fact."""
    run = _loaded(spark, source_dir, "warehouse_refresh")
    refresh(run)
    return read_fact(run)


def bronze_scan_non_null(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run.fresh(spark, "bronze_scan_non_null")
    return scan_non_null(bronze_plan(run, tables.weather_readings(spark, source_dir), SILVER_INPUT))


def stg_meteo_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, "stg_meteo_hourly")


def dim_location_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_location(_silver(spark, source_dir, "dim_location"))


def dim_time_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_time(_silver(spark, source_dir, "dim_time"))


def fct_meteo_hourly_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return fct_meteo_hourly(_silver(spark, source_dir, "fct_meteo_hourly"))


def high_water_mark(spark: SparkSession, source_dir: str, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """The incremental cutoff of a fact built from all readings."""
    return cutoff_column(fct_meteo_hourly(_silver(spark, source_dir, "high_water_mark")), lookback_hours)


def lookback_filter_rows(spark: SparkSession, source_dir: str, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Silver rows past the cutoff, silver standing in for the target."""
    silver = _silver(spark, source_dir, "lookback_filter")
    return lookback_filter(silver, read_cutoff(silver, lookback_hours))


def _split_history(spark: SparkSession, source_dir: str, name: str) -> Run:
    """Fact built from the older half of the batches, then all rows merged into bronze."""
    run = Run.fresh(spark, name)
    readings = tables.weather_readings(spark, source_dir)
    older, newer = split_by_median(readings)
    load_readings(run, older, tag="older")
    write_fact_full(run, materialize(pivot(read_bronze(run)), run.scratch("older_silver")))
    load_readings(run, newer, tag="newer")
    return run


def _final_silver(run: Run) -> DataFrame:
    return pivot(read_bronze(run))


def fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact after an incremental refresh over the newer half of the batches."""
    run = _split_history(spark, source_dir, "fact_incremental")
    load_fact_incremental(run)
    return read_fact(run)


def fact_incremental_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like :func:`fact_incremental`, with a cutoff per location."""
    run = _split_history(spark, source_dir, "fact_incremental_per_location")
    load_fact_per_location(run, _final_silver(run))
    return read_fact(run)


def gold_table_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stale fact from the older half, then a full rebuild over everything."""
    run = _split_history(spark, source_dir, "gold_table_rebuild")
    refresh(run, full_refresh=True)
    return read_fact(run)


def silver_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the view over the older half, merge the rest, read the view."""
    run = Run.fresh(spark, "silver_view")
    readings = tables.weather_readings(spark, source_dir)
    older, newer = split_by_median(readings)
    load_readings(run, older, tag="older")
    view = publish_silver_view(run)
    load_readings(run, newer, tag="newer")
    return spark.table(view)


def stale_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows an incremental load left behind, against the final silver."""
    run = _split_history(spark, source_dir, "stale_fact_rows")
    silver = _final_silver(run)
    load_fact_incremental(run, silver)
    return stale_rows_of(read_fact(run), silver)


def _models(spark: SparkSession, source_dir: str, name: str) -> Models:
    run = _loaded(spark, source_dir, name)
    return published_models(run, refresh(run, run_checks=False).view)


def dq_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 23-row quality report of a warehouse built from all readings."""
    run = _loaded(spark, source_dir, "dq_suite")
    result = refresh(run)
    return spark.read.parquet(result.report_path)


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return not_null_of(_models(spark, source_dir, "dq_not_null"))


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values in declared unique columns of the models and raw id columns."""
    models = _models(spark, source_dir, "dq_unique")
    raw = {
        "weather_readings": (tables.weather_readings(spark, source_dir), "ingest_seq"),
        "weather_payloads": (tables.weather_payloads(spark, source_dir), "payload_id"),
        "telemetry": (tables.telemetry(spark, source_dir), "ingest_seq"),
        "sites": (tables.sites(spark, source_dir), "site_id"),
    }
    return unique_of(models, raw)


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return accepted_values_of(_models(spark, source_dir, "dq_accepted_values"))


def dq_between(spark: SparkSession, source_dir: str) -> DataFrame:
    return between_of(_models(spark, source_dir, "dq_between"))


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan keys of the fact an incremental load leaves, against rebuilt dimensions."""
    run = _split_history(spark, source_dir, "dq_relationships")
    silver = _final_silver(run)
    load_fact_incremental(run, silver)
    models = Models(silver, dim_location(silver), dim_time(silver), read_fact(run))
    return relationships_of(models)

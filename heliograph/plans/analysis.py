"""Entry points of the analyses, audits and key/request helpers over raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from heliograph.analysis import weather as A
from heliograph.functions.keys import key_text, surrogate_key as hashed
from heliograph.models.bronze import audit_columns
from heliograph.models.silver import stg_meteo_hourly as pivot
from heliograph.operators.constraints import accepted_rows, constraint_violations
from heliograph.plans.common import SILVER_INPUT, Run, bronze_plan, rejected_batch_ids
from heliograph.sources import tables
from heliograph.sources.requests import request_plan as plan_requests


def _bronze(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    run = Run.fresh(spark, name)
    return bronze_plan(run, tables.weather_readings(spark, source_dir), columns)


def _accepted(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    run = Run.fresh(spark, name)
    readings = tables.weather_readings(spark, source_dir)
    return accepted_rows(readings, rejected_batch_ids(run, readings))


def _silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return pivot(_bronze(spark, source_dir, name, SILVER_INPUT))


def bronze_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches with NULLs in required columns, per column, with the offending rows."""
    return constraint_violations(tables.weather_readings(spark, source_dir))


def bronze_audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bronze row's stable id and last write time."""
    return audit_columns(_bronze(spark, source_dir, "bronze_audit_columns", ["ingested_at"]))


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The key text and hash of every distinct hour and location in the readings."""
    fields = (("timestamp_utc", T.TimestampType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()))
    hours = tables.weather_readings(spark, source_dir).select("timestamp_utc", "latitude", "longitude").distinct()
    return hours.select("timestamp_utc", "latitude", "longitude", key_text(*fields).alias("key_text"), hashed(*fields).alias("key"))


def request_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan_requests(tables.sites(spark, source_dir))


def value_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.value_revisions(_accepted(spark, source_dir, "value_revisions"))


def forecast_lead_error(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.forecast_lead_error(_accepted(spark, source_dir, "forecast_lead_error"))


def unknown_variables(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.unknown_variables(_bronze(spark, source_dir, "unknown_variables", ["value", "unit"]))


def busiest_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.busiest_locations(_bronze(spark, source_dir, "busiest_locations", []))


def location_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.location_variants(_silver(spark, source_dir, "location_variants"))


def approx_daily_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_daily_locations(tables.weather_readings(spark, source_dir))


def approx_radiation_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_radiation_quantiles(_silver(spark, source_dir, "approx_radiation_quantiles"))


def monthly_weather_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_weather_summary(_silver(spark, source_dir, "monthly_weather_summary"))

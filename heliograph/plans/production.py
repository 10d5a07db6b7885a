"""Production and forecast jobs over telemetry, weather and the site list.

``forecast_job`` is the daily job: it runs after the warehouse checks pass,
computes actual production, daily weather, the next-day forecast, daily errors
and the MAE summary, and writes each to the gold layer. The other functions are
entry points of the individual measures over the raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.config import GOLD
from heliograph.models.bronze import accepted_rows
from heliograph.models.silver import stg_meteo_hourly as pivot
from heliograph.plans.common import SILVER_INPUT, Run, bronze_plan, rejected_batch_ids
from heliograph.production import forecast as FC
from heliograph.production import issued
from heliograph.production import model as PM
from heliograph.production import telemetry as TM
from heliograph.quality.checks import QualityCheckFailed
from heliograph.schemas import BRONZE_TELEMETRY, METRIC_COLUMNS, TELEMETRY_KEY
from heliograph.sources import tables
from heliograph.storage.tables import create_if_absent, materialize, merge_into, overwrite_table, read_table

TELEMETRY_TABLE = "telemetry_raw"


def create_telemetry_bronze(run: Run) -> str:
    """Create the bronze telemetry table unless it exists; returns its path."""
    path = run.path("bronze", TELEMETRY_TABLE)
    create_if_absent(run.spark, path, BRONZE_TELEMETRY, ["date_day"])
    return path


def load_telemetry(run: Run, telemetry: DataFrame) -> int:
    """Merge telemetry into the bronze telemetry table; returns rows read."""
    path = create_telemetry_bronze(run)
    merged = merge_into(run.spark, TM.telemetry_rows(telemetry), path, BRONZE_TELEMETRY, TELEMETRY_KEY, ["ingest_seq"])
    return merged.incoming_rows


def read_telemetry_bronze(run: Run) -> DataFrame:
    return read_table(run.spark, run.path("bronze", TELEMETRY_TABLE), BRONZE_TELEMETRY)


def telemetry_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all telemetry into a fresh bronze telemetry table and return it."""
    run = Run.fresh(spark, "telemetry_ingest")
    load_telemetry(run, tables.telemetry(spark, source_dir))
    return read_telemetry_bronze(run).drop("date_day")


@dataclass(frozen=True)
class Inputs:
    """Daily production and daily weather of one source folder, as plans."""

    daily: DataFrame
    weather: DataFrame
    sites: DataFrame


def daily_inputs(spark: SparkSession, source_dir: str, name: str) -> Inputs:
    """Daily production and weather, each written once to the run and read back.

    Both are one row per site and day, so later joins and windows over them are
    small; materializing them keeps every downstream measure from re-reading raw.
    """
    run = Run.fresh(spark, name)
    sites = tables.sites(spark, source_dir)
    daily = TM.daily_production(_energy(spark, source_dir))
    silver = pivot(bronze_plan(run, tables.weather_readings(spark, source_dir), SILVER_INPUT))
    weather = FC.daily_weather(silver, sites)
    return Inputs(
        materialize(daily, run.scratch("daily_production")),
        materialize(weather, run.scratch("daily_weather")),
        sites,
    )


def _energy(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.latest_energy(tables.telemetry(spark, source_dir))


def _telemetry_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.telemetry_bronze(tables.telemetry(spark, source_dir))


def daily_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.daily_production(_energy(spark, source_dir))


def hourly_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.hourly_production(_energy(spark, source_dir))


def telemetry_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.telemetry_gaps(_energy(spark, source_dir))


def telemetry_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.telemetry_anomalies(_telemetry_bronze(spark, source_dir), tables.sites(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.late_arrivals(tables.telemetry(spark, source_dir))


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.calendar_parts(tables.telemetry(spark, source_dir))


def season(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.seasons(tables.telemetry(spark, source_dir))


def is_daytime(spark: SparkSession, source_dir: str) -> DataFrame:
    return TM.daytime_flags(tables.telemetry(spark, source_dir))


def daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    run = Run.fresh(spark, "daily_weather")
    silver = pivot(bronze_plan(run, tables.weather_readings(spark, source_dir), SILVER_INPUT))
    return FC.daily_weather(silver, tables.sites(spark, source_dir))


def next_day_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    i = daily_inputs(spark, source_dir, "next_day_forecast")
    return FC.next_day_forecast(i.weather, i.daily)


def _errors(i: Inputs) -> DataFrame:
    return FC.forecast_error(i.daily, FC.next_day_forecast(i.weather, i.daily))


def forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    return _errors(daily_inputs(spark, source_dir, "forecast_error"))


def forecast_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.forecast_mae(_errors(daily_inputs(spark, source_dir, "forecast_mae")))


def forecast_site_sharing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast scores per location, where several sites may share the weather."""
    i = daily_inputs(spark, source_dir, "forecast_site_sharing")
    return FC.forecast_by_location(_errors(i), i.sites)


def worst_forecast_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    i = daily_inputs(spark, source_dir, "worst_forecast_sites")
    return FC.worst_forecast_sites(FC.forecast_mae(_errors(i)), i.sites)


def running_forecast_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's running MAE per site and date; its last value is forecast_mae."""
    return FC.running_mae(_errors(daily_inputs(spark, source_dir, "running_forecast_mae")))


def actual_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    i = daily_inputs(spark, source_dir, "actual_vs_forecast")
    return FC.actual_vs_forecast(i.daily, FC.next_day_forecast(i.weather, i.daily))


def weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    i = daily_inputs(spark, source_dir, "weather_impact")
    return FC.weather_impact(i.weather, i.daily)


def capacity_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.capacity_factor(daily_production(spark, source_dir), tables.sites(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    i = daily_inputs(spark, source_dir, "forecast_backtest")
    return FC.forecast_backtest(i.weather, i.daily)


def site_data_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    i = daily_inputs(spark, source_dir, "site_data_coverage")
    return FC.site_data_coverage(i.sites, i.daily, i.weather)


def hourly_weather_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site's hourly production beside the hourly weather at its coordinates."""
    run = Run.fresh(spark, "hourly_weather_production")
    sites = tables.sites(spark, source_dir).select("site_id", "latitude", "longitude")
    hourly = TM.hourly_production(_energy(spark, source_dir)).join(sites, "site_id", "inner")
    silver = pivot(bronze_plan(run, tables.weather_readings(spark, source_dir), SILVER_INPUT))
    # Only silver rows at some site's coordinates can match; the semi join against
    # the site list (planned by its size) drops the rest before the large join.
    at_sites = silver.join(sites.select("latitude", "longitude").distinct(), ["latitude", "longitude"], "left_semi")
    weather = at_sites.select(F.col("timestamp_utc").alias("hour_utc"), "latitude", "longitude", *METRIC_COLUMNS)
    joined = hourly.join(weather, ["hour_utc", "latitude", "longitude"], "inner")
    return joined.select(
        "site_id", "hour_utc", "energy_kwh", "sunshine_duration_s", "shortwave_radiation_wm2", "direct_radiation_wm2", "cloud_cover_pct"
    )


def run_forecast(run: Run, inputs: Inputs, checks_passed: bool = True) -> str:
    """Write daily production, the forecast, daily errors and the MAE summary to gold.

    Refuses to run when the warehouse checks did not pass. Returns the forecast
    table's path.
    """
    if not checks_passed:
        raise QualityCheckFailed("warehouse checks failed; the forecast job does not run")
    overwrite_table(inputs.daily, run.path(GOLD, "daily_production"))
    forecast = FC.next_day_forecast(inputs.weather, inputs.daily)
    forecast_path = run.path(GOLD, "next_day_forecast")
    overwrite_table(forecast, forecast_path)
    stored = run.spark.read.parquet(forecast_path)
    errors = FC.forecast_error(inputs.daily, stored)
    overwrite_table(errors, run.path(GOLD, "forecast_error"))
    overwrite_table(FC.forecast_mae(run.spark.read.parquet(run.path(GOLD, "forecast_error"))), run.path(GOLD, "forecast_mae"))
    return forecast_path


def forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily forecast job over the raw tables; returns the written forecast."""
    run = Run.fresh(spark, "forecast_job")
    inputs = daily_inputs(spark, source_dir, "forecast_job_inputs")
    return spark.read.parquet(run_forecast(run, inputs)).select("site_id", "date_day", "forecast_kwh", "training_days")


def forecast_as_issued(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast every day from what was known when it began, and score it."""
    run = Run.fresh(spark, "forecast_as_issued")
    readings, telemetry = tables.weather_readings(spark, source_dir), tables.telemetry(spark, source_dir)
    accepted = accepted_rows(readings, rejected_batch_ids(run, readings))
    return issued.forecast_as_issued(accepted, telemetry, tables.sites(spark, source_dir), TM.daily_production(TM.latest_energy(telemetry)))


def forecast_ranges(spark: SparkSession, source_dir: str, level: float = FC.RANGE_LEVEL) -> DataFrame:
    """A range for each forecast, from the errors of the site's earlier days."""
    i = daily_inputs(spark, source_dir, "forecast_ranges")
    return FC.forecast_ranges(FC.next_day_forecast(i.weather, i.daily), i.daily, level)


def joint_weather_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The effect of each weather metric on production beside the others."""
    i = daily_inputs(spark, source_dir, "joint_weather_effects")
    return FC.joint_weather_effects(i.weather, i.daily)


def production_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a site produced far less than usual under the same sunlight."""
    i = daily_inputs(spark, source_dir, "production_watch")
    return FC.production_watch(i.weather, i.daily)


def production_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train one model on the earlier days of all sites, store it, and predict the later days with it."""
    i = daily_inputs(spark, source_dir, "production_model")
    run = Run.fresh(spark, "production_model")
    days = materialize(PM.site_days(i.daily, i.weather, i.sites), run.scratch("site_days"))
    split = PM.split_date(days)
    later = days.where(F.col("date_day") > F.lit(split))
    if split is None:
        return later.select("site_id", "date_day", "capacity_factor", F.lit(None).cast("double").alias("predicted"))
    path = run.path(GOLD, "production_model")
    PM.train(days.where(F.col("date_day") <= F.lit(split)), path)
    return PM.predict(later, path).select("site_id", "date_day", "capacity_factor", "predicted")

"""The whole daily pipeline: ingest, transform and check, then forecast.

Collector readings and telemetry are merged into bronze, the weather service is asked
if a way to send requests is given, the warehouse is refreshed and checked, and only when every check passes does the forecast job
write its gold tables. A failing check raises after the warehouse is published,
which stops the downstream steps without undoing the publish.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heliograph.plans.bronze import load_readings
from heliograph.plans.collection import Send, collect_recorded, collect_weather
from heliograph.plans.common import Run
from heliograph.plans.payloads import ingest_payloads
from heliograph.plans.production import Inputs, load_telemetry, read_telemetry_bronze, run_forecast
from heliograph.plans.warehouse import RefreshResult, read_fact, refresh
from heliograph.production import forecast as FC
from heliograph.production import telemetry as TM
from heliograph.sources import tables
from heliograph.storage.tables import materialize


@dataclass(frozen=True)
class PipelineResult:
    readings_read: int
    telemetry_read: int
    refresh: RefreshResult
    forecast_path: str


def daily_pipeline(
    run: Run, readings: DataFrame, telemetry: DataFrame, sites: DataFrame, requests: DataFrame | None = None, send: Send | None = None
) -> PipelineResult:
    """Run ingest, refresh (raising on a failed check) and the forecast in order.

    With ``send``, the weather of ``requests`` (a request plan with ``run_at``) is collected too.
    """
    loaded = load_readings(run, readings, tag="daily_readings")
    if send is not None and requests is not None:
        collect_weather(run, requests, send)
    telemetry_rows = load_telemetry(run, telemetry)
    result = refresh(run, raise_on_failure=True)
    silver = run.spark.table(result.view)
    daily = materialize(TM.daily_production(read_telemetry_bronze(run)), run.scratch("pipeline_daily_production"))
    weather = materialize(FC.daily_weather(silver, sites), run.scratch("pipeline_daily_weather"))
    forecast_path = run_forecast(run, Inputs(daily, weather, sites), checks_passed=result.passed)
    return PipelineResult(loaded.rows_read, telemetry_rows, result, forecast_path)


def all_feeds_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load readings, landed payloads and collected weather, refresh and check, and return the fact."""
    run = Run.fresh(spark, "all_feeds_warehouse")
    load_readings(run, tables.weather_readings(spark, source_dir))
    ingest_payloads(run, tables.weather_payloads(spark, source_dir))
    collect_recorded(run, tables.sites(spark, source_dir), tables.weather_replies(spark, source_dir))
    refresh(run)
    return read_fact(run)

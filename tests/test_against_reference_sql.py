"""Each query with a reference SQL statement returns the rows DuckDB computes.

Run over the smallest sample and over the odd table set (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from heliograph.analysis import reference_sql as AS
from heliograph.models import reference_sql as MS
from heliograph.plans import analysis, bronze, production, warehouse
from heliograph.production import reference_sql as PS
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "readings_ingest": (bronze.readings_ingest, MS.READINGS_INGEST_SQL),
    "bronze_scan_non_null": (warehouse.bronze_scan_non_null, MS.BRONZE_SCAN_NON_NULL_SQL),
    "stg_meteo_hourly": (warehouse.stg_meteo_hourly, MS.STG_METEO_HOURLY_SQL),
    "dim_location": (warehouse.dim_location_table, MS.DIM_LOCATION_SQL),
    "dim_time": (warehouse.dim_time_table, MS.DIM_TIME_SQL),
    "fct_meteo_hourly": (warehouse.fct_meteo_hourly_table, MS.FCT_METEO_HOURLY_SQL),
    "warehouse_refresh": (warehouse.warehouse_refresh, MS.FCT_METEO_HOURLY_SQL),
    "gold_table_rebuild": (warehouse.gold_table_rebuild, MS.FCT_METEO_HOURLY_SQL),
    "silver_view": (warehouse.silver_view, MS.STG_METEO_HOURLY_SQL),
    "high_water_mark": (warehouse.high_water_mark, MS.HIGH_WATER_MARK_SQL),
    "lookback_filter": (warehouse.lookback_filter_rows, MS.LOOKBACK_FILTER_SQL),
    "surrogate_key": (analysis.surrogate_key, MS.SURROGATE_KEY_SQL),
    "bronze_constraints": (analysis.bronze_constraints, MS.BRONZE_CONSTRAINTS_SQL),
    "dq_between": (warehouse.dq_between, MS.DQ_BETWEEN_SQL),
    "unknown_variables": (analysis.unknown_variables, MS.UNKNOWN_VARIABLES_SQL),
    "busiest_locations": (analysis.busiest_locations, MS.BUSIEST_LOCATIONS_SQL),
    "monthly_weather_summary": (analysis.monthly_weather_summary, MS.MONTHLY_WEATHER_SUMMARY_SQL),
    "location_variants": (analysis.location_variants, MS.LOCATION_VARIANTS_SQL),
    "value_revisions": (analysis.value_revisions, MS.VALUE_REVISIONS_SQL),
    "telemetry_ingest": (production.telemetry_ingest, PS.TELEMETRY_INGEST_SQL),
    "daily_production": (production.daily_production, PS.DAILY_PRODUCTION_SQL),
    "hourly_production": (production.hourly_production, PS.HOURLY_PRODUCTION_SQL),
    "calendar_parts": (production.calendar_parts, PS.CALENDAR_PARTS_SQL),
    "season": (production.season, PS.SEASON_SQL),
    "is_daytime": (production.is_daytime, PS.IS_DAYTIME_SQL),
    "late_arrivals": (production.late_arrivals, PS.LATE_ARRIVALS_SQL),
    "telemetry_anomalies": (production.telemetry_anomalies, PS.TELEMETRY_ANOMALIES_SQL),
    "telemetry_gaps": (production.telemetry_gaps, PS.TELEMETRY_GAPS_SQL),
    "daily_weather": (production.daily_weather, PS.DAILY_WEATHER_SQL),
    "next_day_forecast": (production.next_day_forecast, PS.NEXT_DAY_FORECAST_SQL),
    "forecast_job": (production.forecast_job, PS.NEXT_DAY_FORECAST_SQL),
    "forecast_error": (production.forecast_error, PS.FORECAST_ERROR_SQL),
    "forecast_mae": (production.forecast_mae, PS.FORECAST_MAE_SQL),
    "capacity_factor": (production.capacity_factor, PS.CAPACITY_FACTOR_SQL),
    "weather_impact": (production.weather_impact, PS.WEATHER_IMPACT_SQL),
    "request_plan": (analysis.request_plan, AS.REQUEST_PLAN_SQL),
    "forecast_lead_error": (analysis.forecast_lead_error, AS.FORECAST_LEAD_ERROR_SQL),
}

SKIP_COLUMNS: dict[str, set[str]] = {}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, table_set):
    tables_dir = str(data_root() / table_set)
    fn, sql = CASES[name]
    df = fn(spark, tables_dir)
    columns = [c for c in df.columns if c not in SKIP_COLUMNS.get(name, set())]
    assert_same_rows(spark_rows(df, columns), duckdb_rows(sql, tables_dir, columns))

"""Reference SQL (DuckDB dialect) stating what the warehouse models return.

Each constant is a complete query over the raw tables ``weather_readings`` and
``weather_payloads``, registered as views under those names. The tests run them
in DuckDB and compare with the Spark jobs; they are a second, independent
statement of the semantics, not used by the jobs themselves.
"""

from __future__ import annotations

# Batches breaking a NOT NULL constraint are rejected whole.
ACCEPTED_READINGS_SQL = """
SELECT * FROM weather_readings
WHERE batch_id NOT IN (
  SELECT batch_id FROM weather_readings
  WHERE timestamp_utc IS NULL OR latitude IS NULL OR longitude IS NULL
     OR variable_name IS NULL OR unit IS NULL)
"""

# Latest write per reading key; coordinates compare as doubles (-0.0 = 0.0).
BRONZE_READINGS_SQL = f"""
SELECT timestamp_utc, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, variable_name,
       value, unit, ingest_seq, batch_id, ingested_at
FROM ({ACCEPTED_READINGS_SQL}) a
QUALIFY row_number() OVER (
  PARTITION BY timestamp_utc, latitude + 0.0, longitude + 0.0, variable_name
  ORDER BY ingest_seq DESC) = 1
"""

READINGS_INGEST_SQL = BRONZE_READINGS_SQL

BRONZE_SCAN_NON_NULL_SQL = f"""
SELECT timestamp_utc, latitude, longitude, variable_name, value
FROM ({BRONZE_READINGS_SQL}) b WHERE value IS NOT NULL
"""


def ts_text(col: str) -> str:
    """Key text of a UTC timestamp column (whole seconds)."""
    return f"(strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00')"


def double_text(col: str) -> str:
    """Key text of a double column: shortest decimal, no trailing .0, 0 for -0.0."""
    return f"(CASE WHEN {col} = 0 THEN '0' ELSE regexp_replace(CAST({col} AS VARCHAR), '\\.0$', '') END)"


HOUR_KEY_SQL = f"md5({ts_text('timestamp_utc')} || '-' || {double_text('latitude')} || '-' || {double_text('longitude')})"
TIME_KEY_SQL = f"md5({ts_text('timestamp_utc')})"
LOCATION_KEY_SQL = f"md5({double_text('latitude')} || '-' || {double_text('longitude')})"

STG_METEO_HOURLY_SQL = f"""
SELECT {HOUR_KEY_SQL} AS meteo_hourly_key, timestamp_utc, latitude, longitude,
       sunshine_duration_s, shortwave_radiation_wm2, direct_radiation_wm2, cloud_cover_pct
FROM (
  SELECT timestamp_utc, latitude, longitude,
    max(CASE WHEN variable_name = 'sunshine_duration' THEN value END) AS sunshine_duration_s,
    max(CASE WHEN variable_name = 'shortwave_radiation' THEN value END) AS shortwave_radiation_wm2,
    max(CASE WHEN variable_name = 'direct_radiation' THEN value END) AS direct_radiation_wm2,
    max(CASE WHEN variable_name = 'cloud_cover' THEN value END) AS cloud_cover_pct
  FROM ({BRONZE_READINGS_SQL}) b
  WHERE value IS NOT NULL
  GROUP BY timestamp_utc, latitude, longitude
) p
"""

DIM_LOCATION_SQL = f"""
SELECT {LOCATION_KEY_SQL} AS location_key, latitude, longitude
FROM (SELECT DISTINCT latitude, longitude FROM ({STG_METEO_HOURLY_SQL}) s) d
"""

DIM_TIME_SQL = f"""
SELECT {TIME_KEY_SQL} AS time_key, timestamp_utc,
  CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date_day,
  CAST(hour(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
  CAST(dayofweek(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week,
  CAST(month(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS month,
  CASE WHEN month(timestamp_utc AT TIME ZONE 'UTC') IN (12, 1, 2) THEN 'winter'
       WHEN month(timestamp_utc AT TIME ZONE 'UTC') IN (3, 4, 5) THEN 'spring'
       WHEN month(timestamp_utc AT TIME ZONE 'UTC') IN (6, 7, 8) THEN 'summer'
       ELSE 'autumn' END AS season,
  hour(timestamp_utc AT TIME ZONE 'UTC') BETWEEN 6 AND 20 AS is_daytime
FROM (SELECT DISTINCT timestamp_utc FROM ({STG_METEO_HOURLY_SQL}) s) d
"""

FCT_METEO_HOURLY_SQL = f"""
SELECT meteo_hourly_key, {TIME_KEY_SQL} AS time_key, {LOCATION_KEY_SQL} AS location_key, timestamp_utc,
       sunshine_duration_s, shortwave_radiation_wm2, direct_radiation_wm2, cloud_cover_pct
FROM ({STG_METEO_HOURLY_SQL}) s
"""

HIGH_WATER_MARK_SQL = f"""
SELECT max(timestamp_utc) - INTERVAL 24 HOURS AS cutoff FROM ({FCT_METEO_HOURLY_SQL}) f
"""

LOOKBACK_FILTER_SQL = f"""
WITH s AS ({STG_METEO_HOURLY_SQL})
SELECT * FROM s WHERE timestamp_utc > (SELECT max(timestamp_utc) - INTERVAL 24 HOURS FROM s)
"""

SURROGATE_KEY_SQL = f"""
SELECT timestamp_utc, latitude, longitude,
  {ts_text('timestamp_utc')} || '-' || {double_text('latitude')} || '-' || {double_text('longitude')} AS key_text,
  {HOUR_KEY_SQL} AS key
FROM (SELECT DISTINCT timestamp_utc, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude FROM weather_readings) d
"""

BRONZE_CONSTRAINTS_SQL = """
SELECT batch_id, column_name, null_rows FROM (
  SELECT batch_id, 'timestamp_utc' AS column_name, count(*) FILTER (WHERE timestamp_utc IS NULL) AS null_rows FROM weather_readings GROUP BY batch_id
  UNION ALL SELECT batch_id, 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM weather_readings GROUP BY batch_id
  UNION ALL SELECT batch_id, 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM weather_readings GROUP BY batch_id
  UNION ALL SELECT batch_id, 'variable_name', count(*) FILTER (WHERE variable_name IS NULL) FROM weather_readings GROUP BY batch_id
  UNION ALL SELECT batch_id, 'unit', count(*) FILTER (WHERE unit IS NULL) FROM weather_readings GROUP BY batch_id
) c WHERE null_rows > 0
"""

DQ_BETWEEN_SQL = f"""
SELECT 'dim_time' AS model, 'hour_of_day' AS column_name, time_key AS row_key, CAST(hour_of_day AS DOUBLE) AS value
FROM ({DIM_TIME_SQL}) t WHERE hour_of_day NOT BETWEEN 0 AND 23
UNION ALL
SELECT 'fct_meteo_hourly', 'cloud_cover_pct', meteo_hourly_key, cloud_cover_pct
FROM ({FCT_METEO_HOURLY_SQL}) f WHERE cloud_cover_pct NOT BETWEEN 0 AND 100
"""

UNKNOWN_VARIABLES_SQL = f"""
SELECT variable_name, count(*) AS bronze_rows, count(value) AS non_null_rows, count(DISTINCT unit) AS units
FROM ({BRONZE_READINGS_SQL}) b
WHERE variable_name NOT IN ('sunshine_duration', 'shortwave_radiation', 'direct_radiation', 'cloud_cover')
GROUP BY variable_name
"""

BUSIEST_LOCATIONS_SQL = f"""
WITH p AS (SELECT latitude, longitude, count(*) AS keys FROM ({BRONZE_READINGS_SQL}) b GROUP BY latitude, longitude)
SELECT CAST(row_number() OVER (ORDER BY keys DESC, latitude, longitude) AS INTEGER) AS rank,
       latitude, longitude, keys, keys / (SELECT sum(keys) FROM p) AS share
FROM p ORDER BY keys DESC, latitude, longitude LIMIT 20
"""

MONTHLY_WEATHER_SUMMARY_SQL = f"""
SELECT latitude, longitude, CAST(date_trunc('month', timestamp_utc AT TIME ZONE 'UTC') AS DATE) AS month_start,
  count(*) AS hours, avg(shortwave_radiation_wm2) AS mean_shortwave_wm2, avg(cloud_cover_pct) AS mean_cloud_cover_pct,
  coalesce(sum(sunshine_duration_s), 0) / 3600.0 AS sunshine_hours, max(cloud_cover_pct) AS max_cloud_cover_pct
FROM ({STG_METEO_HOURLY_SQL}) s GROUP BY 1, 2, 3
"""

LOCATION_VARIANTS_SQL = f"""
WITH p AS (
  SELECT latitude, longitude, count(*) AS hours,
         round(latitude, 4) + 0.0 AS rounded_latitude, round(longitude, 4) + 0.0 AS rounded_longitude
  FROM ({STG_METEO_HOURLY_SQL}) s GROUP BY latitude, longitude)
SELECT latitude, longitude, rounded_latitude, rounded_longitude, hours FROM p
WHERE (rounded_latitude, rounded_longitude) IN (
  SELECT (rounded_latitude, rounded_longitude) FROM p GROUP BY 1 HAVING count(*) > 1)
"""

VALUE_REVISIONS_SQL = f"""
WITH w AS (SELECT DISTINCT ON (ingest_seq) timestamp_utc, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
                  variable_name, ingest_seq, value FROM ({ACCEPTED_READINGS_SQL}) a),
l AS (SELECT *, lag(value) OVER (PARTITION BY timestamp_utc, latitude, longitude, variable_name ORDER BY ingest_seq) AS prev FROM w)
SELECT timestamp_utc, latitude, longitude, variable_name, count(*) AS writes,
  arg_min_null(value, ingest_seq) AS first_value, arg_max_null(value, ingest_seq) AS final_value,
  (arg_max_null(value, ingest_seq) IS NULL AND count(value) > 0) AS null_overwrite,
  max(abs(value - prev)) AS max_abs_change
FROM l GROUP BY timestamp_utc, latitude, longitude, variable_name HAVING count(*) > 1
"""

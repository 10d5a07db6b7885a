"""Reference SQL (DuckDB dialect) for the request plan and the feed analyses.

Complete queries over the raw tables, registered as views under their names;
the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from heliograph.models.reference_sql import ACCEPTED_READINGS_SQL

REQUEST_PLAN_SQL = """
SELECT site_id, latitude, longitude,
  'sunshine_duration,shortwave_radiation,direct_radiation,cloud_cover' AS hourly,
  coalesce(timezone, 'UTC') AS timezone,
  CAST(coalesce(past_hours, 24) AS INTEGER) AS past_hours,
  CAST(coalesce(forecast_hours, 24) AS INTEGER) AS forecast_hours
FROM sites
"""

FORECAST_LEAD_ERROR_SQL = f"""
WITH w AS (SELECT DISTINCT ON (ingest_seq) timestamp_utc, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
                  variable_name, ingest_seq, value, ingested_at FROM ({ACCEPTED_READINGS_SQL}) a
           WHERE variable_name IN ('sunshine_duration', 'shortwave_radiation', 'direct_radiation', 'cloud_cover')),
f AS (SELECT *, max(ingest_seq) OVER k AS final_seq, arg_max_null(value, ingest_seq) OVER k AS final_value FROM w
      WINDOW k AS (PARTITION BY timestamp_utc, latitude, longitude, variable_name))
SELECT variable_name,
  CAST(ceil((epoch_us(timestamp_utc) - epoch_us(ingested_at)) / 3600000000.0) AS INTEGER) AS lead_hours,
  count(*) AS pairs, avg(abs(value - final_value)) AS mae
FROM f
WHERE timestamp_utc > ingested_at AND ingest_seq <> final_seq AND value IS NOT NULL AND final_value IS NOT NULL
GROUP BY 1, 2
"""

APPROX_DAILY_LOCATIONS_EXACT_SQL = """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_day, count(*) AS rows,
  count(DISTINCT (latitude + 0.0, longitude + 0.0)) AS locations,
  count(DISTINCT (timestamp_utc, latitude + 0.0, longitude + 0.0, variable_name)) AS keys
FROM weather_readings GROUP BY 1
"""

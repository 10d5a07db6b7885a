"""Reference SQL (DuckDB dialect) stating what the production measures return.

Complete queries over the raw tables ``telemetry``, ``sites`` and
``weather_readings``, registered as views under those names. The tests compare
the Spark jobs with them.
"""

from __future__ import annotations

from heliograph.models.reference_sql import STG_METEO_HOURLY_SQL

# Latest write per (site, meter, interval).
TELEMETRY_BRONZE_SQL = """
SELECT site_id, meter_id, timestamp_utc, energy_kwh, pv_power_w, battery_soc_pct, received_at, source, ingest_seq
FROM telemetry
QUALIFY row_number() OVER (PARTITION BY site_id, meter_id, timestamp_utc ORDER BY ingest_seq DESC) = 1
"""

TELEMETRY_INGEST_SQL = TELEMETRY_BRONZE_SQL

DAILY_PRODUCTION_SQL = f"""
SELECT site_id, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date_day,
       sum(energy_kwh) AS actual_kwh, count(energy_kwh) AS intervals
FROM ({TELEMETRY_BRONZE_SQL}) t GROUP BY 1, 2
"""

HOURLY_PRODUCTION_SQL = f"""
SELECT site_id, date_trunc('hour', timestamp_utc AT TIME ZONE 'UTC') AS hour_utc,
       sum(energy_kwh) AS energy_kwh,
       count(DISTINCT meter_id) FILTER (WHERE energy_kwh IS NOT NULL) AS meters,
       count(energy_kwh) AS intervals
FROM ({TELEMETRY_BRONZE_SQL}) t GROUP BY 1, 2
"""

CALENDAR_PARTS_SQL = """
SELECT timestamp_utc, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date_day,
  CAST(hour(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
  CAST(dayofweek(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week,
  CAST(month(timestamp_utc AT TIME ZONE 'UTC') AS INTEGER) AS month
FROM (SELECT DISTINCT timestamp_utc FROM telemetry) d
"""

SEASON_SQL = """
SELECT date_day,
  CASE WHEN month(date_day) IN (12, 1, 2) THEN 'winter' WHEN month(date_day) IN (3, 4, 5) THEN 'spring'
       WHEN month(date_day) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM (SELECT DISTINCT CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date_day FROM telemetry) d
"""

IS_DAYTIME_SQL = """
SELECT timestamp_utc, hour(timestamp_utc AT TIME ZONE 'UTC') BETWEEN 6 AND 20 AS is_daytime
FROM (SELECT DISTINCT timestamp_utc FROM telemetry) d
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (ingest_seq) * FROM telemetry),
x AS (SELECT site_id, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date_day,
             (epoch_us(received_at) - epoch_us(timestamp_utc) - 900000000) / 1000000.0 AS delay FROM d)
SELECT site_id, date_day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM x GROUP BY 1, 2
"""

TELEMETRY_ANOMALIES_SQL = f"""
WITH t AS ({TELEMETRY_BRONZE_SQL}), j AS (SELECT t.*, s.capacity_kwp FROM t LEFT JOIN sites s USING (site_id))
SELECT site_id, meter_id, timestamp_utc, 'negative' AS anomaly, energy_kwh FROM j WHERE energy_kwh < 0
UNION ALL
SELECT site_id, meter_id, timestamp_utc, 'spike', energy_kwh FROM j
WHERE capacity_kwp IS NOT NULL AND energy_kwh > capacity_kwp * 0.25 * 1.2
UNION ALL
SELECT site_id, meter_id, timestamp_utc, 'misaligned', energy_kwh FROM j WHERE epoch_us(timestamp_utc) % 900000000 <> 0
"""

TELEMETRY_GAPS_SQL = f"""
WITH t AS (SELECT *, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date_day FROM ({TELEMETRY_BRONZE_SQL}) b),
span AS (SELECT site_id, meter_id, min(date_day) AS lo, max(date_day) AS hi FROM t GROUP BY 1, 2),
days AS (SELECT site_id, meter_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM span),
filled AS (SELECT site_id, meter_id, date_day, count(*) AS present FROM t
           WHERE energy_kwh IS NOT NULL AND epoch_us(timestamp_utc) % 900000000 = 0 GROUP BY 1, 2, 3)
SELECT d.site_id, d.meter_id, d.date_day, CAST(coalesce(f.present, 0) AS INTEGER) AS present,
       CAST(96 - coalesce(f.present, 0) AS INTEGER) AS missing
FROM days d LEFT JOIN filled f USING (site_id, meter_id, date_day)
"""

DAILY_WEATHER_SQL = f"""
SELECT s.site_id, CAST(w.timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS date_day,
  avg(sunshine_duration_s) AS sunshine_duration_s, avg(shortwave_radiation_wm2) AS shortwave_radiation_wm2,
  avg(direct_radiation_wm2) AS direct_radiation_wm2, avg(cloud_cover_pct) AS cloud_cover_pct, count(*) AS hours
FROM ({STG_METEO_HOURLY_SQL}) w JOIN sites s ON w.latitude = s.latitude AND w.longitude = s.longitude
GROUP BY 1, 2
"""

NEXT_DAY_FORECAST_SQL = f"""
WITH x AS (SELECT site_id, date_day, shortwave_radiation_wm2 AS x FROM ({DAILY_WEATHER_SQL}) w
           WHERE shortwave_radiation_wm2 IS NOT NULL),
y AS (SELECT site_id, date_day, actual_kwh AS y FROM ({DAILY_PRODUCTION_SQL}) p),
d AS (SELECT x.site_id, x.date_day, x.x, y.y, datediff('day', DATE '1970-01-01', x.date_day) AS day
      FROM x LEFT JOIN y USING (site_id, date_day)),
f AS (SELECT site_id, date_day, x,
  regr_count(y, x) OVER w AS n, regr_slope(y, x) OVER w AS b, regr_intercept(y, x) OVER w AS a
  FROM d WINDOW w AS (PARTITION BY site_id ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT site_id, date_day,
  CASE WHEN n >= 3 AND b IS NOT NULL THEN greatest(0.0, a + b * x) END AS forecast_kwh,
  CAST(n AS INTEGER) AS training_days
FROM f
"""

FORECAST_ERROR_SQL = f"""
SELECT site_id, date_day, actual_kwh, forecast_kwh, actual_kwh - forecast_kwh AS error_kwh,
  CASE WHEN actual_kwh <> 0 THEN 100.0 * (actual_kwh - forecast_kwh) / actual_kwh END AS error_pct
FROM ({DAILY_PRODUCTION_SQL}) p JOIN ({NEXT_DAY_FORECAST_SQL}) f USING (site_id, date_day)
WHERE actual_kwh IS NOT NULL AND forecast_kwh IS NOT NULL
"""

FORECAST_MAE_SQL = f"""
SELECT site_id, count(*) AS days, avg(abs(error_kwh)) AS mae_kwh,
  CASE WHEN avg(abs(error_kwh)) < 1 THEN 'green' WHEN avg(abs(error_kwh)) < 2 THEN 'orange' ELSE 'red' END AS status
FROM ({FORECAST_ERROR_SQL}) e GROUP BY site_id
"""

CAPACITY_FACTOR_SQL = f"""
SELECT p.site_id, p.date_day, p.actual_kwh,
  CASE WHEN s.capacity_kwp > 0 THEN p.actual_kwh / (s.capacity_kwp * 24) END AS capacity_factor
FROM ({DAILY_PRODUCTION_SQL}) p LEFT JOIN sites s USING (site_id)
"""

WEATHER_IMPACT_SQL = f"""
WITH j AS (SELECT * FROM ({DAILY_WEATHER_SQL}) w JOIN ({DAILY_PRODUCTION_SQL}) p USING (site_id, date_day)),
u AS (
  SELECT site_id, 'sunshine_duration_s' AS metric, sunshine_duration_s AS x, actual_kwh AS y FROM j
  UNION ALL SELECT site_id, 'shortwave_radiation_wm2', shortwave_radiation_wm2, actual_kwh FROM j
  UNION ALL SELECT site_id, 'direct_radiation_wm2', direct_radiation_wm2, actual_kwh FROM j
  UNION ALL SELECT site_id, 'cloud_cover_pct', cloud_cover_pct, actual_kwh FROM j),
a AS (SELECT site_id, metric, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS days,
        covar_pop(x, y) AS c, var_pop(x) FILTER (WHERE y IS NOT NULL) AS vx, var_pop(y) FILTER (WHERE x IS NOT NULL) AS vy
      FROM u GROUP BY 1, 2)
SELECT site_id, metric, days, CASE WHEN days >= 3 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS correlation FROM a
"""

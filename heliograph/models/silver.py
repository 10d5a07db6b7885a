"""The silver hourly model: bronze long rows pivoted to one row per hour and place.

Rows with a NULL value are dropped first, so an hour whose values are all NULL has
no row, while an hour holding only variables outside the pivot has a row of four
NULL metrics. Each metric is the largest value among rows of exactly that
variable name; timestamps are not truncated and units are ignored. The pivot is
one aggregation with conditional maxima: a single shuffle, partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliograph.functions.keys import NULL_FIELD_TEXT, hour_location_key
from heliograph.schemas import HOUR_KEY, METRICS, STG_METEO_HOURLY

SCAN_COLUMNS = ("timestamp_utc", "latitude", "longitude", "variable_name", "value")


def bronze_scan_non_null(bronze: DataFrame) -> DataFrame:
    """The five columns the pivot reads, rows with a non-NULL value only."""
    return bronze.select(*SCAN_COLUMNS).where(F.col("value").isNotNull())


def stg_meteo_hourly(bronze: DataFrame) -> DataFrame:
    """Pivot bronze into the wide hourly model with its row key."""
    scanned = bronze_scan_non_null(bronze)
    pivoted = scanned.groupBy(*HOUR_KEY).agg(
        *[F.max(F.when(F.col("variable_name") == v, F.col("value"))).alias(c) for v, c in METRICS]
    )
    return pivoted.select(hour_location_key().alias("meteo_hourly_key"), *STG_METEO_HOURLY.fieldNames()[1:])


# The same model as SQL text over stored bronze folders, for publishing as a view that
# re-reads bronze on every query. {bronze} is the relation to pivot.
SILVER_VIEW_SQL = """
SELECT md5(concat_ws('-', {ts_text}, {lat_text}, {lon_text})) AS meteo_hourly_key, *
FROM (
  SELECT timestamp_utc, latitude, longitude, {metrics}
  FROM {bronze}
  WHERE value IS NOT NULL
  GROUP BY ALL
)
"""

# Where several feeds are stored, the value written last counts, even a NULL.
FEEDS_SQL = """(
  SELECT date_day, timestamp_utc, latitude, longitude, variable_name, max_by(value, struct(written_at, source)) AS value
  FROM ({feeds})
  GROUP BY ALL
)"""
FEED_SQL = """
    SELECT date_day, timestamp_utc, latitude, longitude, variable_name, value, {written_at} AS written_at, '{source}' AS source
    FROM parquet.`{path}`
"""
# When each feed's rows were written. On equal times the source last in the alphabet counts.
WRITTEN_AT = {"readings": "ingested_at", "payloads": "requested_at", "collected": "run_at"}

_NULL_TEXT = f"'{NULL_FIELD_TEXT}'"

_TS_TEXT = (
    "coalesce(concat("
    "cast(date_from_unix_date(cast((unix_micros({c}) - pmod(unix_micros({c}), 86400000000)) / 86400000000 AS INT)) AS STRING), ' ', "
    "lpad(cast(floor(pmod(unix_micros({c}), 86400000000) / 3600000000) AS STRING), 2, '0'), ':', "
    "lpad(cast(floor(pmod(unix_micros({c}), 3600000000) / 60000000) AS STRING), 2, '0'), ':', "
    "lpad(cast(floor(pmod(unix_micros({c}), 60000000) / 1000000) AS STRING), 2, '0'), "
    "CASE WHEN pmod(unix_micros({c}), 1000000) > 0 THEN concat('.', regexp_replace(lpad(cast(pmod(unix_micros({c}), 1000000) AS STRING), 6, '0'), '0+$', '')) ELSE '' END, "
    "'+00'), " + _NULL_TEXT + ")"
)

_DOUBLE_TEXT = (
    "coalesce(CASE WHEN regexp_replace(regexp_replace(cast(cast({c} AS DECIMAL(38,20)) AS STRING), '0+$', ''), '\\\\.$', '') IN ('-0', '') "
    "THEN '0' ELSE regexp_replace(regexp_replace(cast(cast({c} AS DECIMAL(38,20)) AS STRING), '0+$', ''), '\\\\.$', '') END, "
    + _NULL_TEXT + ")"
)


def silver_view_sql(paths: dict[str, str]) -> str:
    """SQL text of the silver model over the stored bronze tables of the feeds in ``paths``."""
    if len(paths) == 1:
        bronze = f"parquet.`{next(iter(paths.values()))}`"
    else:
        feeds = [FEED_SQL.format(source=source, path=path, written_at=WRITTEN_AT[source]) for source, path in paths.items()]
        bronze = FEEDS_SQL.format(feeds="UNION ALL".join(feeds))
    return SILVER_VIEW_SQL.format(
        bronze=bronze,
        metrics=", ".join(f"max(value) FILTER (WHERE variable_name = '{v}') AS {c}" for v, c in METRICS),
        ts_text=_TS_TEXT.format(c="timestamp_utc"),
        lat_text=_DOUBLE_TEXT.format(c="latitude"),
        lon_text=_DOUBLE_TEXT.format(c="longitude"),
    )

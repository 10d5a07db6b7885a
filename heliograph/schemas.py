"""Fixed schemas of the raw inputs and of the published tables.

Raw inputs are always read with these schemas rather than inferred ones, so a
malformed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four weather variables the silver model pivots, with their wide column names,
# in the order the request lists them and the model selects them.
METRICS: tuple[tuple[str, str], ...] = (
    ("sunshine_duration", "sunshine_duration_s"),
    ("shortwave_radiation", "shortwave_radiation_wm2"),
    ("direct_radiation", "direct_radiation_wm2"),
    ("cloud_cover", "cloud_cover_pct"),
)
METRIC_VARIABLES = tuple(v for v, _ in METRICS)
METRIC_COLUMNS = tuple(c for _, c in METRICS)

READING_KEY = ("timestamp_utc", "latitude", "longitude", "variable_name")
HOUR_KEY = ("timestamp_utc", "latitude", "longitude")
TELEMETRY_KEY = ("site_id", "meter_id", "timestamp_utc")

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("past_hours", T.IntegerType()),
    T.StructField("forecast_hours", T.IntegerType()),
    T.StructField("capacity_kwp", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("past_hours", T.IntegerType()),
    T.StructField("forecast_hours", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_READINGS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("variable_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TELEMETRY = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("energy_kwh", T.DoubleType()),
    T.StructField("pv_power_w", T.DoubleType()),
    T.StructField("battery_soc_pct", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

WEATHER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "sites": SITES,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_readings": WEATHER_READINGS,
    "telemetry": TELEMETRY,
    "weather_replies": WEATHER_REPLIES,
}

# Bronze weather table fed by collector readings; date_day is the partition column.
BRONZE_READINGS = T.StructType([
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("variable_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("date_day", T.DateType()),
])

# Bronze weather table fed by landed API payloads; the payload id orders writes. It is kept
# apart from the collectors' table, since the two write orders cannot be compared.
BRONZE_PAYLOAD_ROWS = T.StructType([
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("variable_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("date_day", T.DateType()),
])

# Bronze weather table fed by the collection job; the latest run wins, then the largest site.
BRONZE_COLLECTED = T.StructType([
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("variable_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("reply_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("date_day", T.DateType()),
])

BRONZE_TELEMETRY = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("energy_kwh", T.DoubleType()),
    T.StructField("pv_power_w", T.DoubleType()),
    T.StructField("battery_soc_pct", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("date_day", T.DateType()),
])

_METRIC_FIELDS = [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]

STG_METEO_HOURLY = T.StructType([
    T.StructField("meteo_hourly_key", T.StringType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    *_METRIC_FIELDS,
])

FCT_METEO_HOURLY = T.StructType([
    T.StructField("meteo_hourly_key", T.StringType()),
    T.StructField("time_key", T.StringType()),
    T.StructField("location_key", T.StringType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    *_METRIC_FIELDS,
])

# The stored fact carries its UTC date as the partition column.
FCT_METEO_HOURLY_STORED = T.StructType([*FCT_METEO_HOURLY.fields, T.StructField("date_day", T.DateType())])

DIM_LOCATION = T.StructType([
    T.StructField("location_key", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

DIM_TIME = T.StructType([
    T.StructField("time_key", T.StringType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("date_day", T.DateType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("is_daytime", T.BooleanType()),
])

"""Site telemetry: the bronze telemetry table and production measures built on it.

Meters report energy per 15-minute interval. Intervals are resent with corrected
values under a larger ``ingest_seq``, and rows arrive hours to weeks late, so every
measure starts from the latest write per (site, meter, interval). Values are kept
as given (negative and implausible ones included) and flagged separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliograph.functions.calendar import (
    day_of_week,
    hour_of_day,
    hour_start,
    is_daytime,
    month_of_year,
    season_of_month,
    utc_date,
)
from heliograph.operators.dedup import latest_per_key, latest_values
from heliograph.schemas import BRONZE_TELEMETRY, TELEMETRY_KEY

INTERVAL_SECONDS = 900
QUARTERS_PER_DAY = 96
DEFAULT_SPIKE_FACTOR = 1.2
DEFAULT_LATE_SECONDS = 3600


def telemetry_rows(telemetry: DataFrame) -> DataFrame:
    """Raw telemetry shaped as bronze rows, with the UTC date partition column."""
    return telemetry.withColumn("date_day", utc_date("timestamp_utc")).select(*BRONZE_TELEMETRY.fieldNames())


def telemetry_bronze(telemetry: DataFrame) -> DataFrame:
    """Latest write per (site_id, meter_id, timestamp_utc) by ``ingest_seq``."""
    return latest_per_key(telemetry_rows(telemetry), TELEMETRY_KEY, ["ingest_seq"])


def latest_energy(telemetry: DataFrame) -> DataFrame:
    """The latest energy value per meter and interval, reading no other measure."""
    return latest_values(telemetry, TELEMETRY_KEY, "ingest_seq", ["energy_kwh"])


def daily_production(bronze: DataFrame) -> DataFrame:
    """Energy per site and UTC date: (site_id, date_day, actual_kwh, intervals).

    ``actual_kwh`` sums non-NULL values and is NULL when all are NULL.
    """
    return bronze.groupBy("site_id", utc_date("timestamp_utc").alias("date_day")).agg(
        F.sum("energy_kwh").alias("actual_kwh"),
        F.count("energy_kwh").alias("intervals"),
    )


def hourly_production(bronze: DataFrame) -> DataFrame:
    """Energy per site and UTC hour, with the meters and intervals that reported."""
    return bronze.groupBy("site_id", hour_start("timestamp_utc").alias("hour_utc")).agg(
        F.sum("energy_kwh").alias("energy_kwh"),
        F.count_distinct(F.when(F.col("energy_kwh").isNotNull(), F.col("meter_id"))).alias("meters"),
        F.count("energy_kwh").alias("intervals"),
    )


def is_quarter_aligned(ts: str = "timestamp_utc") -> F.Column:
    """True when a timestamp starts a quarter hour (minute 0/15/30/45, zero seconds)."""
    return F.pmod(F.unix_micros(F.col(ts)), F.lit(INTERVAL_SECONDS * 1_000_000)) == 0


def telemetry_gaps(bronze: DataFrame) -> DataFrame:
    """Per meter and date between its first and last date: present and missing slots."""
    filled = bronze.where(F.col("energy_kwh").isNotNull() & is_quarter_aligned()).groupBy(
        "site_id", "meter_id", utc_date("timestamp_utc").alias("date_day")
    ).agg(F.count(F.lit(1)).cast("int").alias("present"))
    spans = bronze.groupBy("site_id", "meter_id").agg(
        F.min(utc_date("timestamp_utc")).alias("first_day"), F.max(utc_date("timestamp_utc")).alias("last_day")
    )
    days = spans.select(
        "site_id", "meter_id", F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    out = days.join(filled, ["site_id", "meter_id", "date_day"], "left")
    present = F.coalesce(F.col("present"), F.lit(0)).cast("int")
    return out.select(
        "site_id", "meter_id", "date_day", present.alias("present"), (F.lit(QUARTERS_PER_DAY) - present).cast("int").alias("missing")
    )


def telemetry_anomalies(bronze: DataFrame, sites: DataFrame, factor: float = DEFAULT_SPIKE_FACTOR) -> DataFrame:
    """One row per row and applicable anomaly: negative, spike or misaligned."""
    caps = sites.select("site_id", "capacity_kwp")
    rows = bronze.join(caps, "site_id", "left")
    limit = F.col("capacity_kwp") * F.lit(INTERVAL_SECONDS / 3600.0) * F.lit(factor)
    flags = F.array(
        F.when(F.col("energy_kwh") < 0, F.lit("negative")),
        F.when(F.col("capacity_kwp").isNotNull() & (F.col("energy_kwh") > limit), F.lit("spike")),
        F.when(~is_quarter_aligned(), F.lit("misaligned")),
    )
    return rows.select(
        "site_id", "meter_id", "timestamp_utc", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"), "energy_kwh"
    )


def late_arrivals(telemetry: DataFrame, late_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Per site and UTC date: rows, rows later than ``late_seconds``, largest delay.

    The delay is arrival time minus the end of the interval, in seconds.
    """
    distinct = telemetry.dropDuplicates(["ingest_seq"])
    delay = (
        F.unix_micros("received_at") - F.unix_micros("timestamp_utc") - F.lit(INTERVAL_SECONDS * 1_000_000)
    ) / F.lit(1_000_000)
    return distinct.groupBy("site_id", utc_date("timestamp_utc").alias("date_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(late_seconds)).alias("late_rows"),
        F.floor(F.max(delay)).cast("bigint").alias("max_delay_s"),
    )


def calendar_parts(telemetry: DataFrame) -> DataFrame:
    """UTC date, hour, weekday (Sunday 0) and month of each distinct timestamp."""
    ts = telemetry.select("timestamp_utc").distinct()
    return ts.select(
        "timestamp_utc",
        utc_date("timestamp_utc").alias("date_day"),
        hour_of_day("timestamp_utc").alias("hour_of_day"),
        day_of_week("timestamp_utc").alias("day_of_week"),
        month_of_year("timestamp_utc").alias("month"),
    )


def seasons(telemetry: DataFrame) -> DataFrame:
    """Meteorological season of each distinct UTC date."""
    days = telemetry.select(utc_date("timestamp_utc").alias("date_day")).distinct()
    return days.select("date_day", season_of_month(F.month("date_day")).alias("season"))


def daytime_flags(telemetry: DataFrame) -> DataFrame:
    """Daytime flag of each distinct timestamp."""
    return telemetry.select("timestamp_utc").distinct().select("timestamp_utc", is_daytime("timestamp_utc").alias("is_daytime"))

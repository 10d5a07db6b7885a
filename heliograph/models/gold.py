"""Gold star schema: location and time dimensions and the hourly fact.

The fact re-hashes its foreign keys from its own columns instead of joining the
dimensions, so building it needs no join at all; the relationship checks verify
that the hashes agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliograph.functions.calendar import day_of_week, hour_of_day, is_daytime, month_of_year, season, utc_date
from heliograph.functions.keys import location_key, time_key
from heliograph.schemas import DIM_LOCATION, DIM_TIME, FCT_METEO_HOURLY, METRIC_COLUMNS


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct silver coordinates (``-0.0`` and ``0.0`` are one place) with a key."""
    places = silver.select("latitude", "longitude").distinct()
    return places.select(location_key().alias("location_key"), "latitude", "longitude").select(*DIM_LOCATION.fieldNames())


def calendar_columns(ts: str = "timestamp_utc") -> list:
    """UTC date, hour, weekday (Sunday 0) and month of a timestamp column."""
    return [
        utc_date(ts).alias("date_day"),
        hour_of_day(ts).alias("hour_of_day"),
        day_of_week(ts).alias("day_of_week"),
        month_of_year(ts).alias("month"),
    ]


def dim_time(silver: DataFrame) -> DataFrame:
    """Distinct observed silver timestamps with key and UTC calendar attributes."""
    hours = silver.select("timestamp_utc").distinct()
    return hours.select(
        time_key().alias("time_key"),
        "timestamp_utc",
        *calendar_columns(),
        season("timestamp_utc").alias("season"),
        is_daytime("timestamp_utc").alias("is_daytime"),
    ).select(*DIM_TIME.fieldNames())


def fct_meteo_hourly(silver: DataFrame) -> DataFrame:
    """One fact row per silver row: row, time and location keys plus the metrics."""
    return silver.select(
        "meteo_hourly_key",
        time_key().alias("time_key"),
        location_key().alias("location_key"),
        "timestamp_utc",
        *METRIC_COLUMNS,
    ).select(*FCT_METEO_HOURLY.fieldNames())


def fact_for_storage(fact: DataFrame) -> DataFrame:
    """The fact with its UTC date partition column."""
    return fact.withColumn("date_day", utc_date("timestamp_utc"))


def without_storage_columns(stored_fact: DataFrame) -> DataFrame:
    """The fact as published: stored partition column dropped."""
    return stored_fact.select(*FCT_METEO_HOURLY.fieldNames())


def fact_metrics_equal(a: str, b: str) -> F.Column:
    """NULL-safe equality of the four metrics of two aliased fact-like frames."""
    cond = F.lit(True)
    for c in METRIC_COLUMNS:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond

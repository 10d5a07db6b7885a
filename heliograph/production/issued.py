"""Forecasts as they could have been issued: from only what was known when each day began.

Readings and telemetry are revised for weeks. To forecast a day as it looked at its start, every
value of that day and of the days it learns from is taken from the last write before then. One
aggregation gives each hour's value at each age, so writes are never multiplied by the days on
which they count, and one window over a place's days lines up the days of a forecast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliograph.functions.calendar import utc_date
from heliograph.production.forecast import DEFAULT_WINDOW_DAYS, MIN_TRAINING_DAYS

RADIATION = "shortwave_radiation"


def known_by_age(rows: DataFrame, keys: Sequence[str], value: str, written_at: str, ages: range) -> DataFrame:
    """Per key and UTC date, ``known``: the value held at the start of the day that lies each of ``ages`` days later.

    A write counts from the first midnight after it. Of the writes that count, the one with the
    largest ``ingest_seq`` gives the value, even a NULL.
    """
    dated = rows.withColumn("date_day", utc_date("timestamp_utc")).withColumn("_age", F.datediff(utc_date(written_at), "date_day") + 1)
    # A value that never counts, or counts only later, is no write at that age.
    known = [F.max_by(value, F.when(F.col("_age") <= age, F.col("ingest_seq"))).alias(f"_{age}") for age in ages]
    states = dated.where(F.col("_age") <= ages[-1]).groupBy(*keys, "date_day").agg(*known)
    return states.select(*keys, "date_day", F.array(*[f"_{age}" for age in ages]).alias("known"))


def known_radiation(readings: DataFrame, window_days: int) -> DataFrame:
    """Per place and day whose radiation was forecast when it began: ``hours`` and, per ``age`` in days, ``x``.

    ``hours`` counts the times of day with a known value. ``x`` is the mean at exactly these times
    on the day that lies ``age`` days before, as known then; NULL if one of them is missing.
    """
    place = ["latitude", "longitude"]
    values = known_by_age(readings.where(F.col("variable_name") == RADIATION), ["timestamp_utc", *place], "value", "ingested_at", range(window_days + 1))
    time_of_day = F.pmod(F.unix_micros("timestamp_utc"), F.lit(86_400_000_000))
    # A place has one entry per time of day, so these maps and the window below stay small.
    days = values.groupBy(*place, "date_day").agg(F.map_from_entries(F.collect_list(F.struct(time_of_day, "known"))).alias("values"))
    days = days.withColumn("_day", F.unix_date("date_day"))
    recent = Window.partitionBy(*place).orderBy("_day").rangeBetween(-window_days, 0)
    lined_up = days.withColumn("_days", F.collect_list(F.struct("_day", "values")).over(recent)).withColumn(
        "_times", F.array_sort(F.map_keys(F.map_filter("values", lambda k, v: v[0].isNotNull())))
    )

    def mean_at_times(day: Column) -> Column:
        age = F.col("_day") - day["_day"]
        at_times = F.transform("_times", lambda t: F.get(F.try_element_at(day["values"], t), age))
        mean = F.aggregate(at_times, F.lit(0.0), lambda a, v: a + v) / F.size("_times")
        return F.struct(age.alias("age"), mean.alias("x"))

    # A NULL among the summed values makes the whole mean NULL.
    found = lined_up.where(F.size("_times") > 0).select(*place, "date_day", F.size("_times").alias("hours"), F.transform("_days", mean_at_times).alias("_x"))
    return found.select(*place, "date_day", "hours", F.inline("_x"))


def known_production(telemetry: DataFrame, window_days: int) -> DataFrame:
    """Per site and day, ``known_kwh``: its production as known 1 to ``window_days`` days later."""
    ages = range(1, window_days + 1)
    values = known_by_age(telemetry, ["site_id", "meter_id", "timestamp_utc"], "energy_kwh", "received_at", ages)
    sums = values.groupBy("site_id", "date_day").agg(*[F.sum(F.col("known")[i]).alias(f"_{age}") for i, age in enumerate(ages)])
    return sums.select("site_id", "date_day", F.array(*[f"_{age}" for age in ages]).alias("known_kwh"))


def forecast_as_issued(
    readings: DataFrame, telemetry: DataFrame, sites: DataFrame, daily: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Forecast each site's days as known when they began, and compare with the production that came.

    ``readings`` are those of accepted batches; ``daily`` is the production known by now. A day has
    a row if some of its radiation was forecast. It learns from the days before it that have
    radiation at the same times of day and production, and follows the rules of the next-day forecast.
    """
    places = sites.select("site_id", "latitude", "longitude")
    x = known_radiation(readings, window_days).join(places, ["latitude", "longitude"])
    x = x.withColumn("_source_day", F.date_sub("date_day", F.col("age")))
    y = known_production(telemetry, window_days).withColumnRenamed("date_day", "_source_day")
    pairs = x.join(y, ["site_id", "_source_day"], "left").withColumn("y", F.when(F.col("age") > 0, F.get("known_kwh", F.col("age") - 1)))
    fits = pairs.groupBy("site_id", "date_day").agg(
        F.max("hours").alias("hours"),
        F.max(F.when(F.col("age") == 0, F.col("x"))).alias("x"),
        F.regr_count("y", "x").cast("int").alias("training_days"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
    )
    fitted = (F.col("training_days") >= MIN_TRAINING_DAYS) & F.col("_slope").isNotNull()
    forecast = F.when(fitted, F.greatest(F.lit(0.0), F.col("_intercept") + F.col("_slope") * F.col("x")))
    out = fits.withColumn("forecast_kwh", forecast).join(daily.select("site_id", "date_day", "actual_kwh"), ["site_id", "date_day"], "left")
    return out.select("site_id", "date_day", "hours", "training_days", "forecast_kwh", "actual_kwh", (F.col("actual_kwh") - F.col("forecast_kwh")).alias("error_kwh"))

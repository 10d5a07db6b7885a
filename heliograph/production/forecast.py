"""Daily weather per site, the next-day production forecast and its error metrics.

The forecast fits daily production (kWh) on that day's mean shortwave radiation
by ordinary least squares over a trailing window of days before the forecast
date, per site. It is a window aggregate over one row per site and day, so its
partitions are bounded by the calendar, however large the raw tables grow; the
frame ends the day before, so no forecast sees production of its own day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliograph.functions.calendar import utc_date
from heliograph.schemas import METRIC_COLUMNS

DEFAULT_WINDOW_DAYS = 14
MIN_TRAINING_DAYS = 3
BACKTEST_WINDOWS = (7, 14, 21, 28)
DEFAULT_SERIES_DAYS = 30
RANGE_LEVEL = 0.9
RANGE_LEEWAY_KWH = 1e-6

# Joint weather effects need this many days, and metrics whose correlation matrix has no
# eigenvalue below the least one: then one of them follows from the others.
MIN_EFFECT_DAYS = 10
LEAST_EIGENVALUE = 1e-10

# A day is low when it has less than this share of the usual production under its sunlight.
LOW_SHARE = 0.7
ALARM_DAYS = 2

# Traffic-light thresholds of the mean absolute error, in kWh.
MAE_ORANGE_FROM = 1.0
MAE_RED_FROM = 2.0


def daily_weather(silver: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily means of the four metrics per site, from silver rows at its coordinates.

    Coordinates match exactly as doubles (``-0.0`` equals ``0.0``); sites sharing
    coordinates share weather. ``hours`` counts the matching rows.
    """
    # One row per place and day before the join, so a place with many hours is no hot key.
    days = silver.groupBy("latitude", "longitude", utc_date("timestamp_utc").alias("date_day")).agg(
        *[F.avg(c).alias(c) for c in METRIC_COLUMNS],
        F.count(F.lit(1)).alias("hours"),
    )
    places = sites.select("site_id", "latitude", "longitude")
    return days.join(places, ["latitude", "longitude"]).select("site_id", "date_day", *METRIC_COLUMNS, "hours")


def _training_frame(window_days: int):
    return Window.partitionBy("site_id").orderBy("_day").rangeBetween(-window_days, -1)


def forecast_rows(daily_weather_df: DataFrame, daily: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Forecasts for each site and date with a non-NULL radiation mean, per window.

    Adds ``forecast_kwh_{w}`` and ``training_days_{w}`` for every window length.
    """
    x = daily_weather_df.select("site_id", "date_day", F.col("shortwave_radiation_wm2").alias("x")).where(F.col("x").isNotNull())
    y = daily.select("site_id", "date_day", F.col("actual_kwh").alias("y"))
    days = x.join(y, ["site_id", "date_day"], "left").withColumn("_day", F.unix_date("date_day"))
    cols = []
    for w in windows:
        frame = _training_frame(w)
        n = F.regr_count("y", "x").over(frame)
        slope = F.regr_slope("y", "x").over(frame)
        intercept = F.regr_intercept("y", "x").over(frame)
        forecast = F.when((n >= MIN_TRAINING_DAYS) & slope.isNotNull(), F.greatest(F.lit(0.0), intercept + slope * F.col("x")))
        cols += [forecast.alias(f"forecast_kwh_{w}"), n.cast("int").alias(f"training_days_{w}")]
    return days.select("site_id", "date_day", "x", "y", *cols)


def next_day_forecast(daily_weather_df: DataFrame, daily: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """(site_id, date_day, forecast_kwh, training_days) from a trailing-window fit."""
    rows = forecast_rows(daily_weather_df, daily, [window_days])
    return rows.select(
        "site_id", "date_day",
        F.col(f"forecast_kwh_{window_days}").alias("forecast_kwh"),
        F.col(f"training_days_{window_days}").alias("training_days"),
    )


def forecast_error(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual minus forecast in kWh and in percent of actual (NULL when actual is 0)."""
    a = daily.select("site_id", "date_day", "actual_kwh").where(F.col("actual_kwh").isNotNull())
    f = forecast.select("site_id", "date_day", "forecast_kwh").where(F.col("forecast_kwh").isNotNull())
    joined = a.join(f, ["site_id", "date_day"], "inner")
    err = F.col("actual_kwh") - F.col("forecast_kwh")
    return joined.select(
        "site_id", "date_day", "actual_kwh", "forecast_kwh", err.alias("error_kwh"),
        F.when(F.col("actual_kwh") != 0, F.try_divide(F.lit(100.0) * err, F.col("actual_kwh"))).alias("error_pct"),
    )


def mae_status(mae: F.Column) -> F.Column:
    """green below 1 kWh, orange from 1, red from 2."""
    return F.when(mae < MAE_ORANGE_FROM, F.lit("green")).when(mae < MAE_RED_FROM, F.lit("orange")).otherwise(F.lit("red"))


def forecast_mae(errors: DataFrame) -> DataFrame:
    """Mean absolute error per site over all its error days, with a status."""
    agg = errors.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs("error_kwh")).alias("mae_kwh")
    )
    return agg.withColumn("status", mae_status(F.col("mae_kwh")))


def running_mae(errors: DataFrame) -> DataFrame:
    """The running MAE per site by date, as the dashboard plots it."""
    w = Window.partitionBy("site_id").orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return errors.select("site_id", "date_day", F.avg(F.abs("error_kwh")).over(w).alias("mae_kwh"))


def actual_vs_forecast(
    daily: DataFrame, forecast: DataFrame, as_of: dt.date | None = None, days: int = DEFAULT_SERIES_DAYS
) -> DataFrame:
    """Daily actual and forecast per site for ``days`` days up to ``as_of`` inclusive.

    ``as_of`` defaults to the latest production date over all sites. A date appears
    when either series has a row; missing values stay NULL.
    """
    if as_of is None:
        as_of = daily.agg(F.max("date_day")).first()[0]
    if as_of is None:
        return daily.select("site_id", "date_day", "actual_kwh", F.lit(None).cast("double").alias("forecast_kwh")).where(F.lit(False))
    lo = as_of - dt.timedelta(days=days - 1)
    in_range = (F.col("date_day") >= F.lit(lo)) & (F.col("date_day") <= F.lit(as_of))
    a = daily.where(in_range).select("site_id", "date_day", "actual_kwh")
    f = forecast.where(in_range).select("site_id", "date_day", "forecast_kwh")
    return a.join(f, ["site_id", "date_day"], "full_outer").select("site_id", "date_day", "actual_kwh", "forecast_kwh")


def weather_impact(daily_weather_df: DataFrame, daily: DataFrame) -> DataFrame:
    """Pearson correlation of each daily metric with production, per site.

    ``days`` counts joined days with both values; the correlation is NULL below 3
    days or when either side has no variance.
    """
    joined = daily_weather_df.join(daily.select("site_id", "date_day", "actual_kwh"), ["site_id", "date_day"], "inner")
    stacked = joined.select(
        "site_id", "actual_kwh",
        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("x")) for c in METRIC_COLUMNS])).alias("_m"),
    ).select("site_id", F.col("_m.metric").alias("metric"), F.col("_m.x").alias("x"), F.col("actual_kwh").alias("y"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    px, py = F.when(both, F.col("x")), F.when(both, F.col("y"))
    agg = stacked.groupBy("site_id", "metric").agg(
        F.count_if(both).alias("days"),
        F.covar_pop(px, py).alias("_cov"),
        F.var_pop(px).alias("_vx"),
        F.var_pop(py).alias("_vy"),
    )
    corr = F.when(
        (F.col("days") >= MIN_TRAINING_DAYS) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy"))),
    )
    return agg.select("site_id", "metric", "days", corr.alias("correlation"))


def capacity_factor(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Actual energy over 24 hours at installed peak power, per site and day."""
    caps = sites.select("site_id", "capacity_kwp")
    joined = daily.join(caps, "site_id", "left")
    cf = F.when(F.col("capacity_kwp") > 0, F.try_divide(F.col("actual_kwh"), F.col("capacity_kwp") * F.lit(24.0)))
    return joined.select("site_id", "date_day", "actual_kwh", cf.alias("capacity_factor"))


def forecast_backtest(daily_weather_df: DataFrame, daily: DataFrame, windows: Sequence[int] = BACKTEST_WINDOWS) -> DataFrame:
    """MAE per site and training-window length; ``best`` marks each site's best window."""
    rows = forecast_rows(daily_weather_df, daily, windows)
    stacked = rows.select(
        "site_id", "y",
        F.explode(F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"forecast_kwh_{w}").alias("f")) for w in windows])).alias("_w"),
    ).select("site_id", F.col("_w.window_days").alias("window_days"), "y", F.col("_w.f").alias("f"))
    scored = stacked.where(F.col("y").isNotNull() & F.col("f").isNotNull()).groupBy("site_id", "window_days").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(F.col("y") - F.col("f"))).alias("mae_kwh")
    )
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(F.col("mae_kwh").asc(), F.col("window_days").asc()))
    return scored.withColumn("best", rank == 1).select("site_id", F.col("window_days").cast("int").alias("window_days"), "days", "mae_kwh", "best")


def worst_forecast_sites(mae: DataFrame, sites: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` sites with the largest MAE (ties to the smaller id), ranked from 1."""
    names = sites.select("site_id", F.trim(F.col("site_name")).alias("site_name"))
    ranked = mae.orderBy(F.col("mae_kwh").desc(), F.col("site_id").asc()).limit(top)
    w = Window.orderBy(F.col("mae_kwh").desc(), F.col("site_id").asc())
    return ranked.join(names, "site_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "site_id", "site_name", "mae_kwh", "status"
    )


def site_data_coverage(sites: DataFrame, daily: DataFrame, daily_weather_df: DataFrame) -> DataFrame:
    """Per site: days with production, with weather, with both, and the production span."""
    prod = daily.where(F.col("actual_kwh").isNotNull()).select("site_id", "date_day", F.lit(True).alias("_p"))
    wx = daily_weather_df.where(F.col("shortwave_radiation_wm2").isNotNull()).select("site_id", "date_day", F.lit(True).alias("_w"))
    days = prod.join(wx, ["site_id", "date_day"], "full_outer")
    per_site = days.groupBy("site_id").agg(
        F.count_if(F.col("_p")).alias("production_days"),
        F.count_if(F.col("_w")).alias("weather_days"),
        F.count_if(F.col("_p") & F.col("_w")).alias("both_days"),
        F.min(F.when(F.col("_p"), F.col("date_day"))).alias("first_day"),
        F.max(F.when(F.col("_p"), F.col("date_day"))).alias("last_day"),
    )
    out = sites.select("site_id").join(per_site, "site_id", "left")
    return out.select(
        "site_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("production_days", "weather_days", "both_days")],
        "first_day", "last_day",
    )


def forecast_by_location(errors: DataFrame, sites: DataFrame) -> DataFrame:
    """Score the forecast per location, summing the sites that share its coordinates.

    Opposite errors of neighbours cancel in ``mae_kwh`` but not in ``separate_mae_kwh``.
    """
    place = ["latitude", "longitude"]
    days = errors.join(sites.select("site_id", *place), "site_id").groupBy(*place, "date_day").agg(
        F.abs(F.sum("actual_kwh") - F.sum("forecast_kwh")).alias("together"), F.sum(F.abs("error_kwh")).alias("separate")
    )
    scores = days.groupBy(*place).agg(
        F.count(F.lit(1)).alias("days"), F.avg("together").alias("mae_kwh"), F.avg("separate").alias("separate_mae_kwh")
    )
    return sites.groupBy(*place).agg(F.count(F.lit(1)).alias("sites")).join(scores, place)


def forecast_ranges(forecast: DataFrame, daily: DataFrame, level: float = RANGE_LEVEL) -> DataFrame:
    """A range around each forecast that held the production in ``level`` of the site's past days.

    The margin is an order statistic of the absolute errors on all earlier dates (a conformal
    prediction interval), so it needs no assumption on how errors are spread. Both bounds are NULL
    until there are enough past days. ``inside`` tells whether the production lay in the range.
    """
    rows = forecast.where(F.col("forecast_kwh").isNotNull()).join(daily.select("site_id", "date_day", "actual_kwh"), ["site_id", "date_day"], "left")
    # At most one error per day of the calendar.
    earlier = Window.partitionBy("site_id").orderBy("date_day").rowsBetween(Window.unboundedPreceding, -1)
    past = rows.withColumn("_past", F.collect_list(F.abs(F.col("actual_kwh") - F.col("forecast_kwh"))).over(earlier)).withColumn("past_days", F.size("_past"))
    rank = F.ceil(F.lit(Decimal(str(level))) * (F.col("past_days") + 1)).cast("int")
    margin = F.get(F.array_sort("_past"), rank - 1)
    bounded = past.withColumn("lower_kwh", F.greatest(F.lit(0.0), F.col("forecast_kwh") - margin)).withColumn("upper_kwh", F.col("forecast_kwh") + margin)
    # greatest() skips NULLs, so the lower bound needs its own.
    bounded = bounded.withColumn("lower_kwh", F.when(F.col("upper_kwh").isNotNull(), F.col("lower_kwh")))
    inside = F.col("actual_kwh").between(F.col("lower_kwh") - RANGE_LEEWAY_KWH, F.col("upper_kwh") + RANGE_LEEWAY_KWH)
    return bounded.select("site_id", "date_day", "forecast_kwh", "past_days", "lower_kwh", "upper_kwh", inside.alias("inside"))


def joint_weather_effects(daily_weather_df: DataFrame, daily: DataFrame) -> DataFrame:
    """Per site and metric, the change of daily production per unit while the other metrics stay the same.

    One aggregation sums the cross products of a site's days; the regression is then solved from
    that one row per site. ``r_squared`` is the share of the variance explained by all metrics.
    Both are NULL with too few days, or where a metric is constant or follows from the others.
    """
    names = [*METRIC_COLUMNS, "actual_kwh"]
    days = daily_weather_df.join(daily.select("site_id", "date_day", "actual_kwh"), ["site_id", "date_day"]).dropna(subset=names)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    products = days.groupBy("site_id").agg(F.count(F.lit(1)).alias("days"), F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site in batch.itertuples():
                c = np.zeros((len(names), len(names)))
                for (i, j), value in zip(pairs, site.products):
                    c[i, j] = c[j, i] = value
                effects, explained = _regression(c[:-1, :-1], c[:-1, -1], c[-1, -1]) if site.days >= MIN_EFFECT_DAYS else (None, None)
                for i, metric in enumerate(METRIC_COLUMNS):
                    rows.append((site.site_id, metric, site.days, None if effects is None else effects[i], explained))
            yield pd.DataFrame(rows, columns=["site_id", "metric", "days", "effect_kwh", "r_squared"])

    return products.mapInPandas(solve, "site_id long, metric string, days long, effect_kwh double, r_squared double")


def _regression(between: np.ndarray, with_target: np.ndarray, variance: float) -> tuple[np.ndarray | None, float | None]:
    """Least-squares coefficients and the share of variance explained, from covariances."""
    spread = np.sqrt(np.diag(between))
    if not (spread > 0).all():
        return None, None
    correlation = between / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
        return None, None
    effects = np.linalg.solve(correlation, with_target / spread) / spread
    return effects, min(1.0, float(effects @ with_target / variance)) if variance > 0 else None


def production_watch(daily_weather_df: DataFrame, daily: DataFrame, share: float = LOW_SHARE, alarm_days: int = ALARM_DAYS) -> DataFrame:
    """Days on which a site produced less than ``share`` of its usual yield under the same sunlight.

    The usual yield is the median production per radiation over all days of the site. ``low_days``
    counts the low days in a row up to the date; ``alarm`` is raised from ``alarm_days`` on.
    """
    x = daily_weather_df.where("shortwave_radiation_wm2 > 0").select("site_id", "date_day", F.col("shortwave_radiation_wm2").alias("_x"))
    days = daily.where("actual_kwh is not null").select("site_id", "date_day", "actual_kwh").join(x, ["site_id", "date_day"])
    # Both windows hold one row per day of the calendar.
    usual = F.median(F.col("actual_kwh") / F.col("_x")).over(Window.partitionBy("site_id"))
    judged = days.withColumn("expected_kwh", usual * F.col("_x"))
    judged = judged.withColumn("_low", ((F.col("expected_kwh") > 0) & (F.col("actual_kwh") < share * F.col("expected_kwh"))).cast("int"))
    by_date = Window.partitionBy("site_id").orderBy("date_day")
    stretch = judged.withColumn("_stretch", F.sum(1 - F.col("_low")).over(by_date))
    low_days = F.sum("_low").over(Window.partitionBy("site_id", "_stretch").orderBy("date_day")).cast("int")
    counted = stretch.withColumn("low_days", low_days)
    return counted.select("site_id", "date_day", "actual_kwh", "expected_kwh", "low_days", (F.col("low_days") >= alarm_days).alias("alarm"))

"""Incremental maintenance of the hourly fact.

The cutoff is the fact's latest timestamp minus a lookback (24 hours by default),
one value for all locations, compared strictly. Silver rows past the cutoff form
the slice; fact rows whose key is in the slice are replaced by the slice rows and
all other fact rows stay as they are. Revisions at or before the cutoff, and older
history of a new location, wait for a full rebuild. An existing but empty fact
gives a NULL cutoff and loads nothing.

The per-location variant keeps one cutoff per location, so a site that reports
far ahead cannot hide the revisions of the others, and locations new to the fact
load their whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliograph.models.gold import fact_metrics_equal, fct_meteo_hourly

DEFAULT_LOOKBACK_HOURS = 24


def cutoff_column(fact: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """One row, ``cutoff``: latest fact timestamp minus the lookback (NULL if empty)."""
    return fact.agg(
        (F.max("timestamp_utc") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))).alias("cutoff")
    )


def read_cutoff(fact: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> dt.datetime | None:
    """The cutoff as a driver-side scalar, so later filters can prune files."""
    return cutoff_column(fact, lookback_hours).first()["cutoff"]


def lookback_filter(silver: DataFrame, cutoff: dt.datetime | Column | None) -> DataFrame:
    """Silver rows strictly later than ``cutoff``; a NULL cutoff keeps no row."""
    if cutoff is None:
        return silver.where(F.lit(False))
    bound = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return silver.where(F.col("timestamp_utc") > bound)


def apply_slice(existing_fact: DataFrame, slice_fact: DataFrame) -> DataFrame:
    """Delete existing rows whose key is in the slice, then insert the slice."""
    kept = existing_fact.join(slice_fact.select("meteo_hourly_key"), "meteo_hourly_key", "left_anti")
    return kept.unionByName(slice_fact.select(*existing_fact.columns))


def fact_incremental(existing_fact: DataFrame, silver: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """The fact after one incremental refresh with a global cutoff."""
    cutoff = read_cutoff(existing_fact, lookback_hours)
    slice_fact = fct_meteo_hourly(lookback_filter(silver, cutoff))
    return apply_slice(existing_fact, slice_fact)


def per_location_slice(existing_fact: DataFrame, silver: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Silver rows past their own location's cutoff, plus locations new to the fact.

    The fact carries only a location key, so cutoffs are keyed by it; one row per
    location is small, and the join against silver is planned by size.
    """
    cutoffs = existing_fact.groupBy("location_key").agg(
        (F.max("timestamp_utc") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))).alias("_cutoff")
    )
    candidates = fct_meteo_hourly(silver)
    joined = candidates.join(cutoffs, "location_key", "left")
    return joined.where(F.col("_cutoff").isNull() | (F.col("timestamp_utc") > F.col("_cutoff"))).drop("_cutoff")


def fact_incremental_per_location(
    existing_fact: DataFrame, silver: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """The fact after one refresh with a separate cutoff per location."""
    slice_fact = per_location_slice(existing_fact, silver, lookback_hours).select(*existing_fact.columns)
    return apply_slice(existing_fact, slice_fact)


def stale_fact_rows(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Fact rows with no silver row (``missing``) or other metrics (``outdated``)."""
    current = fct_meteo_hourly(silver)
    joined = fact.alias("f").join(current.alias("s"), F.col("f.meteo_hourly_key") == F.col("s.meteo_hourly_key"), "left")
    reason = (
        F.when(F.col("s.meteo_hourly_key").isNull(), F.lit("missing"))
        .when(~fact_metrics_equal("f", "s"), F.lit("outdated"))
    )
    return joined.select(
        F.col("f.meteo_hourly_key").alias("meteo_hourly_key"),
        F.col("f.timestamp_utc").alias("timestamp_utc"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())

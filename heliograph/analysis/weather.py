"""Analyses of the weather data: revisions, forecast accuracy, coverage, outliers.

They read bronze or silver and report how the feed behaves: how often values
are revised, how accurate the source's forecast hours are by lead time, which
locations dominate the data, and which coordinates split one place into several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliograph.functions.calendar import hour_of_day, month_start, utc_date
from heliograph.schemas import METRIC_VARIABLES, READING_KEY

# Relative standard deviation of the distinct-count sketches: 5% error at 95%
# confidence needs at most 2.5%; 1% leaves a wide margin.
APPROX_DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_LOCATIONS = 20
ROUNDING_DECIMALS = 4


def _zero_normalized(c: str) -> F.Column:
    """The double with ``-0.0`` replaced by ``0.0``, for hashing and output."""
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c))


def distinct_writes(readings: DataFrame) -> DataFrame:
    """One row per write (ingest_seq); repeated copies of a row count once."""
    return readings.dropDuplicates(["ingest_seq"])


def value_revisions(accepted: DataFrame) -> DataFrame:
    """Per reading key written more than once: writes, first and final value, changes.

    The per-key window holds one row per write of that key, which the fetch
    cadence bounds (an hour is re-fetched a few dozen times at most).
    """
    writes = distinct_writes(accepted).select(*READING_KEY, "ingest_seq", "value")
    w = Window.partitionBy(*READING_KEY).orderBy("ingest_seq")
    with_prev = writes.withColumn("_prev", F.lag("value").over(w))
    change = F.when(F.col("value").isNotNull() & F.col("_prev").isNotNull(), F.abs(F.col("value") - F.col("_prev")))
    per_key = with_prev.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("writes"),
        F.min_by("value", "ingest_seq").alias("first_value"),
        F.max_by("value", "ingest_seq").alias("final_value"),
        F.max(F.struct("ingest_seq", F.col("value").isNull().alias("n"))).alias("_last"),
        F.count("value").alias("_numbers"),
        F.max(change).alias("max_abs_change"),
    )
    final_is_null = F.col("_last.n")
    earlier_number = F.col("_numbers") > 0
    return per_key.where(F.col("writes") > 1).select(
        *READING_KEY, "writes", "first_value", "final_value",
        (final_is_null & earlier_number).alias("null_overwrite"),
        "max_abs_change",
    )


def forecast_lead_error(accepted: DataFrame) -> DataFrame:
    """Mean absolute error of values written before their hour, by variable and lead.

    Each such write is compared with the final value of its key; the final write
    itself and pairs with a NULL on either side are left out.
    """
    writes = distinct_writes(accepted).where(F.col("variable_name").isin(*METRIC_VARIABLES))
    whole_key = Window.partitionBy(*READING_KEY)
    with_final = writes.select(
        *READING_KEY, "ingest_seq", "value", "ingested_at",
        F.max("ingest_seq").over(whole_key).alias("_final_seq"),
        F.max_by("value", "ingest_seq").over(whole_key).alias("_final_value"),
    )
    lead_micros = F.unix_micros("timestamp_utc") - F.unix_micros("ingested_at")
    pairs = with_final.where(
        (F.col("timestamp_utc") > F.col("ingested_at"))
        & (F.col("ingest_seq") != F.col("_final_seq"))
        & F.col("value").isNotNull()
        & F.col("_final_value").isNotNull()
    ).select(
        "variable_name",
        F.ceil(lead_micros / F.lit(3_600_000_000)).cast("int").alias("lead_hours"),
        F.abs(F.col("value") - F.col("_final_value")).alias("_err"),
    )
    return pairs.groupBy("variable_name", "lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("_err").alias("mae")
    )


def unknown_variables(bronze: DataFrame) -> DataFrame:
    """Bronze variables the pivot ignores, with key counts and distinct units."""
    other = bronze.where(~F.col("variable_name").isin(*METRIC_VARIABLES))
    return other.groupBy("variable_name").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count("value").alias("non_null_rows"),
        F.count_distinct("unit").alias("units"),
    )


def busiest_locations(bronze: DataFrame, top: int = TOP_LOCATIONS) -> DataFrame:
    """The locations with the most bronze keys, their share of all keys, ranked."""
    per_place = bronze.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("keys"))
    # The total is a scalar subquery: computed once, distributed, and inlined.
    total = per_place.agg(F.sum("keys")).scalar()
    with_share = per_place.withColumn("share", F.col("keys") / total)
    order = [F.col("keys").desc(), F.col("latitude").asc(), F.col("longitude").asc()]
    ranked = with_share.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "latitude", "longitude", "keys", "share",
    )


def location_variants(silver: DataFrame, decimals: int = ROUNDING_DECIMALS) -> DataFrame:
    """Distinct silver coordinates whose rounded pair is shared by another pair."""
    places = silver.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("hours"))
    rounded = places.select(
        "latitude", "longitude", "hours",
        (F.round("latitude", decimals) + F.lit(0.0)).alias("rounded_latitude"),
        (F.round("longitude", decimals) + F.lit(0.0)).alias("rounded_longitude"),
    )
    shared = rounded.groupBy("rounded_latitude", "rounded_longitude").agg(F.count(F.lit(1)).alias("_pairs")).where(
        F.col("_pairs") > 1
    )
    return rounded.join(shared, ["rounded_latitude", "rounded_longitude"], "inner").select(
        "latitude", "longitude", "rounded_latitude", "rounded_longitude", "hours"
    )


def approx_daily_locations(readings: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per ingest day: exact rows and sketched counts of locations and reading keys."""
    place = F.struct(_zero_normalized("latitude"), _zero_normalized("longitude"))
    key = F.struct("timestamp_utc", _zero_normalized("latitude"), _zero_normalized("longitude"), "variable_name")
    return readings.groupBy(utc_date("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(place, rsd).alias("locations"),
        F.approx_count_distinct(key, rsd).alias("keys"),
    )


def approx_radiation_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketched median and 90th percentile of daytime shortwave radiation per place and month."""
    h = hour_of_day("timestamp_utc")
    values = silver.where(F.col("shortwave_radiation_wm2").isNotNull() & h.between(6, 20))
    return values.groupBy("latitude", "longitude", month_start("timestamp_utc").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("shortwave_radiation_wm2", [0.5, 0.9], accuracy).alias("_q"),
    ).select("latitude", "longitude", "month_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def monthly_weather_summary(silver: DataFrame) -> DataFrame:
    """Per place and UTC month: hours, mean radiation and cloud, sunshine hours, worst cloud."""
    return silver.groupBy("latitude", "longitude", month_start("timestamp_utc").alias("month_start")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("shortwave_radiation_wm2").alias("mean_shortwave_wm2"),
        F.avg("cloud_cover_pct").alias("mean_cloud_cover_pct"),
        (F.coalesce(F.sum("sunshine_duration_s"), F.lit(0.0)) / F.lit(3600.0)).alias("sunshine_hours"),
        F.max("cloud_cover_pct").alias("max_cloud_cover_pct"),
    )

"""Replay of the daily schedule: merge each ingest day into bronze, refresh the fact.

On day k (the UTC dates of ``ingested_at``, in order) the day's accepted batches
are merged into bronze; then the fact is loaded in full if it is empty, and
otherwise refreshed incrementally with the cutoff read from the fact as it stands
(its latest timestamp minus 24 hours). Revisions at or before a cutoff never
reach the fact, so the end state can differ from a full rebuild.

:func:`replay_sequentially` runs exactly those steps, one Spark job pair per day.
:func:`scheduled_fact` derives the same end state in a handful of shuffles:

* each key's state after day k is its write with the largest ``ingest_seq`` among
  days up to k, so one winner per key and day and a running maximum over days
  give every state the schedule ever saw;
* an hour at a location is in silver after day k when any of its variables has a
  non-NULL state then, which a running count of NULL/non-NULL transitions tells;
* the fact's latest timestamp after day k is the running maximum of the latest
  present hour of each day, which gives every day's cutoff; cutoffs never fall;
* so the last day an hour can be loaded is the last day whose cutoff is earlier
  than the hour, and its fact row is its silver row as of the latest day, up to
  that one, on which it was present.

Every window runs over one row per key (or hour) and day, so its size is bounded
by the number of days, however often a key is revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliograph.functions.calendar import utc_date
from heliograph.functions.keys import hour_location_key
from heliograph.models.gold import fct_meteo_hourly
from heliograph.models.incremental import DEFAULT_LOOKBACK_HOURS
from heliograph.models.silver import stg_meteo_hourly as pivot
from heliograph.operators.constraints import accepted_rows
from heliograph.plans.bronze import load_readings, read_bronze
from heliograph.plans.common import Run, rejected_batch_ids
from heliograph.plans.warehouse import load_fact_incremental, read_fact, write_fact_full
from heliograph.schemas import HOUR_KEY, METRICS, READING_KEY
from heliograph.sources import tables
from heliograph.storage.tables import table_exists


def replay_sequentially(run: Run, readings: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Run the schedule literally, day by day, and return the final fact."""
    days = sorted(r[0] for r in readings.select(utc_date("ingested_at").alias("d")).distinct().collect())
    for i, day in enumerate(days):
        today = readings.where(utc_date("ingested_at") == F.lit(day))
        load_readings(run, today, tag=f"day_{i}")
        if not table_exists(run.spark, run.bronze_path):
            continue
        silver = pivot(read_bronze(run))
        empty = not table_exists(run.spark, run.fact_path) or read_fact(run).limit(1).count() == 0
        if empty:
            write_fact_full(run, silver)
        else:
            load_fact_incremental(run, silver, lookback_hours)
    if not table_exists(run.spark, run.fact_path):
        return fct_meteo_hourly(pivot(read_bronze(run))).where(F.lit(False))
    return read_fact(run)


def _states(accepted: DataFrame) -> DataFrame:
    """Per key and ingest day with writes: the key's state after that day."""
    day = F.unix_date(utc_date("ingested_at"))
    daily = accepted.groupBy(*READING_KEY, day.alias("day")).agg(
        F.max(F.struct("ingest_seq", "value")).alias("_w")
    )
    by_key = Window.partitionBy(*READING_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.max("_w").over(by_key)
    states = daily.select(*READING_KEY, "day", state["value"].alias("value"))
    prev_present = F.lag(F.col("value").isNotNull().cast("int"), 1, 0).over(Window.partitionBy(*READING_KEY).orderBy("day"))
    return states.withColumn("delta", F.col("value").isNotNull().cast("int") - prev_present)


def _hour_events(states: DataFrame) -> DataFrame:
    """Per hour-location and day with changes: presence and the four metrics after it."""
    per_day = states.groupBy(*HOUR_KEY, "day").agg(
        F.sum("delta").alias("delta"),
        *[F.max(F.when(F.col("variable_name") == v, F.struct(F.col("value").alias("v")))).alias(f"_{c}") for v, c in METRICS],
    )
    by_hour = Window.partitionBy(*HOUR_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        *HOUR_KEY, "day",
        (F.sum("delta").over(by_hour) > 0).alias("present"),
        *[F.last(f"_{c}", ignorenulls=True).over(by_hour)["v"].alias(c) for _, c in METRICS],
    )


def _cutoffs(events: DataFrame, lookback_hours: int) -> DataFrame:
    """Per replay day from the first load on: the cutoff used that day (NULL: load all)."""
    present_max = events.where("present").groupBy("day").agg(F.max("timestamp_utc").alias("m"))
    timeline = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = Window.orderBy("day")
    running = present_max.select("day", F.max("m").over(timeline).alias("m_after"))
    # One row per day, bounded by the calendar: a single ordered window is cheap.
    return running.select(
        "day",
        (F.lag("m_after").over(prior) - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))).alias("cutoff"),
    )


def _last_load_day(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per hour timestamp: the last replay day whose cutoff is earlier than it.

    A bucketed range join: candidate days are listed per UTC date of the cutoff,
    plus, per date, the last day whose cutoff lies before that date starts, so each
    hour meets about two candidates instead of every day.
    """
    hours = events.select("timestamp_utc").distinct().withColumn("bucket", F.unix_date(utc_date("timestamp_utc")))
    span = hours.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    buckets = span.select(F.explode(F.sequence("lo", "hi")).alias("bucket"))
    bucket_start = F.timestamp_micros(F.col("bucket").cast("long") * F.lit(86_400_000_000))
    marks = buckets.select("bucket", bucket_start.alias("t"), F.lit(None).cast("int").alias("day"), F.lit(0).alias("kind"))
    cuts = cutoffs.select(
        F.coalesce(F.unix_date(utc_date("cutoff")), F.lit(-(10**6))).alias("bucket"),
        "cutoff", "day",
    )
    timeline = marks.unionByName(
        cuts.select("bucket", F.col("cutoff").alias("t"), "day", F.lit(1).alias("kind"))
    )
    # Days and date buckets are both bounded by the calendar.
    order = Window.orderBy(F.col("t").asc_nulls_first(), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = timeline.withColumn("_before", F.max("day").over(order)).where(F.col("kind") == 0).select(
        "bucket", F.col("_before").alias("day"), F.lit(None).cast("timestamp").alias("cutoff")
    )
    candidates = base.unionByName(cuts.select("bucket", "day", "cutoff"))
    joined = hours.join(F.broadcast(candidates), "bucket", "inner").where(
        F.col("day").isNotNull() & (F.col("cutoff").isNull() | (F.col("cutoff") < F.col("timestamp_utc")))
    )
    return joined.groupBy("timestamp_utc").agg(F.max("day").alias("last_day"))


def scheduled_fact(accepted: DataFrame, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """The fact the daily schedule ends with, from the accepted collector rows."""
    events = _hour_events(_states(accepted))
    cutoffs = _cutoffs(events, lookback_hours)
    last = _last_load_day(events, cutoffs)
    loadable = events.join(last, "timestamp_utc", "inner").where(F.col("present") & (F.col("day") <= F.col("last_day")))
    metric_cols = [c for _, c in METRICS]
    final = loadable.groupBy(*HOUR_KEY).agg(F.max_by(F.struct(*metric_cols), "day").alias("_m"))
    silver_like = final.select(hour_location_key().alias("meteo_hourly_key"), *HOUR_KEY, *[F.col(f"_m.{c}").alias(c) for c in metric_cols])
    return fct_meteo_hourly(silver_like)


def daily_schedule_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after replaying the daily schedule over all collector batches."""
    run = Run.fresh(spark, "daily_schedule_replay")
    readings = tables.weather_readings(spark, source_dir)
    return scheduled_fact(accepted_rows(readings, rejected_batch_ids(run, readings)))

"""Bring the incrementally loaded fact back in line with silver.

Incremental loads leave revisions before their cutoff behind. The repair compares the
stored fact with the one silver gives now and rewrites only the UTC dates that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.models.bronze import bronze_from_readings
from heliograph.models.gold import fact_for_storage, fact_metrics_equal, fct_meteo_hourly
from heliograph.models.silver import stg_meteo_hourly as pivot
from heliograph.operators.constraints import accepted_rows
from heliograph.plans.common import SILVER_INPUT, Run, rejected_batch_ids
from heliograph.plans.replay import scheduled_fact
from heliograph.schemas import FCT_METEO_HOURLY_STORED
from heliograph.sources import tables
from heliograph.storage.tables import clear_partitions, materialize, read_table, write_partitioned


def repair_fact(run: Run, silver: DataFrame) -> DataFrame:
    """Rewrite the dates on which the stored fact differs from ``silver``.

    Returns per such date the fact rows ``removed``, ``added`` and ``updated``.
    """
    current = materialize(fact_for_storage(fct_meteo_hourly(silver)), run.scratch("current_fact"))
    stored = read_table(run.spark, run.fact_path, FCT_METEO_HOURLY_STORED)
    key = F.col("f.meteo_hourly_key") == F.col("s.meteo_hourly_key")
    # The date follows from the key's hour.
    both = stored.alias("f").join(current.alias("s"), key, "full_outer")
    gone, new = F.col("s.meteo_hourly_key").isNull(), F.col("f.meteo_hourly_key").isNull()
    counts = both.groupBy(F.coalesce("f.date_day", "s.date_day").alias("date_day")).agg(
        F.count_if(gone).alias("removed"),
        F.count_if(new).alias("added"),
        F.count_if(~gone & ~new & ~fact_metrics_equal("f", "s")).alias("updated"),
    )
    report = materialize(counts.where("removed + added + updated > 0"), run.audit_path("fact_repair"))
    dates = [r[0] for r in report.select("date_day").collect()]
    if dates:
        written = write_partitioned(current.where(F.col("date_day").isin(dates)), run.fact_path, "date_day", ["meteo_hourly_key"], dynamic=True)
        clear_partitions(run.spark, run.fact_path, FCT_METEO_HOURLY_STORED, "date_day", [d for d in dates if d not in written])
    return report


def fact_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the fact that the daily schedule leaves; returns the dates rewritten."""
    run = Run.fresh(spark, "fact_repair")
    readings = tables.weather_readings(spark, source_dir)
    rejected = rejected_batch_ids(run, readings)
    scheduled = fact_for_storage(scheduled_fact(accepted_rows(readings, rejected)))
    write_partitioned(materialize(scheduled, run.scratch("scheduled_fact")), run.fact_path, "date_day", ["meteo_hourly_key"])
    return repair_fact(run, pivot(bronze_from_readings(readings, rejected, SILVER_INPUT)))

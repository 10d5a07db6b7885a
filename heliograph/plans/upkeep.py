"""Keep dimensions, fact and check results current date by date.

Every model row belongs to one UTC date, or is counted per date: a location stays in its dimension
as long as some date has hours there. So after a load or a withdrawal only the touched dates are
read, rebuilt and checked, however long the history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliograph.config import GOLD
from heliograph.models.gold import dim_location, dim_time, fact_for_storage, fct_meteo_hourly
from heliograph.models.silver import stg_meteo_hourly as pivot
from heliograph.plans.bronze import load_readings, split_by_median
from heliograph.plans.common import Run
from heliograph.plans.feeds import stored_bronze
from heliograph.plans.writes import add_writes, compact, withdraw
from heliograph.quality.checks import RESULTS_BY_DATE, Models, report_from, results_by_date
from heliograph.schemas import DIM_LOCATION, DIM_TIME, FCT_METEO_HOURLY_STORED
from heliograph.sources import tables
from heliograph.storage.tables import clear_partitions, create_if_absent, materialize, overwrite_table, read_table, write_partitioned

PLACE_DAYS = T.StructType([*DIM_LOCATION.fields[1:], T.StructField("hours", T.LongType()), T.StructField("date_day", T.DateType())])
CHECKS = "quality_by_date"


def _put_dates(run: Run, rows: DataFrame, path: str, schema: T.StructType, keys: Sequence[str], dates: Sequence) -> None:
    """Replace ``dates`` of the table at ``path`` by ``rows``; a date without rows is emptied."""
    create_if_absent(run.spark, path, schema, ["date_day"])
    written = write_partitioned(rows.select(*schema.fieldNames()), path, "date_day", keys, dynamic=True)
    clear_partitions(run.spark, path, schema, "date_day", [d for d in dates if d not in written])


def update_dates(run: Run, dates: Sequence) -> DataFrame:
    """Bring fact, dimensions and stored check results in line with bronze on ``dates``.

    Nothing of any other date is read, apart from the dimensions. Returns the report of all
    checks, summed from the stored results.
    """
    spark = run.spark
    touched = F.col("date_day").isin(list(dates))
    silver = materialize(pivot(stored_bronze(run, touched)), run.scratch("touched_silver"))
    dated = fact_for_storage(silver)
    fact = fact_for_storage(fct_meteo_hourly(silver))
    place_path, time_path, location_path = (run.path(GOLD, t) for t in ("place_days", "dim_time", "dim_location"))
    _put_dates(run, fact, run.fact_path, FCT_METEO_HOURLY_STORED, ["meteo_hourly_key"], dates)
    _put_dates(run, dim_time(silver), time_path, DIM_TIME, ["time_key"], dates)
    places = dated.groupBy("latitude", "longitude", "date_day").agg(F.count(F.lit(1)).alias("hours"))
    _put_dates(run, places, place_path, PLACE_DAYS, ["latitude", "longitude"], dates)
    overwrite_table(dim_location(read_table(spark, place_path, PLACE_DAYS)), location_path)

    times, locations = read_table(spark, time_path, DIM_TIME), read_table(spark, location_path, DIM_LOCATION)
    slices = Models(silver, locations, times.where(touched), read_table(spark, run.fact_path, FCT_METEO_HOURLY_STORED).where(touched))
    # The location dimension has no dates; its results stand apart and are made anew each time.
    results = materialize(results_by_date(slices), run.scratch("touched_results"))
    checks = run.audit_path(CHECKS)
    _put_dates(run, results.where("date_day is not null"), checks, RESULTS_BY_DATE, ["model", "column_name"], dates)
    overwrite_table(results.where("date_day is null"), run.audit_path("quality_of_locations"))
    report = report_from(quality_results(run))
    overwrite_table(report.coalesce(1), run.audit_path("dq_report"))
    return spark.read.parquet(run.audit_path("dq_report"))


def quality_results(run: Run) -> DataFrame:
    """The stored results of every check, per date on which its model has rows."""
    dated, undated = (read_table(run.spark, run.audit_path(t), RESULTS_BY_DATE) for t in (CHECKS, "quality_of_locations"))
    return dated.unionByName(undated)


def quality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the batches in two parts, recheck the dates that each touched, and return all results."""
    run = Run.fresh(spark, "quality_history")
    for tag, part in zip(("older", "newer"), split_by_median(tables.weather_readings(spark, source_dir))):
        update_dates(run, load_readings(run, part, tag=tag).touched_dates)
    return quality_results(run)


def withdraw_batches(run: Run, batches: DataFrame) -> DataFrame:
    """Withdraw ``batches`` from bronze and carry the change into the fact, the dimensions and the checks."""
    report = materialize(withdraw(run, batches), run.audit_path("withdrawal"))
    dates = [r[0] for r in report.select("date_day").distinct().collect()]
    if dates:
        update_dates(run, dates)
    return report.drop("date_day")


def batch_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all readings, then withdraw every batch that reports negative radiation."""
    run = Run.fresh(spark, "batch_withdrawal")
    readings = tables.weather_readings(spark, source_dir)
    add_writes(run, readings, 0)
    update_dates(run, compact(run))
    return withdraw_batches(run, readings.where("variable_name = 'shortwave_radiation' AND value < 0").select("batch_id"))


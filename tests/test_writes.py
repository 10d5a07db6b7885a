"""The log of weather writes and the upkeep by date, against full loads and full builds."""

import random
from pathlib import Path

from pyspark.sql import functions as F

from heliograph.models.gold import dim_location, dim_time, fct_meteo_hourly
from heliograph.models.reference_sql import READINGS_INGEST_SQL
from heliograph.models.silver import stg_meteo_hourly
from heliograph.plans.bronze import READINGS_INGEST_COLUMNS, load_readings, read_bronze
from heliograph.plans.common import Run
from heliograph.plans.upkeep import batch_withdrawal, quality_history, quality_results, update_dates, withdraw_batches
from heliograph.plans.warehouse import dq_suite, read_fact
from heliograph.plans.writes import add_writes, change_files, compact, latest_readings, withdraw
from heliograph.quality.checks import report_from
from heliograph.schemas import DIM_LOCATION, DIM_TIME
from heliograph.sources import tables
from heliograph.storage.tables import read_table
from tests.helpers import duckdb_rows, spark_rows

FAULTY = "variable_name = 'shortwave_radiation' AND value < 0"


def files(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_merging_on_reading_equals_one_load(spark, odd_dir):
    assert spark_rows(change_files(spark, odd_dir)) == duckdb_rows(READINGS_INGEST_SQL, odd_dir, READINGS_INGEST_COLUMNS)


def test_a_load_writes_only_its_own_rows(spark, odd_dir):
    readings = tables.weather_readings(spark, odd_dir)
    run = Run.fresh(spark, "t_own_rows")
    small = readings.agg(F.max("batch_id")).first()[0]
    add_writes(run, readings.where(F.col("batch_id") != small), 0)
    compact(run)
    bronze, log = files(run.bronze_path), files(run.path("bronze", "meteo_writes"))
    rows = readings.where(F.col("batch_id") == small)
    for _ in range(2):  # a load that is written again replaces itself
        dates = add_writes(run, rows, 1)
    new = files(run.path("bronze", "meteo_writes")).keys() - log.keys()
    assert files(run.bronze_path) == bronze and len(new) == len(dates)
    assert spark.read.parquet(*map(str, new)).count() == rows.count()
    want = spark_rows(latest_readings(run))
    compact(run)
    assert spark_rows(read_bronze(run)) == want


def models_of(run):
    """The published fact and dimensions, and what a full build from bronze gives."""
    silver = stg_meteo_hourly(read_bronze(run))
    stored = [read_fact(run), read_table(run.spark, run.path("gold", "dim_time"), DIM_TIME), read_table(run.spark, run.path("gold", "dim_location"), DIM_LOCATION)]
    return [spark_rows(m) for m in stored], [spark_rows(m(silver)) for m in (fct_meteo_hourly, dim_time, dim_location)]


def test_withdrawn_batches_leave_no_trace(spark, odd_dir):
    readings = tables.weather_readings(spark, odd_dir)
    bad = sorted(r[0] for r in readings.where(FAULTY).select("batch_id").distinct().collect())
    clean = Run.fresh(spark, "t_clean")
    load_readings(clean, readings.where(~F.col("batch_id").isin(bad)))
    run = Run.fresh(spark, "t_withdraw")
    add_writes(run, readings, 0)
    update_dates(run, compact(run))
    before, bronze = {r[:4]: r for r in spark_rows(read_bronze(run))}, files(run.bronze_path)
    random.Random(1).shuffle(bad)
    changed = set()
    for batch in [*bad, bad[0]]:  # one by one, in any order, and one of them twice
        report = withdraw_batches(run, spark.createDataFrame([(batch,)], "batch_id long"))
        changed |= {r[:4] for r in spark_rows(report)}
    after = {r[:4]: r for r in spark_rows(read_bronze(run))}
    assert list(after.values()) == spark_rows(read_bronze(clean))
    assert {k for k in before if before[k] != after.get(k)} <= changed
    # Files of dates without a withdrawn row are the same.
    dates = {str(k[0].date()) for k in changed}
    untouched = {p: t for p, t in bronze.items() if p.parent.name.removeprefix("date_day=") not in dates}
    assert untouched and untouched.items() <= files(run.bronze_path).items()
    stored, built = models_of(run)
    assert stored == built
    # All at once gives one row per key that a faulty batch held.
    held = {k: r for k, r in before.items() if r[7] in bad}
    rows = spark_rows(batch_withdrawal(spark, odd_dir))
    assert {r[:4]: r[4:6] for r in rows} == {k: (r[4], r[7]) for k, r in held.items()}
    assert {r[:4]: r[6:] for r in rows} == {k: (after[k][4], after[k][7]) if k in after else (None, None) for k in held}


def test_quality_results_add_up(spark, odd_dir):
    history = quality_history(spark, odd_dir).cache()
    assert spark_rows(report_from(history)) == spark_rows(dq_suite(spark, odd_dir))
    # Other parts in another order end with the same results.
    run = Run.fresh(spark, "t_quality")
    readings = tables.weather_readings(spark, odd_dir)
    for i in (2, 0, 1):
        update_dates(run, load_readings(run, readings.where(F.pmod("batch_id", F.lit(3)) == i), tag=f"part_{i}").touched_dates)
    assert spark_rows(quality_results(run)) == spark_rows(history)


def test_a_date_that_loses_all_rows_loses_its_results(spark, odd_dir):
    run = Run.fresh(spark, "t_emptied")
    readings = tables.weather_readings(spark, odd_dir)
    add_writes(run, readings, 0)
    update_dates(run, compact(run))
    day = read_bronze(run).agg(F.max("date_day")).first()[0]
    batches = readings.where(F.to_date("timestamp_utc") == F.lit(day)).select("batch_id")
    withdraw_batches(run, batches)
    assert quality_results(run).where(F.col("date_day") == F.lit(day)).isEmpty()
    assert withdraw(run, batches.limit(0)).isEmpty()
    stored, built = models_of(run)
    assert stored == built

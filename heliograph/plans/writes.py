"""A log of weather writes: small change files, merged on reading, compacted and undone later.

Merging a batch into bronze rewrites every date it touches. A load into the log writes only its
own rows, laid out by date and place. Readers that need the latest hour merge the open loads with
bronze; a compaction merges them for good. The log keeps what was replaced, so a batch can be
withdrawn later: its rows give way to the writes they had replaced.

A batch with a NULL in a required column counts nowhere, whichever load brings that row. Loads
are numbered by the caller in rising order; writing one again replaces it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliograph.models.bronze import with_date
from heliograph.operators.constraints import REQUIRED_COLUMNS
from heliograph.operators.dedup import latest_per_key
from heliograph.plans.bronze import READINGS_INGEST_COLUMNS, batch_day_report, read_bronze, split_by_median
from heliograph.plans.common import Run
from heliograph.schemas import BRONZE_READINGS, READING_KEY
from heliograph.sources import tables
from heliograph.storage.tables import (
    DEFAULT_ROWS_PER_FILE,
    clear_partitions,
    create_if_absent,
    file_buckets,
    laid_out,
    materialize,
    merge_into,
    read_table,
    write_partitioned,
)

LOG = T.StructType([*BRONZE_READINGS.fields, T.StructField("load", T.LongType())])
LOADS = "batch_id long, date_day date, rows_read long, " + ", ".join(f"null_{c} long" for c in REQUIRED_COLUMNS) + ", load long"


def _log_path(run: Run) -> str:
    return run.path("bronze", "meteo_writes")


def loads(run: Run) -> DataFrame:
    """Per load, batch and UTC date: rows read and NULLs of each required column."""
    return run.spark.read.schema(LOADS).parquet(run.audit_path("weather_loads"))


def has_nulls() -> F.Column:
    return F.greatest(*[F.col(f"null_{c}") for c in REQUIRED_COLUMNS]) > 0


def create_log(run: Run) -> None:
    """Create the log's tables and bronze unless they exist."""
    create_if_absent(run.spark, _log_path(run), LOG, ["load", "date_day"])
    create_if_absent(run.spark, run.audit_path("weather_loads"), LOADS, ["load"])
    create_if_absent(run.spark, run.audit_path("applied_loads"), "load long")
    create_if_absent(run.spark, run.audit_path("withdrawn_batches"), "batch_id long")
    create_if_absent(run.spark, run.bronze_path, BRONZE_READINGS, ["date_day"])


def add_writes(run: Run, readings: DataFrame, load: int, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> list:
    """Write ``readings`` to the log as one load; returns the UTC dates they touch."""
    create_log(run)
    by_day = materialize(batch_day_report(readings), f"{run.audit_path('weather_loads')}/load={load}")
    counts = {r[0]: r[1] for r in by_day.groupBy("date_day").agg(F.sum("rows_read")).collect() if r[0] is not None}
    # A row without a time has no date to be stored under; its batch counts nowhere anyway.
    rows = with_date(readings).where(F.col("date_day").isNotNull()).select(*BRONZE_READINGS.fieldNames())
    place = ["latitude", "longitude"]
    spread = laid_out(rows, "date_day", place, file_buckets(counts, rows_per_file)) if counts else rows.withColumn("_bucket", F.lit(0))
    # Sorted by place, so that reading one place's writes skips the others.
    sorted_rows = spread.sortWithinPartitions("date_day", *place).drop("_bucket")
    sorted_rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date_day").parquet(f"{_log_path(run)}/load={load}")
    return sorted(counts)


def barred_batches(run: Run) -> DataFrame:
    """Batches that count nowhere: those with a NULL in some load, and withdrawn ones."""
    withdrawn = run.spark.read.schema("batch_id long").parquet(run.audit_path("withdrawn_batches"))
    return loads(run).where(has_nulls()).select("batch_id").unionByName(withdrawn).distinct()


def log_rows(run: Run) -> DataFrame:
    """All logged writes of batches that count."""
    return read_table(run.spark, _log_path(run), LOG).join(barred_batches(run), "batch_id", "left_anti")


def applied_until(run: Run) -> int:
    """The last load that bronze holds; -1 before the first."""
    return run.spark.read.schema("load long").parquet(run.audit_path("applied_loads")).agg(F.coalesce(F.max("load"), F.lit(-1))).first()[0]


def open_writes(run: Run) -> DataFrame:
    """Logged writes that no compaction has merged yet."""
    return log_rows(run).where(F.col("load") > applied_until(run)).select(*BRONZE_READINGS.fieldNames())


def latest_readings(run: Run) -> DataFrame:
    """Bronze as it will be once every load is merged."""
    return latest_per_key(read_bronze(run).unionByName(open_writes(run)), READING_KEY, ["ingest_seq"])


def compact(run: Run) -> list:
    """Merge the open loads into bronze; returns the UTC dates rewritten."""
    merged = merge_into(run.spark, open_writes(run), run.bronze_path, BRONZE_READINGS, READING_KEY, ["ingest_seq"])
    last = loads(run).agg(F.max("load").alias("load")).where("load is not null")
    last.coalesce(1).write.mode("append").parquet(run.audit_path("applied_loads"))
    return merged.touched


def withdraw(run: Run, batches: DataFrame) -> DataFrame:
    """Withdraw loaded ``batches`` (``batch_id``), so that bronze is as if they had never come.

    Returns a row per reading key that held a value of theirs, with the value and batch before
    and after. Withdrawing batches again, or in another order, changes nothing more.
    """
    batches = materialize(batches.select("batch_id").distinct(), run.scratch(f"to_withdraw_{uuid.uuid4().hex}"))
    batches.write.mode("append").parquet(run.audit_path("withdrawn_batches"))
    return remove_barred(run, batches)


def remove_barred(run: Run, batches: DataFrame) -> DataFrame:
    """Take the rows of barred ``batches`` out of bronze and bring back the writes they had replaced.

    Only dates that hold such a row are rewritten. See :func:`withdraw` for the result.
    """
    days = loads(run).join(batches, "batch_id", "left_semi").select("date_day").distinct()
    stored = read_bronze(run).where(F.col("date_day").isin([r[0] for r in days.collect() if r[0] is not None]))
    key = [*READING_KEY, "date_day"]
    gone = materialize(stored.join(batches, "batch_id", "left_semi"), run.scratch(f"gone_{uuid.uuid4().hex}"))
    dates = [r[0] for r in gone.select("date_day").distinct().collect()]
    replaced = log_rows(run).where(F.col("date_day").isin(dates)).join(gone.select(*key), key, "left_semi").drop("load")
    back = materialize(latest_per_key(replaced, READING_KEY, ["ingest_seq"]).select(*BRONZE_READINGS.fieldNames()), run.scratch(f"back_{uuid.uuid4().hex}"))
    if dates:
        kept = stored.where(F.col("date_day").isin(dates)).join(batches, "batch_id", "left_anti").select(*BRONZE_READINGS.fieldNames())
        written = write_partitioned(kept.unionByName(back), run.bronze_path, "date_day", list(READING_KEY), dynamic=True)
        clear_partitions(run.spark, run.bronze_path, BRONZE_READINGS, "date_day", [d for d in dates if d not in written])
    before = gone.select(*key, F.col("value").alias("value_before"), F.col("batch_id").alias("batch_before"))
    after = back.select(*key, F.col("value").alias("value_after"), F.col("batch_id").alias("batch_after"))
    return before.join(after, key, "left").select(*READING_KEY, "value_before", "batch_before", "value_after", "batch_after", "date_day")


def change_files(spark: SparkSession, source_dir: str, slices: int = 2) -> DataFrame:
    """Load the older half of the batches into bronze and the rest as change files; returns both merged."""
    run = Run.fresh(spark, "change_files")
    older, newer = split_by_median(tables.weather_readings(spark, source_dir))
    add_writes(run, older, 0)
    compact(run)
    for i in range(slices):
        add_writes(run, newer.where(F.pmod("batch_id", F.lit(slices)) == i), i + 1)
    return latest_readings(run).select(*READINGS_INGEST_COLUMNS)

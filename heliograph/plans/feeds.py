"""One weather table from three feeds: collector readings, landed payloads and collected weather.

Each feed keeps its own bronze table with its own write order, so loading one never
disturbs the others. Where several hold a reading key, the row written last is kept, even
when its value is NULL; on equal times readings go before payloads, and these before
collected weather.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.models.silver import WRITTEN_AT
from heliograph.operators.dedup import latest_per_key
from heliograph.plans.bronze import load_readings
from heliograph.plans.common import Run
from heliograph.plans.payloads import ingest_payloads
from heliograph.schemas import BRONZE_COLLECTED, BRONZE_PAYLOAD_ROWS, BRONZE_READINGS, READING_KEY
from heliograph.sources import tables
from heliograph.storage.tables import read_table

# Schema of each feed's bronze table, and the column that orders its writes.
FEEDS = {"readings": (BRONZE_READINGS, "ingest_seq"), "payloads": (BRONZE_PAYLOAD_ROWS, "payload_id"), "collected": (BRONZE_COLLECTED, "reply_id")}


def stored_bronze(run: Run, dates: Column | None = None) -> DataFrame:
    """The latest row per reading key over the feeds stored so far.

    ``dates`` is a condition on ``date_day``; partitions outside it are never opened.
    Adds ``source``, ``write_order`` (of that source) and ``written_at``.
    """
    feeds = []
    for source, path in run.feed_paths.items():
        schema, order = FEEDS[source]
        rows = read_table(run.spark, path, schema).where(F.lit(True) if dates is None else dates)
        feeds.append(rows.select(
            *READING_KEY, "value", "unit", F.lit(source).alias("source"), F.col(order).alias("write_order"), F.col(WRITTEN_AT[source]).alias("written_at")
        ))
    # A feed alone already has one row per key. On equal times the greatest source wins.
    return feeds[0] if len(feeds) == 1 else latest_per_key(reduce(DataFrame.unionByName, feeds), READING_KEY, ["written_at", "source"])


def bronze_both_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load readings and payloads into one warehouse and return its weather table."""
    run = Run.fresh(spark, "bronze_both_feeds")
    load_readings(run, tables.weather_readings(spark, source_dir))
    ingest_payloads(run, tables.weather_payloads(spark, source_dir))
    return stored_bronze(run)

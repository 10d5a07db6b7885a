"""Hourly collection: request each site's weather, land the replies, upsert them into bronze.

Replies are written to storage before anything parses them. A rerun sends only the
requests whose reply has not landed, and ingests all landed replies of its requests again,
which changes nothing where they were ingested before. So a run stopped at any point is
simply started again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliograph.config import COLLECTED
from heliograph.functions.calendar import utc_date
from heliograph.plans.common import Run
from heliograph.schemas import BRONZE_COLLECTED, READING_KEY
from heliograph.sources import payloads as P
from heliograph.sources import tables
from heliograph.sources.requests import MAX_TRIES, Client, Pace, fetch_weather, request_plan
from heliograph.storage.tables import (
    create_if_absent,
    materialize,
    merge_into,
    overwrite_table,
    read_table,
    touched_values,
    validate_table_name,
)

REQUEST = ["site_id", "run_at"]
LANDED_SCHEMA = "reply_id bigint, site_id bigint, run_at timestamp, latitude double, longitude double, http_status int, body string, run_day date"

# Sends requests and returns the successful replies: reply_id, site_id, run_at, http_status, body.
Send = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CollectionReport:
    """Rows upserted, and where the collected table and the lists of failures are."""

    rows_upserted: int
    target_path: str
    unanswered_path: str
    quarantine_path: str


def over_http(client: Client, pace: Pace | None = None) -> Send:
    """Send requests with ``client`` on the executors; a reply's id derives from its request."""
    pace = pace or Pace(tries=MAX_TRIES)

    def send(requests: DataFrame) -> DataFrame:
        replies = fetch_weather(requests, client, F.col("run_at"), pace=pace).where("http_status = 200")
        return replies.select(F.xxhash64("site_id", "requested_at").alias("reply_id"), "site_id", F.col("requested_at").alias("run_at"), "http_status", "body")

    return send


def from_recorded(replies: DataFrame, tries: int = MAX_TRIES) -> Send:
    """Answer requests from recorded ``replies``: successive tries get them by increasing id."""
    order = Window.partitionBy(*REQUEST).orderBy("reply_id")

    def send(requests: DataFrame) -> DataFrame:
        tried = replies.withColumn("_try", F.row_number().over(order)).where(F.col("_try") <= tries)
        first = tried.where("http_status = 200").groupBy(*REQUEST).agg(F.min_by(F.struct("reply_id", "http_status", "body"), "_try").alias("_r"))
        return first.join(requests.select(*REQUEST), REQUEST, "left_semi").select("_r.reply_id", *REQUEST, "_r.http_status", "_r.body")

    return send


def landed_replies(run: Run, requests: DataFrame) -> DataFrame:
    """Landed replies of ``requests``, reading only the days of their runs."""
    days = touched_values(requests.select(utc_date("run_at").alias("run_day")), "run_day")
    landed = run.spark.read.schema(LANDED_SCHEMA).parquet(run.path(COLLECTED, "landed_replies"))
    return landed.where(F.col("run_day").isin(days)).join(requests.select(*REQUEST), REQUEST, "left_semi")


def collect_weather(run: Run, requests: DataFrame, send: Send, prefix: str = "") -> CollectionReport:
    """Send ``requests`` (a request plan with ``run_at``) and upsert the replies into ``{prefix}meteo_raw``.

    Per reading key the latest run wins, even with a NULL value, then the largest site. A
    body that is not one JSON object, or has members of odd types, gives no rows and is
    listed with the reason; so are requests left without a reply.
    """
    target = run.path(COLLECTED, validate_table_name(f"{prefix}meteo_raw"))
    landing = run.path(COLLECTED, "landed_replies")
    create_if_absent(run.spark, landing, LANDED_SCHEMA, ["run_day"])
    requests = materialize(requests, run.scratch(f"{prefix}requests"))
    open_requests = requests.join(landed_replies(run, requests), REQUEST, "left_anti")
    replies = send(open_requests).join(requests.select(*REQUEST, "latitude", "longitude"), REQUEST)
    replies.withColumn("run_day", utc_date("run_at")).write.mode("append").partitionBy("run_day").parquet(landing)

    landed = landed_replies(run, requests)
    unanswered, quarantine = run.audit_path(f"{prefix}unanswered_requests"), run.audit_path(f"{prefix}collection_quarantine")
    overwrite_table(requests.join(landed, REQUEST, "left_anti"), unanswered)
    judged = P.annotate(P.decode(landed.withColumnsRenamed({"reply_id": "payload_id", "run_at": "requested_at"})))
    odd = F.col("is_valid") & P.has_odd_members(F.col("body"))
    judged = judged.withColumn("reason", F.when(odd, F.lit("odd_member")).otherwise(F.col("reason")))
    overwrite_table(judged.where("reason IS NOT NULL").select("payload_id", "site_id", "requested_at", "reason", "body"), quarantine)
    rows = P.explode_rows(judged.where("reason IS NULL"), keep=("requested_at", "site_id")).withColumnsRenamed({"payload_id": "reply_id", "requested_at": "run_at"})
    rows = materialize(rows.withColumn("date_day", utc_date("timestamp_utc")), run.scratch(f"{prefix}collected_rows"))
    create_if_absent(run.spark, target, BRONZE_COLLECTED, ["date_day"])
    merged = merge_into(run.spark, rows, target, BRONZE_COLLECTED, READING_KEY, ["run_at", "site_id"], incoming_wins_ties=False)
    return CollectionReport(merged.incoming_rows, target, unanswered, quarantine)


def collect_recorded(run: Run, sites: DataFrame, replies: DataFrame, prefix: str = "") -> CollectionReport:
    """Collect the weather of all ``sites`` for every scheduled run that has recorded ``replies``."""
    requests = request_plan(sites).join(replies.select(*REQUEST).distinct(), "site_id")
    return collect_weather(run, requests, from_recorded(replies), prefix)


def weather_collection_job(spark: SparkSession, source_dir: str, prefix: str = "") -> DataFrame:
    """Collect weather from the recorded replies and return the collected table."""
    run = Run.fresh(spark, "weather_collection_job")
    report = collect_recorded(run, tables.sites(spark, source_dir), tables.weather_replies(spark, source_dir), prefix)
    return read_table(spark, report.target_path, BRONZE_COLLECTED).drop("run_at", "site_id", "date_day")

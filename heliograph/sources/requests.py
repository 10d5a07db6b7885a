"""Weather requests per site, and fetching them on the executors.

The request plan is a projection of the site list. Fetching runs inside
``mapInPandas`` so that requests for many sites spread over the cluster; the HTTP
client is injectable (any picklable callable taking the request parameters and
returning ``(status, body)``), which keeps the job testable without a network.
Responses are returned as rows, to be landed before anything parses them, so a
retried task never makes the parsed data depend on a second request.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliograph.schemas import METRIC_VARIABLES

DEFAULT_HOURS = 24
MAX_TRIES = 3
DEFAULT_TIMEZONE = "UTC"
# The hourly variables every request asks for, comma-joined in this order.
HOURLY_VARIABLES = ",".join(METRIC_VARIABLES)

FETCH_SCHEMA = (
    "site_id bigint, requested_at timestamp, latitude double, longitude double, timezone string, "
    "past_hours int, forecast_hours int, http_status int, body string"
)

Client = Callable[[dict], tuple[int, str]]


def request_plan(sites: DataFrame) -> DataFrame:
    """One request per site: coordinates, variable list, timezone and hour window."""
    return sites.select(
        "site_id", "latitude", "longitude",
        F.lit(HOURLY_VARIABLES).alias("hourly"),
        F.coalesce(F.col("timezone"), F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
        F.coalesce(F.col("past_hours"), F.lit(DEFAULT_HOURS)).cast("int").alias("past_hours"),
        F.coalesce(F.col("forecast_hours"), F.lit(DEFAULT_HOURS)).cast("int").alias("forecast_hours"),
    )


class HttpClient:
    """Plain HTTP GET against a forecast endpoint, with a timeout.

    An HTTP error status is returned as the row's status with its body, so one
    failing site does not fail the whole job; network errors raise and let Spark
    retry the task.
    """

    def __init__(self, base_url: str, timeout_s: float = 30.0):
        self.base_url = base_url
        self.timeout_s = timeout_s

    def __call__(self, params: dict) -> tuple[int, str]:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return int(resp.status), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", errors="replace")


def request_params(row: dict) -> dict:
    """Query parameters of one planned request."""
    return {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "hourly": row["hourly"],
        "timezone": row["timezone"],
        "past_hours": int(row["past_hours"]),
        "forecast_hours": int(row["forecast_hours"]),
    }


@dataclass
class Pace:
    """How fast one task sends requests, so that a service that is overloaded can recover.

    A request is sent up to ``tries`` times. The pause after a failure starts at ``pause_s`` and
    doubles each time. ``requests_per_s`` limits the task, not the job.
    """

    tries: int = 1
    pause_s: float = 1.0
    requests_per_s: float = 10.0
    clock: Callable[[], float] = time.monotonic
    wait: Callable[[float], None] = time.sleep
    next_at: float = float("-inf")

    def turn(self) -> None:
        """Wait until the next request may be sent."""
        if self.next_at > self.clock():
            self.wait(self.next_at - self.clock())
        self.next_at = self.clock() + 1 / self.requests_per_s


def ask(client: Client, params: dict, pace: Pace) -> tuple[int, str]:
    """Send one request until it is answered with status 200; returns the last answer."""
    for number in range(pace.tries):
        if number:
            pace.wait(pace.pause_s * 2 ** (number - 1))
        pace.turn()
        status, body = client(params)
        if status == 200:
            break
    return status, body


def fetch_weather(
    plan: DataFrame, client: Client, requested_at: dt.datetime | Column, parallelism: int | None = None, pace: Pace | None = None
) -> DataFrame:
    """Fetch one payload per planned request on the executors.

    ``requested_at`` is one time, or a column of the plan. ``pace`` says how often and how fast
    each task asks. ``parallelism`` caps how many tasks (and so concurrent requests) run.
    """
    pace = pace or Pace()
    parts = parallelism or plan.sparkSession.sparkContext.defaultParallelism
    stamped = plan.withColumn("requested_at", requested_at if isinstance(requested_at, Column) else F.lit(requested_at))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                status, body = ask(client, request_params(rec), pace)
                rows.append({
                    "site_id": rec["site_id"], "requested_at": rec["requested_at"], "latitude": rec["latitude"],
                    "longitude": rec["longitude"], "timezone": rec["timezone"], "past_hours": rec["past_hours"],
                    "forecast_hours": rec["forecast_hours"], "http_status": status, "body": body,
                })
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])

    return stamped.repartition(parts, "site_id").mapInPandas(fetch, FETCH_SCHEMA)

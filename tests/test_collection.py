"""The collection job, the two weather feeds and the repair of the fact."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from heliograph.models.gold import fct_meteo_hourly
from heliograph.models.silver import stg_meteo_hourly
from heliograph.plans.bronze import load_readings, readings_ingest
from heliograph.plans.collection import collect_recorded, collect_weather, from_recorded, over_http, weather_collection_job
from heliograph.plans.common import Run
from heliograph.plans.feeds import bronze_both_feeds, stored_bronze
from heliograph.plans.payloads import ingest_job, ingest_payloads
from heliograph.plans.pipeline import all_feeds_warehouse
from heliograph.plans.repair import fact_repair, repair_fact
from heliograph.plans.warehouse import publish_silver_view, read_fact, write_fact_full
from heliograph.schemas import BRONZE_COLLECTED, BRONZE_PAYLOAD_ROWS, BRONZE_READINGS, READING_KEY, SITES, WEATHER_PAYLOADS, WEATHER_READINGS, WEATHER_REPLIES
from heliograph.sources import tables
from heliograph.sources.requests import Pace, ask, request_plan
from heliograph.storage.tables import read_table
from tests.helpers import spark_rows

UTC = dt.timezone.utc
RUN_AT = dt.datetime(2025, 4, 2, 6, tzinfo=UTC)


def reading(seq, value, written, hour=0, unit="%"):
    return (seq, seq, dt.datetime(2025, 4, 2, hour, tzinfo=UTC), 10.5, 20.25, "cloud_cover", value, unit, written)


def body(value, hour=0):
    """A reply made up for the tests."""
    return json.dumps({"hourly": {"time": [f"2025-04-02T{hour:02d}:00"], "cloud_cover": [value]}, "hourly_units": {"cloud_cover": "%"}})


def payload(number, value, requested, hour=0):
    return (number, 1, requested, 10.5, 20.25, "UTC", 24, 24, 200, body(value, hour))


def test_feeds_never_disturb_each_other_and_the_later_write_wins(spark):
    at = [RUN_AT + dt.timedelta(hours=h) for h in range(4)]
    readings = spark.createDataFrame([reading(50, 1.0, at[1]), reading(51, 2.0, at[1], 1), reading(52, 3.0, at[2], 2)], WEATHER_READINGS)
    payloads = spark.createDataFrame([payload(7, None, at[2]), payload(8, 9.0, at[1], 1), payload(9, 5.0, at[3], 3)], WEATHER_PAYLOADS)
    run = Run.fresh(spark, "test_feeds")
    load_readings(run, readings)
    ingest_payloads(run, payloads)
    load_readings(run, readings, tag="again")
    got = {r.timestamp_utc.hour: (r.value, r.source, r.write_order) for r in stored_bronze(run).collect()}
    assert got == {0: (None, "payloads", 7), 1: (2.0, "readings", 51), 2: (3.0, "readings", 52), 3: (5.0, "payloads", 9)}
    view = spark.table(publish_silver_view(run, "two_feeds"))
    assert spark_rows(view) == spark_rows(stg_meteo_hourly(stored_bronze(run)))
    assert {r.timestamp_utc.hour for r in view.collect()} == {1, 2, 3}


@pytest.mark.parametrize("table_set", ["sample_dir", "odd_dir"])
def test_both_feeds_against_their_single_winners(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    asked = {r.payload_id: r.requested_at for r in tables.weather_payloads(spark, folder).collect()}
    best = {}
    for r in readings_ingest(spark, folder).collect():
        best[tuple(r[k] for k in READING_KEY)] = (r.ingested_at, "readings", r.ingest_seq, r.value)
    for r in ingest_job(spark, folder).collect():
        key = tuple(r[k] for k in READING_KEY)
        if key not in best or asked[r.payload_id] > best[key][0]:
            best[key] = (asked[r.payload_id], "payloads", r.payload_id, r.value)
    got = {tuple(r[k] for k in READING_KEY): (r.written_at, r.source, r.write_order, r.value) for r in bronze_both_feeds(spark, folder).collect()}
    assert got == best


def expected_collection(folder):
    """The collection rules read row by row."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    sites = {s: (a + 0.0, o + 0.0) for s, a, o in con.execute(f"SELECT site_id, latitude, longitude FROM '{folder}/sites.parquet'").fetchall()}
    tries = defaultdict(list)
    for reply in con.execute(f"SELECT site_id, run_at, reply_id, http_status, body FROM '{folder}/weather_replies.parquet' ORDER BY reply_id").fetchall():
        tries[reply[:2]].append(reply[2:])
    best = {}
    for (site, run_at), replies in tries.items():
        good = [r for r in replies[:3] if r[1] == 200]
        if not good or site not in sites:
            continue
        try:
            parsed = json.loads(good[0][2])
        except ValueError:
            continue
        hourly = parsed.get("hourly") if isinstance(parsed, dict) else None
        if not isinstance(hourly, dict) or not isinstance(hourly.get("time"), list) or not all(isinstance(v, list) for v in hourly.values()):
            continue
        series = {k: v for k, v in hourly.items() if k != "time"}
        if any(x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))) for v in series.values() for x in v):
            continue
        try:
            times = [dt.datetime.fromisoformat(t) for t in hourly["time"]]
        except (TypeError, ValueError):
            continue
        times = [(t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC).replace(tzinfo=None) for t in times]
        units = parsed.get("hourly_units") or {}
        rows = [(t, name, x, units.get(name, "unknown")) for name, v in series.items() for t, x in zip(times, v)]
        if any(r[3] is None for r in rows):
            continue
        for t, name, x, unit in rows:
            key, order = (t, *sites[site], name), (run_at, site)
            if key not in best or order > best[key][0]:
                best[key] = (order, x, unit, good[0][0])
    return sorted((*k, None if v[1] is None else float(v[1]), *v[2:]) for k, v in best.items())


def test_collection_against_a_reading_row_by_row(spark, sample_dir):
    got = sorted(tuple(r) for r in weather_collection_job(spark, sample_dir).select(*READING_KEY, "value", "unit", "reply_id").collect())
    want = expected_collection(sample_dir)
    assert len(want) > 100
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert got == want


def requests_of(spark, sites=2):
    rows = [(i, "made up", 10.5 + i, 20.25, None, None, None, 5.0, None, True) for i in range(sites)]
    return request_plan(spark.createDataFrame(rows, SITES)).withColumn("run_at", F.lit(RUN_AT))


def test_landed_requests_are_not_sent_again_and_failures_are_listed(spark):
    replies = [(1, 0, 503, ""), (2, 0, 200, body(4.0)), (3, 0, 200, body(8.0))] + [(10 + i, 1, 429, "") for i in range(3)] + [(13, 1, 200, body(1.0))]
    recorded = from_recorded(spark.createDataFrame([(n, s, RUN_AT, status, b) for n, s, status, b in replies], WEATHER_REPLIES))
    sent = []

    def send(requests):
        sent.append(sorted(r.site_id for r in requests.collect()))
        return recorded(requests)

    run = Run.fresh(spark, "test_collection")
    reports = [collect_weather(run, requests_of(spark), send, prefix="trial_") for _ in range(2)]
    assert sent == [[0, 1], [1]]
    assert [r.rows_upserted for r in reports] == [1, 1]
    assert [(r.value, r.reply_id) for r in spark.read.parquet(reports[1].target_path).collect()] == [(4.0, 2)]
    assert [r.site_id for r in spark.read.parquet(reports[1].unanswered_path).collect()] == [1]
    with pytest.raises(ValueError):
        collect_weather(run, requests_of(spark), send, prefix="Bad-")


def test_odd_members_are_quarantined(spark):
    """Replies made up for the test: texts for numbers, and a member that is no array."""
    hours = '"time": ["2025-04-02T00:00"]'
    bodies = ['{"hourly": {%s, "a": ["1.5"]}}' % hours, '{"hourly": {%s, "a": [1], "b": "[1]"}}' % hours, '{"hourly": {%s, "a": [null]}}' % hours]
    recorded = from_recorded(spark.createDataFrame([(i, i, RUN_AT, 200, b) for i, b in enumerate(bodies)], WEATHER_REPLIES))
    report = collect_weather(Run.fresh(spark, "test_odd"), requests_of(spark, 3), recorded)
    assert {(r.site_id, r.reason) for r in spark.read.parquet(report.quarantine_path).collect()} == {(0, "odd_member"), (1, "odd_member")}
    assert [r.reply_id for r in spark.read.parquet(report.target_path).collect()] == [2]


def test_collection_over_an_injected_client(spark):
    class Service:
        def __call__(self, params):
            return 200, body(params["latitude"])

    report = collect_weather(Run.fresh(spark, "test_http"), requests_of(spark), over_http(Service()))
    assert sorted(r.value for r in spark.read.parquet(report.target_path).collect()) == [10.5, 11.5]


def test_repair_counts_what_differs_and_leaves_the_current_fact(spark):
    def silver(rows):
        frame = spark.createDataFrame([reading(i, v, RUN_AT, h) for i, (h, v) in enumerate(rows)], WEATHER_READINGS)
        return stg_meteo_hourly(frame.withColumn("timestamp_utc", F.col("timestamp_utc") + F.expr("make_dt_interval(0, hour(timestamp_utc) * 9)")))

    run = Run.fresh(spark, "test_repair")
    write_fact_full(run, silver([(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)]))
    current = silver([(0, 1.0), (1, 2.5), (2, 3.0), (4, 5.0)])
    got = {(r.date_day.day, r.removed, r.added, r.updated) for r in repair_fact(run, current).collect()}
    assert got == {(2, 0, 0, 1), (3, 1, 1, 0)}
    assert spark_rows(read_fact(run)) == spark_rows(fct_meteo_hourly(current))
    assert repair_fact(run, silver([(0, 1.0)])).count() == 2
    assert read_fact(run).count() == 1
    assert repair_fact(run, silver([(0, 1.0)])).isEmpty()


def test_repair_of_the_scheduled_fact_finds_stale_dates(spark, sample_dir):
    report = fact_repair(spark, sample_dir)
    assert report.where("removed + added + updated = 0").isEmpty() and not report.isEmpty()


def test_all_feeds_reach_the_fact(spark, odd_dir):
    """The fact against the winners of each feed, merged key by key in plain Python."""
    run = Run.fresh(spark, "t_all_feeds")
    load_readings(run, tables.weather_readings(spark, odd_dir))
    ingest_payloads(run, tables.weather_payloads(spark, odd_dir))
    collect_recorded(run, tables.sites(spark, odd_dir), tables.weather_replies(spark, odd_dir))
    latest = {}
    for rank, (path, schema, written_at) in enumerate([(run.collected_path, BRONZE_COLLECTED, "run_at"), (run.payload_bronze_path, BRONZE_PAYLOAD_ROWS, "requested_at"), (run.bronze_path, BRONZE_READINGS, "ingested_at")]):
        rows = read_table(spark, path, schema).collect()
        assert rows
        for r in rows:
            key = (r.timestamp_utc, r.latitude, r.longitude, r.variable_name)
            latest[key] = max(latest.get(key, (r[written_at], -1, None)), (r[written_at], rank, r.value), key=lambda w: w[:2])
    assert {rank for _, rank, _ in latest.values()} == {0, 1, 2}
    merged = spark.createDataFrame([(*k, v[2]) for k, v in latest.items()], "timestamp_utc timestamp, latitude double, longitude double, variable_name string, value double")
    assert spark_rows(all_feeds_warehouse(spark, odd_dir)) == spark_rows(fct_meteo_hourly(stg_meteo_hourly(merged)))


def test_failed_requests_are_repeated_after_growing_pauses():
    """A made-up service that is overloaded twice; time passes only while the caller waits."""
    now, waits, answers = [0.0], [], [(503, ""), (429, "busy"), (200, "{}"), (200, "{}"), (503, "a"), (503, "b"), (503, "c")]

    def wait(seconds):
        waits.append(seconds)
        now[0] += seconds

    pace = Pace(tries=3, pause_s=2.0, requests_per_s=0.25, clock=lambda: now[0], wait=wait)
    assert ask(lambda params: answers.pop(0), {}, pace) == (200, "{}")
    # Pauses of 2 and 4 seconds; at one request per 4 seconds the first takes 2 more.
    assert waits == [2.0, 2.0, 4.0]
    assert ask(lambda params: answers.pop(0), {}, pace) == (200, "{}")
    assert waits[3:] == [4.0]
    assert ask(lambda params: answers.pop(0), {}, pace) == (503, "c") and answers == []

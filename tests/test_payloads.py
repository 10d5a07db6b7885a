"""Decoding, flattening and quarantining of landed payloads."""

from __future__ import annotations

import datetime as dt
import json

from heliograph.plans.common import Run
from heliograph.plans.payloads import ingest_payloads, read_payload_bronze
from heliograph.schemas import WEATHER_PAYLOADS
from heliograph.sources import payloads as P

T0 = dt.datetime(2025, 2, 11, 6, tzinfo=dt.timezone.utc)
# A payload made up for these tests.
MAIN_SAMPLE = {
    "hourly": {
        "cloud_cover": [33.5, 71.0],
        "direct_radiation": [612.25, 7.5],
        "shortwave_radiation": [801.0, 44.75],
        "sunshine_duration": [2990.5, 12.0],
        "time": ["2025-02-11T03:00", "2025-02-11T04:00"],
    },
    "hourly_units": {"cloud_cover": "%", "direct_radiation": "W/m²", "shortwave_radiation": "W/m²", "sunshine_duration": "s"},
}


def payloads_df(spark, bodies, status=200):
    rows = [(i + 1, 7, T0, -31.625, 116.04, "UTC", 24, 24, status, b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, WEATHER_PAYLOADS)


def flat(spark, body):
    return P.flatten_hourly(payloads_df(spark, [body])).collect()


def test_main_sample_gives_a_row_per_variable_and_hour(spark):
    rows = flat(spark, MAIN_SAMPLE)
    assert len(rows) == 8
    assert {(r.latitude, r.longitude) for r in rows} == {(-31.625, 116.04)}
    units = {r.variable_name: r.unit for r in rows}
    assert units == {"sunshine_duration": "s", "shortwave_radiation": "W/m²", "direct_radiation": "W/m²", "cloud_cover": "%"}
    first = [r for r in rows if r.variable_name == "cloud_cover" and r.pos == 0][0]
    assert first.timestamp_utc == dt.datetime(2025, 2, 11, 3) and first.value == 33.5


def test_null_values_are_kept(spark):
    body = {"hourly": {"time": ["2025-02-11T00:00", "2025-02-11T01:00"], "wind_gusts": [None, 8.25]},
            "hourly_units": {"wind_gusts": "m/s"}}
    rows = sorted(flat(spark, body), key=lambda r: r.pos)
    assert [r.value for r in rows] == [None, 8.25]


def test_empty_and_missing_series_give_no_rows(spark):
    assert flat(spark, {"hourly": {}, "hourly_units": {}}) == []
    assert flat(spark, {}) == []
    assert flat(spark, {"hourly": {"sunshine_duration": [1.0]}}) == []


def test_zip_stops_at_the_shorter_array(spark):
    body = {"hourly": {"time": ["2025-02-11T00:00", "2025-02-11T01:00"], "a": [1.0, 2.0, 3.0], "b": [1.0]}}
    rows = flat(spark, body)
    assert sorted((r.variable_name, r.pos) for r in rows) == [("a", 0), ("a", 1), ("b", 0)]


def test_units_absent_null_and_unknown_variables(spark):
    body = {"hourly": {"time": ["2025-02-11T00:00"], "cloud_cover": [5.0], "temperature_2m": [7.0], "x": [1.0]},
            "hourly_units": {"cloud_cover": None, "temperature_2m": "°C"}}
    units = {r.variable_name: r.unit for r in flat(spark, body)}
    assert units == {"cloud_cover": None, "temperature_2m": "°C", "x": "unknown"}


def test_offsets_are_honoured_and_bad_times_reject_the_payload(spark):
    body = {"hourly": {"time": ["2025-02-11T12:00+03:00"], "a": [1.0]}}
    assert flat(spark, body)[0].timestamp_utc == dt.datetime(2025, 2, 11, 9)
    assert flat(spark, {"hourly": {"time": ["2025-02-11T12:00", "x"], "a": [1.0, 2.0]}}) == []


def test_decode_marks_malformed_bodies(spark):
    df = payloads_df(spark, ['{"hourly": {"time": ["a"]', '{"error": true, "reason": "x"}', "[1, 2]", MAIN_SAMPLE])
    got = {r.payload_id: r for r in P.decode(df).collect()}
    assert got[1].is_valid is False and got[1].hourly is None
    assert got[2].is_valid is True and got[2].hourly == {} and got[2].hourly_units == {}
    assert got[3].is_valid is False
    assert got[4].hourly["cloud_cover"] == ["33.5", "71.0"]


def test_quarantine_reasons_in_order(spark):
    bodies = [
        MAIN_SAMPLE,
        '{"hourly": ',
        {"hourly": {}},
        {"hourly": {"time": ["bad"], "a": [1.0]}},
        {"hourly": {"time": ["2025-02-11T00:00"], "a": [1.0]}, "hourly_units": {"a": None}},
        {"hourly": {"time": [], "a": []}},
    ]
    df = payloads_df(spark, bodies)
    err = payloads_df(spark, [{"error": True}], status=429).selectExpr("100 AS payload_id", *[c for c in WEATHER_PAYLOADS.fieldNames() if c != "payload_id"])
    got = {r.payload_id: r.reason for r in P.quarantine(df.unionByName(err)).collect()}
    assert got == {2: "malformed_json", 3: "no_series", 4: "bad_time", 5: "null_unit", 6: "empty", 100: "http_error"}


def test_ingest_keeps_largest_payload_id_even_when_null(spark):
    older = {"hourly": {"time": ["2025-02-11T00:00", "2025-02-11T01:00"], "cloud_cover": [5.0, 6.0]}, "hourly_units": {"cloud_cover": "%"}}
    newer = {"hourly": {"time": ["2025-02-11T01:00"], "cloud_cover": [None]}, "hourly_units": {"cloud_cover": "%"}}
    df = payloads_df(spark, [older, newer])
    run = Run.fresh(spark, "test_ingest")
    report = ingest_payloads(run, df)
    assert report.rows_upserted == 3
    got = {(r.timestamp_utc.hour, r.payload_id): r.value for r in read_payload_bronze(run).collect()}
    assert got == {(0, 1): 5.0, (1, 2): None}
    before = sorted(tuple(r) for r in read_payload_bronze(run).collect())
    ingest_payloads(run, df)
    assert sorted(tuple(r) for r in read_payload_bronze(run).collect()) == before


def test_ingest_of_nothing_writes_nothing(spark):
    run = Run.fresh(spark, "test_ingest_empty")
    report = ingest_payloads(run, payloads_df(spark, ['{"x": 1'], status=200))
    assert report.rows_upserted == 0 and report.touched_dates == []


def test_only_one_whole_object_is_valid(spark):
    """Damaged bodies made up for the test, and bodies that are odd but well-formed."""
    invalid = ["", "  ", '{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", "[1]", "null", '{"a":']
    hours = '"hourly": {"time": ["2025-02-11T03:00"], "a": [1.5], "b": {"x": 1}, "c": "text"}'
    valid = ['{"hourly": []}', '{"utc_offset_seconds": 7200.0, %s}' % hours, '{"utc_offset_seconds": "7200", %s}' % hours]
    df = payloads_df(spark, [*invalid, *valid])
    got = {r.payload_id: r for r in P.decode(df).collect()}
    assert [got[i + 1].is_valid for i in range(12)] == [False] * 9 + [True] * 3
    assert [got[i].utc_offset_seconds for i in (11, 12)] == [7200, 7200]
    reasons = {r.payload_id: r.reason for r in P.quarantine(df).collect()}
    assert reasons == {i: "malformed_json" for i in range(1, 10)} | {10: "no_series"}
    assert {(r.payload_id, r.variable_name, r.value) for r in P.flatten_hourly(df).collect()} == {(11, "a", 1.5), (12, "a", 1.5)}


def test_text_that_closes_its_object_early_is_invalid(spark):
    whole = '{"a":1}'
    bodies = [whole, f"{whole}] x", f'{whole}],[{{"b":2}}', f"{whole}}} x", f"{whole}}}] x", f'{whole}, "c":{{}}', f"{whole}]}} x", "{}"]
    got = {r.payload_id: r.is_valid for r in P.decode(payloads_df(spark, bodies)).collect()}
    assert [got[i + 1] for i in range(len(bodies))] == [True, *[False] * 6, True]


def test_numbers_stay_as_written(spark):
    numbers = ["10.50", "0.0001", "12345678.9", "-0.0", "1E+3", "0", "-7", "null", "true"]
    times = r'"a 1-2", "\"3", "2025-02-11T00:00", "\\"'
    body = '{"x": 5, "hourly": {"time": [%s], "m2 -3": [%s], "u": [%s]}, "hourly_units": {"m2 -3": "10.0", "u": 2.50}}' % (times, ", ".join(numbers), ",".join(["3.10"] * 20_000))
    (row,) = P.decode(payloads_df(spark, [body])).collect()
    assert row.hourly["time"] == ["a 1-2", '"3', "2025-02-11T00:00", "\\"]
    assert row.hourly["m2 -3"] == [None if n == "null" else n for n in numbers]
    assert row.hourly["u"] == ["3.10"] * 20_000
    assert row.hourly_units == {"m2 -3": "10.0", "u": "2.50"}


def test_each_body_is_parsed_once(spark):
    df = payloads_df(spark, [MAIN_SAMPLE])
    for rows in (P.flatten_hourly(df, local_times=True), P.flatten_hourly(df), P.time_strings(df)):
        assert rows._jdf.queryExecution().executedPlan().toString().count("from_json(StructField(") == 1

"""Payload queries against a plain-Python reading of the same rules, on real dirty data."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from heliograph.plans import payloads
from tests.conftest import data_root

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?$")


def parse_time(text):
    m = SHAPE.match(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 23 or mm > 59:
            return None
        local -= sign * dt.timedelta(hours=hh, minutes=mm)
    return local


def load(table_set):
    rows = pq.read_table(f"{data_root() / table_set}/weather_payloads.parquet").to_pylist()
    return list({r["payload_id"]: r for r in rows}.values())


def decoded(body):
    try:
        j = json.loads(body)
    except (ValueError, TypeError):
        return None
    return j if isinstance(j, dict) else None


def expected_rows(payload):
    """(rows, reason) for one payload, following the documented rules."""
    if payload["http_status"] != 200:
        return [], "http_error"
    j = decoded(payload["body"])
    if j is None:
        return [], "malformed_json"
    hourly = j.get("hourly") or {}
    units = j.get("hourly_units") or {}
    if not hourly or "time" not in hourly or hourly["time"] is None:
        return [], "no_series"
    times = [parse_time(t) for t in hourly["time"]]
    if any(t is None for t in times):
        return [], "bad_time"
    rows = []
    for var, values in hourly.items():
        if var == "time":
            continue
        unit = units[var] if var in units else "unknown"
        for pos, (t, v) in enumerate(zip(times, values)):
            rows.append((payload["payload_id"], var, pos, t, payload["latitude"], payload["longitude"],
                         None if v is None else float(v), unit))
    if any(r[7] is None for r in rows):
        return rows, "null_unit"
    if not rows:
        return rows, "empty"
    return rows, None


def norm_row(r):
    return tuple(round(x, 9) if isinstance(x, float) else x for x in r)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_flatten_quarantine_units_and_times(spark, table_set):
    src = str(data_root() / table_set)
    ps = load(table_set)
    want_flat, want_reasons, want_units, want_times = set(), {}, set(), {}
    for p in ps:
        rows, reason = expected_rows(p)
        if reason is not None:
            want_reasons[p["payload_id"]] = reason
        if reason in (None, "null_unit", "empty"):
            want_flat |= {norm_row(r) for r in rows}
        j = decoded(p["body"]) if p["http_status"] == 200 else None
        if j is not None:
            hourly = j.get("hourly") or {}
            units = j.get("hourly_units") or {}
            want_units |= {(p["payload_id"], k, units[k] if k in units else "unknown") for k in hourly if k != "time"}
            for t in hourly.get("time") or []:
                want_times[t] = parse_time(t)
    got_flat = {norm_row(tuple(r)) for r in payloads.flatten_hourly(spark, src).collect()}
    assert got_flat == want_flat
    got_reasons = {r.payload_id: r.reason for r in payloads.payload_quarantine(spark, src).collect()}
    assert got_reasons == want_reasons
    assert {tuple(r) for r in payloads.unit_lookup(spark, src).collect()} == want_units
    got_times = {r.time_text: r.timestamp_utc for r in payloads.parse_timestamp_utc(spark, src).collect()}
    assert got_times == want_times


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_ingest_keeps_the_largest_payload_per_key(spark, table_set):
    src = str(data_root() / table_set)
    best = {}
    for p in load(table_set):
        rows, reason = expected_rows(p)
        if reason is not None:
            continue
        for pid, var, _, t, lat, lon, v, unit in rows:
            key = (t, lat + 0.0, lon + 0.0, var)
            if key not in best or pid > best[key][0]:
                best[key] = (pid, v, unit)
    want = {norm_row((*k, v, u, pid)) for k, (pid, v, u) in best.items()}
    got = {norm_row((r.timestamp_utc, r.latitude, r.longitude, r.variable_name, r.value, r.unit, r.payload_id))
           for r in payloads.ingest_job(spark, src).collect()}
    assert got == want

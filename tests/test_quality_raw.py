"""The uniqueness report on raw id columns matches a direct count."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq

from heliograph.plans import warehouse
from tests.conftest import data_root

RAW_IDS = {"weather_readings": "ingest_seq", "weather_payloads": "payload_id", "telemetry": "ingest_seq", "sites": "site_id"}


def test_repeated_raw_ids_are_reported_with_their_counts(spark):
    src = data_root() / "odd"
    got = {}
    for r in warehouse.dq_unique(spark, str(src)).collect():
        got.setdefault(r.table_name, {})[(r.column_name, r.value)] = r.occurrences
    for table, column in RAW_IDS.items():
        values = pq.read_table(f"{src}/{table}.parquet", columns=[column]).column(column).to_pylist()
        counts = collections.Counter(v for v in values if v is not None)
        want = {(column, str(v)): n for v, n in counts.items() if n > 1}
        assert got.get(table, {}) == want
    for model in ("stg_meteo_hourly", "dim_location", "dim_time", "fct_meteo_hourly"):
        assert model not in got

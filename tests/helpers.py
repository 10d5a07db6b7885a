"""Helpers for comparing Spark results with expected rows or DuckDB queries."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

RAW_TABLES = ("sites", "weather_payloads", "weather_readings", "telemetry")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df: DataFrame, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duckdb_rows(sql: str, tables_dir: str, columns) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, r)) for r in cur.fetchall()]
    con.close()
    return rows_of(records, columns)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, e)
            else:
                assert x == y, (a, e)

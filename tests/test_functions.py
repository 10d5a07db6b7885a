"""Key rendering, timestamp parsing and UTC calendar parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliograph.functions import calendar as C
from heliograph.functions.keys import hour_location_key, location_key, render_double, render_timestamp, time_key
from heliograph.functions.timeparse import parse_local_timestamp, parse_timestamp_utc

UTC = dt.timezone.utc


def one(spark, value, dtype):
    return spark.createDataFrame([(value,)], T.StructType([T.StructField("x", dtype)]))


@pytest.mark.parametrize(
    "value, text",
    [(58.0, "58"), (-0.0, "0"), (0.0, "0"), (0.0001, "0.0001"), (57.81250000001, "57.81250000001"),
     (116.04, "116.04"), (-12.5, "-12.5"), (0.1, "0.1"), (123456.789, "123456.789")],
)
def test_double_text(spark, value, text):
    assert one(spark, value, T.DoubleType()).select(render_double("x")).first()[0] == text


@pytest.mark.parametrize(
    "value, text",
    [
        (dt.datetime(2026, 5, 24, 0, 0, tzinfo=UTC), "2026-05-24 00:00:00+00"),
        (dt.datetime(2025, 6, 1, 12, 30, 5, tzinfo=UTC), "2025-06-01 12:30:05+00"),
        (dt.datetime(2025, 6, 1, 12, 0, 0, 500000, tzinfo=UTC), "2025-06-01 12:00:00.5+00"),
        (dt.datetime(2025, 6, 1, 12, 0, 0, 123456, tzinfo=UTC), "2025-06-01 12:00:00.123456+00"),
    ],
)
def test_timestamp_text(spark, value, text):
    assert one(spark, value, T.TimestampType()).select(render_timestamp("x")).first()[0] == text


def test_keys_match_known_hashes(spark):
    rows = [
        (dt.datetime(2025, 6, 1, 12, tzinfo=UTC), 57.8125, 26.0375),
    ]
    df = spark.createDataFrame(rows, "timestamp_utc timestamp, latitude double, longitude double")
    got = df.select(hour_location_key().alias("h"), time_key().alias("t"), location_key().alias("l")).collect()
    assert got[0]["h"] == "54a62a772d08e2f7d0af3ca9ca0cdf5f"
    assert got[0]["l"] == "e89fad63da11413f793dfa7134c6f93d"
    assert got[0]["t"] == "f8e09422a0a5c0be1ceb37043c7f7a1d"


def test_keys_do_not_depend_on_session_zone(spark):
    df = one(spark, dt.datetime(2025, 6, 1, 12, tzinfo=UTC), T.TimestampType()).withColumnRenamed("x", "timestamp_utc")
    before = df.select(time_key()).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(time_key()).first()[0]
        parts = df.select(C.hour_of_day("timestamp_utc"), C.utc_date("timestamp_utc"), C.day_of_week("timestamp_utc")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "f8e09422a0a5c0be1ceb37043c7f7a1d"
    assert tuple(parts) == (12, dt.date(2025, 6, 1), 0)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-05-24T12:00", dt.datetime(2026, 5, 24, 12, 0)),
        ("2026-05-24 12:00", dt.datetime(2026, 5, 24, 12, 0)),
        ("2025-06-01T12:00+03:00", dt.datetime(2025, 6, 1, 9, 0)),
        ("2025-06-01T12:00-02:30", dt.datetime(2025, 6, 1, 14, 30)),
        ("2025-06-01T12:00Z", dt.datetime(2025, 6, 1, 12, 0)),
        ("2025-06-01T12:00:30.25", dt.datetime(2025, 6, 1, 12, 0, 30, 250000)),
        ("x", None),
        ("2026", None),
        ("12:00", None),
        ("2025-13-40T25:00", None),
        ("2025-02-30T10:00", None),
        ("2025-06-01T24:00", None),
        ("2025-06-01T12:60", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp_utc(spark, text, expected):
    got = one(spark, text, T.StringType()).select(parse_timestamp_utc("x").alias("t")).first()["t"]
    assert got == expected


def test_local_times_shift_by_offset(spark):
    df = spark.createDataFrame(
        [("2025-06-01T12:00", 10800), ("2025-06-01T12:00+03:00", 10800), ("2025-06-01T12:00", None)], "x string, o bigint"
    )
    got = [r[0] for r in df.select(parse_local_timestamp("x", F.col("o"))).collect()]
    assert got == [dt.datetime(2025, 6, 1, 9), dt.datetime(2025, 6, 1, 9), dt.datetime(2025, 6, 1, 12)]


def test_calendar_parts(spark):
    rows = [(dt.datetime(2025, 1, 5, 5, 59, tzinfo=UTC),), (dt.datetime(2025, 1, 6, 6, 0, tzinfo=UTC),),
            (dt.datetime(2025, 7, 1, 20, 45, tzinfo=UTC),), (dt.datetime(2025, 10, 1, 21, 0, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(C.day_of_week("ts"), C.is_daytime("ts"), C.season("ts"), C.month_of_year("ts"), C.hour_start("ts")).collect()
    assert [r[0] for r in got] == [0, 1, 2, 3]
    assert [r[1] for r in got] == [False, True, True, False]
    assert [r[2] for r in got] == ["winter", "winter", "summer", "autumn"]
    assert [r[3] for r in got] == [1, 1, 7, 10]
    assert got[2][4] == dt.datetime(2025, 7, 1, 20, 0)


def test_every_month_has_its_season(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "m int")
    got = [r[0] for r in df.select(C.season_of_month(F.col("m"))).collect()]
    assert got == ["winter", "winter"] + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]

"""Forecasts as issued against a plain loop over every site and day."""

import datetime as dt
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from heliograph.plans import production
from tests.helpers import assert_same_rows, rows_of, spark_rows

DAY = dt.timedelta(days=1)
COLUMNS = ["site_id", "date_day", "hours", "training_days", "forecast_kwh", "actual_kwh", "error_kwh"]


def read(folder, table, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    naive = {c: f"{c}::TIMESTAMP AS {c}" for c in ("timestamp_utc", "ingested_at", "received_at")}
    return con.execute(f"SELECT {', '.join(naive.get(c, c) for c in columns)} FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def known(writes, moment):
    """Value of the last write before ``moment``; None without one."""
    seen = [(seq, value) for seq, value, at in writes if at < moment]
    return max(seen, key=lambda w: w[0])[1] if seen else None


def expected(folder):
    readings = read(folder, "weather_readings", ["timestamp_utc", "latitude", "longitude", "variable_name", "value", "unit", "ingest_seq", "batch_id", "ingested_at"])
    rejected = {r[7] for r in readings if None in (r[0], r[1], r[2], r[3], r[5])}
    radiation = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for ts, lat, lon, name, value, _, seq, batch, at in readings:
        if name == "shortwave_radiation" and batch not in rejected:
            radiation[lat + 0.0, lon + 0.0][ts.date()][ts.time()].append((seq, value, at))
    energy = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for site, meter, ts, value, seq, at in read(folder, "telemetry", ["site_id", "meter_id", "timestamp_utc", "energy_kwh", "ingest_seq", "received_at"]):
        energy[site][ts.date()][meter, ts].append((seq, value, at))

    def produced(site, day, moment):
        values = [v for w in energy[site][day].values() if (v := known(w, moment)) is not None]
        return sum(values) if values else None

    out = []
    for site, lat, lon in read(folder, "sites", ["site_id", "latitude", "longitude"]):
        days = radiation.get((lat + 0.0, lon + 0.0), {})
        for day in days:
            moment = dt.datetime.combine(day, dt.time())
            today = {t: v for t, w in days[day].items() if (v := known(w, moment)) is not None}
            if not today:
                continue
            pairs = []
            for back in range(1, 15):
                before = days.get(day - back * DAY, {})
                x, y = [known(before.get(t, []), moment) for t in sorted(today)], produced(site, day - back * DAY, moment)
                if None not in x and y is not None:
                    pairs.append((sum(x) / len(x), y))
            forecast = None
            if len(pairs) >= 3 and len({x for x, _ in pairs}) > 1:
                slope, intercept = np.polyfit(*zip(*pairs), 1)
                forecast = max(0.0, float(intercept + slope * sum(today.values()) / len(today)))
            actual = produced(site, day, dt.datetime.max)
            error = actual - forecast if actual is not None and forecast is not None else None
            out.append(dict(zip(COLUMNS, (site, day, len(today), len(pairs), forecast, actual, error))))
    return rows_of(out, COLUMNS)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_a_loop_over_days(spark, sample_dir, folder):
    path = sample_dir.replace("sf0.001", folder)
    want = expected(path)
    assert want
    assert_same_rows(spark_rows(production.forecast_as_issued(spark, path), COLUMNS), want, 1e-5)

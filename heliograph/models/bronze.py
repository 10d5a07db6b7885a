"""The bronze weather table: one row per reading key, the latest write winning.

The natural key is (timestamp_utc, latitude, longitude, variable_name).
Coordinates compare as doubles and variable names exactly, case included.
A later NULL value erases an earlier number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliograph.functions.calendar import utc_date
from heliograph.functions.keys import surrogate_key
from heliograph.operators.constraints import accepted_rows
from heliograph.operators.dedup import latest_per_key, latest_values
from heliograph.schemas import BRONZE_READINGS, READING_KEY


def with_date(df: DataFrame, ts: str = "timestamp_utc") -> DataFrame:
    """Add the UTC date partition column ``date_day``."""
    return df.withColumn("date_day", utc_date(ts))


def bronze_candidates(readings: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted collector rows shaped as bronze rows (not yet reduced per key)."""
    return with_date(accepted_rows(readings, rejected)).select(*BRONZE_READINGS.fieldNames())


def bronze_from_readings(readings: DataFrame, rejected: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bronze over collector readings: rejected batches dropped, largest ingest_seq wins.

    With ``columns``, only those bronze columns (besides the key and
    ``ingest_seq``) are carried, so the scan reads no more than the consumer needs.
    """
    if columns is not None:
        accepted = accepted_rows(readings.select(*READING_KEY, "ingest_seq", "batch_id", *[c for c in columns if c != "batch_id"]), rejected)
        return latest_values(accepted, READING_KEY, "ingest_seq", [c for c in columns if c != "ingest_seq"])
    return latest_per_key(bronze_candidates(readings, rejected), READING_KEY, ["ingest_seq"])


def reading_id() -> Column:
    """Stable id of a bronze row, hashed from its natural key only."""
    return surrogate_key(
        ("timestamp_utc", T.TimestampType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
        ("variable_name", T.StringType()),
    )


def audit_columns(bronze: DataFrame, write_time: Column | None = None) -> DataFrame:
    """Bronze rows with their stable ``id`` and the time of the last write.

    ``write_time`` stands for the batch time of the last write that touched the
    row; without it the stored ``ingested_at`` is kept.
    """
    ingested = write_time if write_time is not None else F.col("ingested_at")
    return bronze.select(
        reading_id().alias("id"),
        "timestamp_utc", "latitude", "longitude", "variable_name",
        ingested.cast("timestamp").alias("ingested_at"),
    )

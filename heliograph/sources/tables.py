"""Readers for the raw input tables, always with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliograph.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` (one Parquet dataset per table) in a folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str) -> str:
    """Path of raw table ``name`` for a file stream.

    A file stream source needs a folder or a glob; ending the path in a
    one-character class makes it a glob that matches exactly the table, whether
    the table is one Parquet file or a folder of them.
    """
    path = table_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(source_dir, name))


def sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "sites")


def weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "weather_payloads")


def weather_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "weather_readings")


def weather_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "weather_replies")


def telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "telemetry")

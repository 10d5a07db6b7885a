"""Shared pieces of the jobs: the warehouse of a run and the bronze derivation."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.config import AUDIT, BRONZE, COLLECTED, GOLD, new_run_root
from heliograph.models.bronze import bronze_from_readings
from heliograph.operators.constraints import constraint_violations
from heliograph.storage.tables import Warehouse, materialize, table_exists


@dataclass(frozen=True)
class Run:
    """One job run: its warehouse folder below the session's checkpoint root."""

    spark: SparkSession
    warehouse: Warehouse

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Run":
        return cls(spark, Warehouse(new_run_root(spark, name)))

    def path(self, layer: str, table: str) -> str:
        return self.warehouse.path(layer, table)

    def scratch(self, table: str) -> str:
        return self.warehouse.path("scratch", table)

    @property
    def bronze_path(self) -> str:
        return self.path(BRONZE, "meteo_raw")

    @property
    def payload_bronze_path(self) -> str:
        return self.path(BRONZE, "meteo_payloads")

    @property
    def collected_path(self) -> str:
        return self.path(COLLECTED, "meteo_raw")

    @property
    def feed_paths(self) -> dict[str, str]:
        """The bronze table of each weather feed stored so far."""
        paths = {"readings": self.bronze_path, "payloads": self.payload_bronze_path, "collected": self.collected_path}
        return {source: path for source, path in paths.items() if table_exists(self.spark, path)}

    @property
    def fact_path(self) -> str:
        return self.path(GOLD, "fct_meteo_hourly")

    def audit_path(self, table: str) -> str:
        return self.path(AUDIT, table)


def rejected_batch_ids(run: Run, readings: DataFrame, name: str = "rejected_batches") -> DataFrame:
    """Ids of batches breaking the bronze constraints, written once and read back.

    Writing the (small) result first lets every later join see its real size.
    """
    violations = materialize(constraint_violations(readings), run.scratch(f"{name}_violations"))
    # An anti join needs no distinct keys on its small side, so no shuffle is added.
    return violations.select("batch_id")


def bronze_plan(run: Run, readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bronze over ``readings`` as a plan, without publishing it (see ``bronze_from_readings``)."""
    return bronze_from_readings(readings, rejected_batch_ids(run, readings), columns)


# Bronze columns the silver pivot reads besides the key.
SILVER_INPUT = ["value"]


def median_batch_id(readings: DataFrame) -> float:
    """Median batch_id over all reading rows; the split point of replay scenarios."""
    return readings.agg(F.median("batch_id").alias("m")).first()["m"]


def utc_now() -> dt.datetime:
    """Wall-clock time used as the write time of a job's rows."""
    return dt.datetime.now(dt.timezone.utc)

"""Session-level settings: where a run keeps its tables, and shared limits."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Names of the warehouse layers; each is a folder under the warehouse root.
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"
# Collected weather is a layer of its own: its rows are ordered by run, not by feed.
COLLECTED = "collected"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every run keeps intermediate and published tables below it, so that lost
    executors never take data with them. The setting must exist; it is never
    invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/heliograph/{name}-{uuid.uuid4().hex[:12]}"

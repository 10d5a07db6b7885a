"""Batch-level NOT NULL constraints of the bronze weather table.

A collector batch with a NULL in any required column is rejected whole. The
check is one grouped aggregation per batch (partially aggregated on the map side,
so a huge batch costs no more than a small one), and rejected batches are removed
from the input with an anti join against that small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("timestamp_utc", "latitude", "longitude", "variable_name", "unit")


def constraint_violations(
    readings: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, batch_col: str = "batch_id"
) -> DataFrame:
    """One row per batch and required column with NULLs: (batch_id, column_name, null_rows).

    ``null_rows`` counts every offending row, repeated copies included.
    """
    counts = readings.groupBy(batch_col).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
    )
    stacked = counts.select(
        batch_col,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in required])).alias("_v"),
    )
    return stacked.select(batch_col, "_v.column_name", "_v.null_rows").where(F.col("null_rows") > 0)


def rejected_batches(violations: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Distinct ids of batches that break a constraint."""
    return violations.select(batch_col).distinct()


def accepted_rows(readings: DataFrame, rejected: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows of batches not in ``rejected``.

    ``rejected`` should be a materialized table (see ``storage.materialize``), so the
    planner sees its real size and broadcasts it only when it is small.
    """
    return readings.join(rejected, on=batch_col, how="left_anti")

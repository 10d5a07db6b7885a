"""Tables as Parquet folders, partitioned by UTC date where they are merged.

Parquet has no row-level update, so a merge reads the stored rows of the dates an
incoming batch touches (partition pruning keeps the rest unread), reduces stored
and incoming rows together to the latest row per key, and replaces exactly those
date partitions with dynamic partition overwrite. Dates the batch does not touch
are never read or written. Merges are idempotent: replaying a batch, or a batch
that was half-committed when a job died, converges to the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliograph.operators.dedup import latest_per_key

# Table names must start with a lower-case letter and hold only lower-case letters,
# digits and underscores.
TABLE_NAME_PATTERN = re.compile(r"^[a-z][a-z0-9_]*$")


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a valid table name, else raise ``ValueError``."""
    if not TABLE_NAME_PATTERN.match(name):
        raise ValueError(f"invalid table name: {name!r}")
    return name


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse: ``root/layer/table``."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{validate_table_name(table)}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table written by Spark (an empty one counts).

    Asks the cluster's file system for the folder's success marker: one metadata
    call, instead of listing every partition of the table.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        return True
    try:
        return spark.read.parquet(path) is not None
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema and column order (an empty table reads as empty)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType | str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table at ``path`` unless one exists already.

    A partitioned table gets one empty, schema-carrying file in its NULL
    partition, so that SQL reading the folder by path can resolve its columns
    before the first rows arrive. No merge ever touches that partition.
    """
    if table_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema).coalesce(1)
    if partition_by:
        placeholder = "/".join(f"{c}={NULL_PARTITION}" for c in partition_by)
        empty.drop(*partition_by).write.mode("ignore").parquet(f"{path}/{placeholder}")
    else:
        empty.write.mode("ignore").parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df`` (static overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions ``df`` has rows for; all others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, values: Sequence) -> None:
    """Leave the partitions of ``values`` without rows; a rewrite of rows alone cannot do that."""
    nothing = spark.createDataFrame([], schema).drop(partition_col).coalesce(1)
    for value in values:
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used for small intermediate results whose size depends on the data: once
    written, the planner knows their real size and broadcasts them only when they
    are under the broadcast threshold, joining by shuffle otherwise.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_counts(df: DataFrame, column: str) -> dict:
    """Rows per partition value of ``df``: a short, calendar-bounded mapping.

    On a stored table this reads only Parquet footers, as no data column is needed.
    """
    return {r[0]: r[1] for r in df.groupBy(column).count().collect() if r[0] is not None}


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in ``df``."""
    return sorted(partition_counts(df, column))


def file_buckets(counts: dict, rows_per_file: int) -> dict:
    """Number of output files per partition value for about ``rows_per_file`` rows each."""
    return {k: max(1, -(-int(n) // rows_per_file)) for k, n in counts.items()}


def laid_out(df: DataFrame, partition_col: str, keys: Sequence[str], buckets: dict) -> DataFrame:
    """Hash-partition ``df`` by (partition value, key salt) before a partitioned write.

    Each partition value is spread over its number of file buckets by a hash of the
    key, so a large date is written by many tasks and a small one by one; the
    salt is a function of the key (with ``-0.0`` hashed as ``0.0``, as grouping
    treats them), so rows of one key stay together.
    """
    # A task per file once there are more files than the session's shuffle partitions.
    files, usual = sum(buckets.values()), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = files if files > usual and max(buckets.values()) > 1 else min(files, usual)
    mapping = F.create_map(*[x for k, v in sorted(buckets.items()) for x in (F.lit(k), F.lit(v))])
    n = F.coalesce(F.element_at(mapping, F.col(partition_col)), F.lit(1))
    types = {f.name: f.dataType for f in df.schema.fields}
    hashed = [
        F.when(F.col(k) == 0, F.lit(0.0)).otherwise(F.col(k)) if isinstance(types[k], (T.DoubleType, T.FloatType)) else F.col(k)
        for k in keys
    ]
    salt = F.pmod(F.xxhash64(*hashed), n)
    return df.withColumn("_bucket", salt).repartition(max(1, tasks), partition_col, "_bucket")


DEFAULT_ROWS_PER_FILE = 4_000_000


@dataclass(frozen=True)
class MergeResult:
    """What a merge touched: the partition values rewritten and the input row count."""

    touched: list
    incoming_rows: int


def merge_into(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str],
    partition_col: str = "date_day",
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    incoming_wins_ties: bool = True,
    incoming_counts: dict | None = None,
) -> MergeResult:
    """Merge ``incoming`` into the partitioned table at ``path``, last write wins.

    Per key the row with the greatest ``order`` wins over stored and incoming rows
    alike; an incoming row wins a tie unless ``incoming_wins_ties`` is false (then
    re-applying a row never changes the stored one). Whole touched partitions are
    rewritten, so stored rows no incoming key matches survive. ``incoming_counts``
    (rows per partition value) may be passed when already known, sparing a pass over
    the input. Returns the touched partition
    values and the number of incoming rows; empty input writes nothing.

    The incoming rows are first reduced per key (partially aggregated, so hot keys
    and repeated copies shrink before any shuffle). Stored rows are already one
    per key, so the merge itself needs one shuffle, which also lays out the files.
    """
    incoming = incoming.select(*schema.fieldNames())
    if incoming_counts is None:
        incoming_counts = partition_counts(incoming, partition_col)
    touched = sorted(incoming_counts)
    if not touched:
        return MergeResult([], 0)
    create_if_absent(spark, path, schema, [partition_col])
    stored = read_table(spark, path, schema).where(F.col(partition_col).isin(touched))
    stored_counts = partition_counts(stored, partition_col)
    counts = {d: incoming_counts.get(d, 0) + stored_counts.get(d, 0) for d in touched}
    reduced = latest_per_key(incoming, keys, order)
    newer = 1 if incoming_wins_ties else -1
    both = stored.withColumn("_incoming", F.lit(0)).unionByName(reduced.withColumn("_incoming", F.lit(newer)))
    spread = laid_out(both, partition_col, keys, file_buckets(counts, rows_per_file))
    merged = latest_per_key(spread, [partition_col, "_bucket", *keys], [*order, "_incoming"]).drop("_incoming", "_bucket")
    replace_partitions(merged, path, [partition_col])
    return MergeResult(touched, int(sum(incoming_counts.values())))


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, keys: Sequence[str], rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    dynamic: bool = False,
) -> set:
    """Write ``df`` partitioned by ``partition_col`` with a size-aware file layout.

    Returns the partition values written.

    ``dynamic`` replaces only the partitions present; otherwise the whole table is
    replaced. ``df`` is evaluated twice (counts, then rows), so pass a stored or
    persisted frame.
    """
    buckets = file_buckets(partition_counts(df, partition_col), rows_per_file)
    out = laid_out(df, partition_col, keys, buckets).drop("_bucket")
    if dynamic:
        replace_partitions(out, path, [partition_col])
    else:
        overwrite_table(out, path, [partition_col])
    return set(buckets)

"""Layer tables in a relational database, read and written in parallel.

Writes append or overwrite whole tables in batches; merges stay in Spark (the JDBC
writer cannot upsert), so a layer is merged first and then written. Reads split a
numeric or date column into ranges so that many tasks read at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 10_000


def write_layer(
    df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
    batch_size: int = DEFAULT_BATCH_SIZE, max_connections: int | None = None,
) -> None:
    """Write ``df`` to ``table``; ``max_connections`` caps concurrent writers."""
    out = df.coalesce(max_connections) if max_connections else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def read_layer(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], partition_column: str, num_partitions: int,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``partition_column``.

    The bounds come from one small query; rows outside them still arrive (the
    first and last ranges are open), so nothing is dropped.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}) b", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=bounds["lo"], upperBound=bounds["hi"],
        numPartitions=num_partitions, properties=properties,
    )


def with_row_number_column(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a numeric column to split reads on when a table has none."""
    return df.withColumn(name, F.monotonically_increasing_id())

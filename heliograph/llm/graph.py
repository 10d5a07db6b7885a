"""Shared parts: connected components, tiled comparison of large groups, intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.config import new_run_root
from heliograph.storage.tables import materialize


class Scratch:
    """Intermediate tables of one run, below the shared checkpoint folder.

    A stored table survives lost executors, cuts the lineage and gives the planner
    its real size, so that a join broadcasts it only below the session's threshold.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, new_run_root(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Free the space of a table of this run that nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Groups of rows without an id are numbered from here on, above all ids.
NO_ID = 1 << 62


def node_of(least_id: Column, value: Column) -> Column:
    """The smallest id of the rows that share ``value``, or a number made from it if none has an id."""
    return F.coalesce(least_id, F.shiftrightunsigned(F.xxhash64(value), 2).bitwiseOR(F.lit(NO_ID)))


def id_of(node: Column) -> Column:
    """The id a node stands for; NULL if it has none."""
    return F.when(node < NO_ID, node)


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Connected components of undirected ``links`` (``src``, ``dst``, both long).

    Returns ``node``, ``component`` for every node with a link to another one;
    ``component`` is the smallest node id reachable. Alternates the large-star and
    small-star steps: each links a node's neighbours to the smallest of them, until
    every component is one star. Each pass is two aggregations and two joins, so no
    node's neighbourhood is ever gathered in one place.
    """
    a, b = F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    edges = scratch.keep(links.where("src != dst").select(a, b).distinct(), "links-0")
    step = 0
    while True:
        step += 1
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(roots, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = scratch.keep(small.select("e.*").where("a != b").distinct(), f"links-{step}")
        # Done when each node has one parent and no parent has a parent itself.
        parents = edges.select(F.col("b").alias("a")).distinct()
        if edges.groupBy("a").count().where("count > 1").isEmpty() and edges.join(parents, "a", "left_semi").isEmpty():
            break
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def tiled(df: DataFrame, group: Sequence[str], key: str, rows_per_tile: int) -> DataFrame:
    """Lay out the groups of ``df`` for comparing their members with each other.

    Groups of one row are dropped. A group of up to ``rows_per_tile`` rows becomes one
    tile; a larger one is cut by a hash of ``key`` and every pair of its cuts becomes a
    tile, so any two members meet in at least one tile and no task holds a whole large
    group. Adds ``cut`` (the member's own cut), ``tile_a`` and ``tile_b`` (the cuts that
    meet); rows of one tile are adjacent in one partition.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    cuts = F.ceil(F.col("_size") / rows_per_tile)
    spread = (
        df.join(sizes, list(group))
        .withColumn("_cuts", cuts)
        .withColumn("cut", F.pmod(F.xxhash64(key, F.lit(7)), "_cuts"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_cuts") - 1)))
        .withColumn("tile_a", F.least("cut", "_other"))
        .withColumn("tile_b", F.greatest("cut", "_other"))
        .drop("_size", "_cuts", "_other")
    )
    tile = [*group, "tile_a", "tile_b"]
    # A fixed number of tasks: tiles are small in bytes but long to compare.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread.repartition(tasks, *tile).sortWithinPartitions(*tile)


def runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The runs of adjacent rows that are equal in ``keys``, across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        change[0] = last is not None and first != last
        last = tuple(c[-1] for c in columns)
        start = 0
        for stop in np.flatnonzero(change):
            if stop > start:
                held.append(batch.slice(start, stop - start))
            yield pa.Table.from_batches(held)
            held, start = [], stop
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of rows ``a[i]`` and ``b[i]`` in place; a group's root is its smallest row."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]

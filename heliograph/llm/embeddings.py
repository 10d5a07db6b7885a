"""Near-duplicate embeddings by a subspace pigeonhole join.

For unit vectors a cosine of at least c means a squared distance of at most 2 - 2c. The
vectors are rotated and split into blocks of few dimensions. The blocks' squared distances
add up to the whole, so a pair within the limit is within a block's proportional share of
it in at least one block. Each block is joined by range on its first coordinate: slabs at
least as wide as the block's radius, each with the visitors from the slab below that can be
in reach. Within a slab the rows are ordered by the block's second coordinate, and only those
in reach of each other there are compared. The union of the blocks' candidates is verified
exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch, components, id_of, merge, node_of, runs, tiled
from heliograph.sources.tables import table_path

MIN_COSINE = 0.95
BLOCKS = 4
# A tile of this many rows of 64 dimensions takes some 50 MB to compare.
ROWS_PER_TILE = 32_000
# Widen ranges against rounding, in double and in single precision; the exact check decides.
SLACK = 1e-9
SINGLE_SLACK = 1e-5
# Rows compared at once: a chunk of distances stays in the processor's cache.
CHUNK = (256, 1024)
# Candidate pairs verified together.
PAIRS = 50_000


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads any one dimension's weight over all blocks."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _units(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def _edges(size: int) -> np.ndarray:
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def slabs(classes: DataFrame, limit: float) -> DataFrame:
    """Each vector once per block in the slab of its own coordinate, and where it can reach the next one as a visitor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column(2).to_numpy()
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                turned, edges = _units(batch.column(3)) @ rotation(size), _edges(size)
                for block in range(len(edges) - 1):
                    reach = np.sqrt(limit * (edges[block + 1] - edges[block]) / size) + SLACK
                    width = max(reach, 1 / 8)
                    slab = np.floor(turned[:, edges[block]] / width).astype(np.int64)
                    guest = np.flatnonzero((slab + 1) * width - turned[:, edges[block]] <= reach)
                    rows = np.concatenate([np.arange(len(slab)), guest])
                    home = np.arange(len(rows)) < len(slab)
                    out = batch.take(pa.array(rows))
                    columns = [pa.array(np.full(len(rows), block, np.int32)), pa.array(slab[rows] + ~home), pa.array(home), *out.columns]
                    yield pa.record_batch(columns, names=["block", "slab", "home", "node", "copies", "size", "vector"])

    return classes.select("node", "copies", "size", "vector").mapInArrow(run, "block int, slab long, home boolean, node long, copies long, size int, vector array<float>")


def close_pairs(part: np.ndarray, key: np.ndarray, share: float, sides: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose ``part`` may be within the squared distance ``share``, missing none that is.

    Each of ``sides`` names the rows to compare with each other, both ordered by ``key``, one of
    the coordinates; for rows compared among themselves each pair comes once.
    """
    norm, one = np.einsum("ij,ij->i", part, part)[:, None], np.ones((len(part), 1))
    # One product of these gives the squared distances.
    here = np.hstack([-2 * part, one, norm]).astype(np.float32)
    there = np.hstack([part, norm, one]).astype(np.float32)
    reach, limit = np.sqrt(share) + SLACK, np.float32(share + SINGLE_SLACK)
    held, waiting = [], 0
    for left, right in sides:
        facing, keys = np.ascontiguousarray(there[right].T), key[right]
        for at in range(0, len(left), CHUNK[0]):
            rows = left[at : at + CHUNK[0]]
            low, high = np.searchsorted(keys, [key[rows[0]] - reach, key[rows[-1]] + reach])
            for i in range(at if left is right else low, high, CHUNK[1]):
                a, b = np.divmod(np.flatnonzero(here[rows] @ facing[:, i : min(i + CHUNK[1], high)] <= limit), min(CHUNK[1], high - i))
                if left is right:
                    once = a + at < b + i
                    a, b = a[once], b[once]
                held.append((rows[a], right[b + i]))
                waiting += len(a)
                if waiting >= PAIRS:
                    yield tuple(map(np.concatenate, zip(*held)))
                    held, waiting = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*held)))


def links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Per tile: the vectors (``node``) each class is linked to, as a count, and a ``root`` that joins its group."""
    limit = 2 - 2 * min_cosine

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["size", "block", "slab", "tile_a", "tile_b"]):
            size, block = tile["size"][0].as_py(), tile["block"][0].as_py()
            edges = _edges(size)
            share = limit * np.diff(edges) / size + SLACK
            unit = _units(tile["vector"].combine_chunks())
            turned = unit @ rotation(size)
            part, key = turned[:, edges[block] : edges[block + 1]], turned[:, min(edges[block] + 1, edges[block + 1] - 1)]
            node, copies, home, cut = (tile[c].to_numpy() for c in ("node", "copies", "home", "cut"))
            order, first, second = np.argsort(key), tile["tile_a"][0].as_py(), tile["tile_b"][0].as_py()
            mine, guests = ({c: order[(home == at_home)[order] & (cut == c)[order]] for c in (first, second)} for at_home in (True, False))
            # Two visitors meet in the slab that they come from.
            sides = [(mine[first], mine[second]), (mine[first], guests[second])]
            if first != second:
                sides.append((guests[first], mine[second]))
            found, root = np.zeros(len(node), np.int64), np.arange(len(node))
            for a, b in close_pairs(part, key, share[block], sides):
                for i in range(0, len(a), PAIRS):
                    x, y = a[i : i + PAIRS], b[i : i + PAIRS]
                    linked = np.einsum("ij,ij->i", unit[x], unit[y]) >= min_cosine
                    x, y = x[linked], y[linked]
                    # A pair counts in the first block that it is within the share of.
                    apart = np.add.reduceat((turned[x] - turned[y]) ** 2, edges[:-1], axis=1)
                    once = (apart <= share).argmax(axis=1) == block
                    x, y = x[once], y[once]
                    if len(x):
                        np.add.at(found, x, copies[y])
                        np.add.at(found, y, copies[x])
                        merge(root, x, y)
            some = found > 0
            yield pa.record_batch([pa.array(node[some]), pa.array(found[some]), pa.array(node[root[some]])], names=["node", "links", "root"])

    return tiled(slabs(classes, limit), ["size", "block", "slab"], "node", ROWS_PER_TILE).mapInArrow(run, "node long, links long, root long")


def comparable(vector: Column) -> Column:
    """True for vectors with a direction: only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link all vectors with a cosine of at least ``min_cosine`` and group them.

    Takes ``vec_id`` and ``embedding`` and returns per row ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept``.
    Equal vectors are compared once and counted as often as they occur. Vectors that are
    NULL, empty, zero or hold NULL or non-finite components link with nothing, and vectors
    of different lengths never link; an empty table gives no rows; other columns are ignored.
    Rows without an id link too; a group where none has one has no component id and is kept.
    """
    scratch = Scratch(embeddings.sparkSession, "embeddings")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))
    good = rows.where(comparable(F.col("vector")))
    classes = scratch.keep(good.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).withColumns({"size": F.size("vector"), "node": node_of(F.col("node"), F.col("vector"))}), "classes")
    found = scratch.keep(links(classes, min_cosine), "links")
    groups = components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")), scratch)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), id_of(F.coalesce("component", "node")).alias("component_id")
    )
    joined = good.join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~comparable(F.col("vector"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))

"""Whitening: turn embeddings into uncorrelated components of variance one.

Vectors are first put on a grid of 64 steps a unit, where copies and vectors that differ only
in rounding fall together. Each distinct grid vector is counted, fitted and whitened once, so
a vector that a third of all rows share costs as much as any other; a join hands the result back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch
from heliograph.sources.tables import table_path

STEPS = 64
OFFSET = 1_000_000
# Entries beyond this size are cut to it, so that a grid value always fits a long.
LARGEST = 2.0**40
COMPONENTS = 16
# A component with less than this share of the largest variance holds only rounding errors.
LEAST_VARIANCE = 1e-10


def on_grid(vector: Column) -> Column:
    """The vector's entries as whole steps of the grid."""
    return F.transform(vector, lambda c: F.floor(F.least(F.greatest(c.cast("double"), F.lit(-LARGEST)), F.lit(LARGEST)) * STEPS) + OFFSET)


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``x`` (grid vector) and its digest ``key`` for rows with a finite, non-empty vector."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where((F.size("embedding") > 0) & finite).select("vec_id", on_grid(F.col("embedding")).alias("x"))
    return rows.withColumn("key", F.md5(F.array_join("x", ",").cast("binary")))


def from_mean(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums`` without rounding: n times each entry's distance from its mean."""
    if n * int(np.abs(x).max()) >= 2**62 or max(map(abs, sums)) >= 2**62:
        return n * x.astype(object) - np.array(sums, object)
    return n * x - np.array(sums, np.int64)


def squares(distances: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None where it exceeds a long."""
    if distances.dtype != object and int(np.abs(distances).max()) ** 2 * distances.shape[1] >= 2**63:
        distances = distances.astype(object)
    return [int(s) if s < 2**63 else None for s in (distances * distances).sum(axis=1)]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(rows: DataFrame, vector: str, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weighted sum of outer products of the centred vectors, a GEMM per batch and a sum over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                values = centre(matrix(batch.column(0)))
                total = total + (values * batch.column(1).to_numpy()[:, None]).T @ values
        if not np.isscalar(total):
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "value"])

    cells = rows.select(vector, "weight").mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    side = 1 + max(c.i for c in cells)
    out = np.zeros((side, side))
    for c in cells:
        out[c.i, c.j] = c.value
    return out


def whitened(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Whiten the ``embedding`` of each row of ``vectors``; one row per vector and component.

    The fit takes each distinct grid vector once, or with ``weigh_copies`` as often as it occurs.
    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (weight of the fit),
    ``deviation`` (sum over dimensions of the squared distance from the mean, times n squared;
    exact, NULL beyond a long), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (largest difference between the covariance of the whitened fit and the
    identity). Rows whose vector is NULL, empty or holds NULL or non-finite entries have no result.
    Neither have components without variance, so one vector alone gives no rows. Repeated rows and
    NULL ids are kept; vectors of another length are fitted apart; other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = grid_vectors(vectors)
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("long")
    distinct = scratch.keep(rows.groupBy("x", "key").agg(weight.alias("weight")), "distinct")
    # The entries are summed as decimals: exact however many vectors there are.
    entries = distinct.select(F.size("x").alias("length"), "weight", F.posexplode("x"))
    sums = entries.groupBy("length", "pos").agg(F.sum("weight").alias("n"), F.sum(F.col("col").cast("decimal(20,0)") * F.col("weight")).alias("total"))
    fits: dict[int, dict[int, tuple[int, int]]] = {}
    for s in sums.collect():
        fits.setdefault(s.length, {})[s.pos] = (s.n, int(s.total))
    models, parts = [], []
    for length, fit in sorted(fits.items()):
        n, means = fit[0][0], [fit[i][1] for i in range(length)]
        mine = distinct.where(F.size("x") == length)
        covariance = cross_products(mine, "x", lambda x, n=n, means=means: (from_mean(x, n, means) / n).astype(float)) / n
        variance, axes = np.linalg.eigh(covariance)
        order = [i for i in np.argsort(-variance)[:components] if variance[i] > LEAST_VARIANCE * variance.max()]
        if not order:
            continue
        projection = axes[:, order] / np.sqrt(variance[order])
        part = scratch.keep(projected(mine, n, means, projection), f"whitened-{length}")
        # A last column of ones sums the vectors beside their products.
        moments = cross_products(part, "whitened", lambda w: np.column_stack([w, np.ones(len(w))])) / n
        measured = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        error = float(np.abs(measured - np.eye(len(order))).max())
        models.append((length, n, [float(v) for v in variance[order] / np.trace(covariance)], error))
        parts.append(part)
    models = vectors.sparkSession.createDataFrame(models, "length int, n long, shares array<double>, identity_error double")
    done = vectors.sparkSession.createDataFrame([], WHITENED)
    for part in parts:
        done = done.unionByName(part)
    found = rows.select("vec_id", "key", F.size("x").alias("length")).join(done, "key").join(models, "length")
    return found.select("*", F.posexplode("whitened").alias("_i", "_w")).select(
        "vec_id", (F.col("_i") + 1).alias("component"), "n", "deviation", F.col("_w").alias("whitened"), F.col("shares")[F.col("_i")].alias("explained"), "identity_error"
    )


WHITENED = "key string, weight long, deviation long, whitened array<double>"


def projected(distinct: DataFrame, n: int, sums: list[int], projection: np.ndarray) -> DataFrame:
    """Each distinct grid vector with its deviation and its whitened components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = from_mean(matrix(batch.column(2)), n, sums)
                values = (distances / n).astype(float) @ projection
                lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(squares(distances), pa.int64()), lists], ["key", "weight", "deviation", "whitened"])

    return distinct.select("key", "weight", "x").mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading whitened components of all ``embeddings``."""
    return whitened(spark.read.parquet(table_path(source_dir, "embeddings")))

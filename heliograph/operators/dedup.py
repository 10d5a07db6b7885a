"""Last-write-wins reduction: keep one row per key, the one written last.

The winner is picked by an aggregate over a struct whose leading fields are the
ordering columns, so Spark plans a partial aggregation before the shuffle: every
map task reduces its own share of a key first. A key that holds a large part of
the data therefore never lands whole in one task, and repeated copies of a row
cost nothing after the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Later ``order`` columns break ties of earlier ones; remaining columns break any
    tie left, so the result is deterministic even among exact copies. Keys compare
    as Spark groups them (``-0.0`` equals ``0.0``). Column order is preserved.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_winner")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in order + rest]).select(*df.columns)


FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DateType, T.TimestampType)


def latest_values(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per key with ``values`` of the row with the greatest ``order``.

    Reads only the named columns. When they are all fixed-width, each is a
    ``max_by`` over the order column, which Spark runs as a hash aggregation with
    a partial step before the shuffle; otherwise it falls back to
    :func:`latest_per_key`. Rows sharing an order value must be copies.
    """
    keys, values = list(keys), list(values)
    narrowed = df.select(*keys, order, *values)
    types = {f.name: f.dataType for f in narrowed.schema.fields}
    if not all(isinstance(types[c], FIXED_WIDTH) for c in values):
        return latest_per_key(narrowed, keys, [order])
    return narrowed.groupBy(*keys).agg(
        F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in values]
    )

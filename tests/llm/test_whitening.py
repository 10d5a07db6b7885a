"""Whitened components against numpy over the whole table at once."""

import math
import random

import numpy as np
import pytest

from heliograph.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, whitened string, n string"


def made_up(rng, rows):
    spread = [rng.uniform(0.2, 3) for _ in range(6)]
    return [[rng.gauss(0, s) for s in spread] for _ in range(rows)]


def expected(vectors, weigh_copies, components):
    """Per vector id: deviation and whitened components, from one covariance of the fit list."""
    x = {i: tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for i, v in vectors}
    fit = list(x.values()) if weigh_copies else list(set(x.values()))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in fit])
    covariance = centred.T @ centred / n
    variance, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:components]
    out = {}
    for i, v in x.items():
        away = [n * c - s for c, s in zip(v, sums)]
        out[i] = (sum(d * d for d in away), np.array([d / n for d in away]) @ axes[:, order] / np.sqrt(variance[order]))
    return n, variance[order] / variance.sum(), out


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_matches_numpy(spark, weigh_copies):
    rng = random.Random(4)
    vectors = list(enumerate(made_up(rng, 60)))
    vectors += [(100 + i, vectors[7][1]) for i in range(40)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5)]
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in vectors + odd], SCHEMA).repartition(5)
    n, shares, want = expected(vectors, weigh_copies, 4)
    rows = whitened(frame, 4, weigh_copies).collect()
    assert len(rows) == 4 * len(vectors)
    got = {(r.vec_id, r.component): r for r in rows}
    signs = [np.sign(got[3, c + 1].whitened * want[3][1][c]) for c in range(4)]
    for (vec_id, component), r in got.items():
        deviation, values = want[vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened * signs[component - 1] == pytest.approx(values[component - 1], abs=1e-9)
        assert r.explained == pytest.approx(shares[component - 1], rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_tables(spark):
    def ids(rows):
        return sorted((r.vec_id is None, r.vec_id or 0, r.component) for r in whitened(spark.createDataFrame(rows, SCHEMA)).collect())

    assert ids([]) == []
    assert ids([(1, [1.0, 2.0], None, None)] * 3) == []
    # Two distinct vectors vary along one axis; the NULL id and the repeated row stay.
    assert ids([(1, [1.0, 2.0], None, None), (None, [3.0, 2.0], None, None), (1, [1.0, 2.0], None, None)]) == [(False, 1, 1), (False, 1, 1), (True, 0, 1)]
    # Vectors of another length are fitted apart.
    assert ids([(1, [1.0, 2.0], None, None), (2, [3.0, 2.0], None, None), (3, [1.0], None, None), (4, [2e30], None, None)]) == [(False, i, 1) for i in (1, 2, 3, 4)]

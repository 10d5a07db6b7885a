"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from heliograph.llm import embeddings
from heliograph.llm.embeddings import close_pairs, near_duplicate_vectors


def test_close_pairs_misses_none():
    part = np.random.default_rng(5).normal(scale=0.125, size=(3000, 4))
    order = np.argsort(part[:, 1])
    left, right = order[order % 3 > 0], order[order % 3 == 0]
    apart = ((part[:, None] - part) ** 2).sum(axis=2)
    for sides, rows in (([(order, order)], order), ([(left, right)], left)):
        found = [tuple(sorted(p)) for a, b in close_pairs(part, part[:, 1], 0.02, sides) for p in zip(a.tolist(), b.tolist())]
        assert len(found) == len(set(found))
        others = order if rows is order else right
        near = {tuple(sorted((int(a), int(b)))) for a in rows for b in others[apart[a, others] <= 0.02] if a != b}
        assert len(near) > 1000 and near <= set(found)
        assert all(apart[p] < 0.0201 for p in found)


@pytest.mark.parametrize("rows_per_tile", [32_000, 30])
def test_matches_all_pairs(spark, monkeypatch, rows_per_tile):
    monkeypatch.setattr(embeddings, "ROWS_PER_TILE", rows_per_tile)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 12))
    vectors = [v + rng.normal(scale=s, size=12) for v in base for s in (0, 0.1, 0.2, 0.3, 0.35)] + [base[0] * 2, base[0], base[0]]
    rows = [(i * 3 % 1000, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [], [None] + [1.0] * 11, [1.0, 2.0], [1.0, 2.0]]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame).collect()}
    good = [(i, np.array(v)) for i, v in rows if i < 2000 or i >= 2006]
    linked = {i: {j for j, w in good if i != j and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.95} for i, v in good}
    assert sum(map(len, linked.values())) > 200
    assert len(found) == len(rows)
    for i, _ in rows:
        reach, todo = {i}, [i]
        while todo:
            new = linked.get(todo.pop(), set()) - reach
            reach |= new
            todo += new
        assert found[i] == (len(linked.get(i, ())), min(reach), i == min(reach)), i
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vectors_without_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.01]), (9, [0.0, 1.0]), (None, [0.01, 1.0]), (None, None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, True), (0, 1, 0, True), (0, 1, 0, True), (0, 1, 9, False), (9, 1, 9, True)]

"""Contamination against a direct search of every window in every document."""

import hashlib
import random
import re

from heliograph.llm.contamination import contamination, within


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected(docs, items, size):
    out = {}
    for doc_id, text in docs:
        w, hit, held = words(text), set(), set()
        for item_id, item in items:
            i = words(item)
            for window in [i[k : k + size] for k in range(max(1, len(i) - size + 1))] if i else []:
                for s in range(len(w) - len(window) + 1):
                    if w[s : s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        held |= {str(item_id)} if item_id is not None else set()
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        out[doc_id] = (len(w), len(hit), len(held), digest, bool(hit))
    return out


# Texts made up for the test; single letters stand for words.
DOCS = [
    (1, "x y A b c d e f g."), (2, "a b c d a b c d a b c"), (3, None), (4, ""), (5, "É b c é b c"), (6, "the the the the"),
    (7, "lone"), (8, "b c\x00d--e f " * 400), (9, "a b c x d e"), (10, "q r s t"), (11, "x y A b c d e f g."),
]
ITEMS = [(1, "a b c d e"), (10, "b c d"), (2, "the the"), (3, "É b c"), (4, None), (5, "..."), (6, "lone"), (None, "q r s t"), (1, "a b c d e"), (7, "never seen")]


def test_matches_a_direct_search(spark):
    docs = spark.createDataFrame([(d, t, "ignored") for d, t in DOCS], "doc_id long, text string, phrase string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (3, 4):
        rows = {r[0]: tuple(r)[1:6] for r in contamination(docs, items, size).collect()}
        assert rows == expected(DOCS, ITEMS, size)


def test_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "x a b c d e"), (None, "b c d"), (None, "clean"), (None, None), (1 << 62, "a b c d e")], "doc_id long, text string")
    found = contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), 3).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 0, 0), (0, 1, 0), (0, 3, 3), (0, 6, 5), (1 << 62, 5, 5)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    assert {r.contaminated for r in contamination(docs, none).collect()} == {False}
    assert contamination(docs.limit(0), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0


def test_positions_near_each_other(spark):
    rng = random.Random(4)
    rows = [(sorted(rng.sample(range(300), rng.randint(1, 6))), sorted(rng.sample(range(300), rng.randint(1, 6)))) for _ in range(300)]
    rows += [([1], [5]), ([1], [6]), ([9], [9]), (list(range(0, 400_000, 8)), list(range(4, 400_000, 8)))]
    frame = spark.createDataFrame(rows, "a array<int>, b array<int>")
    for near in (3, 4):
        found = frame.select(within(frame.a, frame.b, near).alias("close")).collect()
        assert [r.close for r in found[:-1]] == [any(abs(p - q) <= near for p in a for q in b) for a, b in rows[:-1]]
        assert found[-1].close == (near == 4)

"""Ranked search against scores computed for every document one by one."""

import math
import random
import re
from collections import Counter

import pytest

from heliograph.llm.search import build_index, search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, top):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    lengths = [c.total() for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        ranked = []
        for (doc_id, c), length in zip(counts, lengths):
            longer = 100 - 25 + 25 * length * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * longer))
                for t in words(text) if t in c
            )
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, r, None if null else d, -s) for r, (s, null, d) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, folder, shard_words=1_000_000, small=4096):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(3)
    build_index(frame, shard_words).write.parquet(folder)
    rows = search(spark.read.parquet(folder), spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int"), 20, small)
    return sorted((tuple(r) for r in rows.collect()), key=str)


# Small shards and intervals make the search split; large ones score all at once.
@pytest.mark.parametrize("shard_words, small", [(3000, 8), (1_000_000, 64), (1_000_000, 4096)])
def test_matches_every_score(spark, scratch_dir, shard_words, small):
    rng = random.Random(small)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "x1", "字"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60)))) for i in range(600)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)] + [(5, docs[5][1]), (None, docs[5][1]), (700, None), (701, " ,."), (702, "w1 " * 40_000)]
    rng.shuffle(docs)
    items = [(i, "-".join(rng.choices(vocabulary, k=rng.randrange(1, 30))).upper()) for i in range(25)]
    items += [(100, None), (101, ""), (102, "nowhere"), (103, docs[9][1]), (None, "w7 w7 w8")]
    assert found(spark, docs, items, f"{scratch_dir}/index", shard_words, small) == expected(docs, items, 20)


def test_odd_tables(spark, scratch_dir):
    assert found(spark, [], [(1, "a")], f"{scratch_dir}/a") == []
    assert found(spark, [(1, "a"), (2, "b"), (3, "b")], [], f"{scratch_dir}/b") == []
    # Repeated queries count once; other texts under the same id join the query.
    both = found(spark, [(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (1, "a"), (1, "b")], f"{scratch_dir}/c")
    assert both == expected([(1, "a"), (2, "b"), (3, "c")], [(1, "a b")], 20)

"""SimHash groups against fingerprints and pairs computed one by one."""

import random
import re
from itertools import combinations

import xxhash

from heliograph.llm.simhash import covering_masks, near_duplicates


def fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_three_positions():
    masks = covering_masks(3)
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(range(64), 3))


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    base = [[rng.choice("abcdefghijÉé") * rng.randrange(1, 4) for _ in range(150)] for _ in range(12)]
    texts = [None, "", " \t", "one", "One  two", "ONE TWO", "x y z " * 5000]
    for words in base:
        for _ in range(8):
            words = list(words)
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    docs = [(i * 5 % 997, t) for i, t in enumerate(texts)]
    prints = {d: fingerprint(t) for d, t in docs}
    group = {d: d for d in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    frame = spark.createDataFrame([(*d, "ignored") for d in docs], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(frame).collect()}
    assert found == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    assert len(set(group.values())) < len(group) - 10
    assert near_duplicates(frame.limit(0)).count() == 0
    assert near_duplicates(frame.limit(1).union(frame.limit(1))).count() == 2


def test_documents_without_ids(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (9, "e f g h"), (None, "e f g h"), (None, "x y z")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 0), (0, 9), (9, 9)]

"""Repeated passages against a direct comparison of all windows."""

import hashlib
import random
import re

from heliograph.llm.passages import without_repeats


def expected(docs, window):
    words = {d: re.findall(r"[^\x20\x09-\x0d]+", t or "") for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), d)
    out = {}
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - window + 1) if first[tuple(w[i : i + window])] < d for k in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up_documents():
    """Random texts of few words, with copies, shared passages and near copies, made up for the test."""
    rng = random.Random(5)
    text = lambda n: [rng.choice("a b c d é f g h".split()) for _ in range(n)]
    passage, page, docs = text(14), text(40), []
    for d in range(60):
        kind, words = d % 6, text(rng.randrange(0, 40))
        if kind == 1:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(4) : rng.randrange(9, 15)]
        elif kind == 2:
            words = list(page)
            words[rng.randrange(40)] = "changed"
        elif kind == 3:
            words = page
        docs.append((d * 7 % 60, rng.choice([" ", "\n", " \t"]).join(words)))
    return [*docs, (100, None), (101, ""), (102, "   "), (103, "a " * 300), (104, "a " * 200), (105, "x y " * 12)]


def test_matches_a_direct_comparison(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, anchor int")
    for window in (8, 10):
        assert {r[0]: tuple(r)[1:4] for r in without_repeats(frame, window).collect()} == expected(docs, window)


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a b c d e f g h i j"), (1, "a b c d e f g h i j")], "doc_id long, text string")
    assert [r.n_removed for r in without_repeats(frame, 8).collect()] == [0, 0]
    assert without_repeats(frame.limit(0), 8).count() == 0


def test_documents_without_an_id_keep_their_words(spark):
    text = "a b c d e f g h i j"
    frame = spark.createDataFrame([(None, text), (None, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(frame, 8).collect()) == [(0, 0), (0, 0), (1, 0), (2, 10)]

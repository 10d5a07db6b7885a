"""The network's gradient, and accuracy on held-out documents made up for the test."""

import os
import random
import zlib

import numpy as np

from heliograph.llm import recurrent
from heliograph.llm import toxicity as toxicity_module
from heliograph.llm.toxicity import labelled_sample, toxicity


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    table, windows, labels = rng.normal(size=(9, 3)), rng.integers(0, 10, (5, 7)), np.array([0, 1, 1, 0, 1.0])
    params = {k: v.astype(float) for k, v in recurrent.new_params(3, rng, 4).items()} | {"attend": rng.normal(size=8)}
    _, grad = recurrent.gradients(table, windows, labels, params, np.ones(5))
    for name, value in params.items():
        for at in list(np.ndindex(value.shape))[:8]:
            sides = []
            for change in (1e-5, -1e-5):
                moved = {k: v.copy() for k, v in params.items()}
                moved[name][at] += change
                sides.append(recurrent.gradients(table, windows, labels, moved, np.ones(5))[0])
            assert abs((sides[0] - sides[1]) / 2e-5 - grad[name][at]) < 1e-7


def test_learns_words_and_word_beginnings(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(700):
        text = rng.choices(words, k=rng.randrange(20, 300))
        if i % 5 == 0:
            for _ in range(4):
                text[rng.randrange(len(text))] = rng.choice(["zwurk", "zwurks", "Kwobbel" + rng.choice(words)])
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(i % 5 == 0)))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, " ", "x"), (1003, "fine " * 30000 + "zwurk zwurks zwurk", "x"), (1003, "again", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = toxicity(frame, known).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r.predicted == (r.doc_id % 5 == 0) for r in rows if r.held_out and r.doc_id < 700]
    assert np.mean(held) > 0.95
    assert not any(r.predicted for r in rows if r.doc_id in (1000, 1001, 1002))
    assert toxicity(frame.limit(3), known.limit(0)).count() == 3
    assert toxicity(frame.limit(0), known).count() == 0


def test_learns_from_the_end_of_long_texts(spark):
    text = "fine " * 30000 + "zwurk"
    docs = spark.createDataFrame([(i, text) for i in range(8)], "doc_id long, text string")
    texts, _, _ = labelled_sample(docs, docs.selectExpr("doc_id", "1 as toxic"))
    assert texts and set(texts) == {text}


def test_sample_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(toxicity_module, "SAMPLE_CHARS", 1000)
    docs = spark.createDataFrame([(i, "x" * 10) for i in range(300)] + [(1, "y"), (1, "x" * 10), (500, "z" * 11)], "doc_id long, text string")
    texts, labels, _ = labelled_sample(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert len(texts) == len(labels) and [(labels == c).sum() for c in (0, 1)] == [100, 100]
    assert set(texts) <= {"x" * 10}


def test_driver_does_not_learn(spark, monkeypatch):
    driver, train = os.getpid(), toxicity_module.train

    def elsewhere(texts, labels, share):
        assert os.getpid() != driver and len(texts) == len(labels) > 0
        return train(texts, labels, share)

    monkeypatch.setattr(toxicity_module, "train", elsewhere)
    docs = spark.createDataFrame([(i, "zwurk" if i % 2 else "fine") for i in range(40)], "doc_id long, text string")
    assert toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")).count() == 40

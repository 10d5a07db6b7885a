"""Stages of the corpus pipeline on documents without ids or with shared ones, made up for the test."""

import random

from corpus_pipeline import without_benchmark, without_near_duplicates


def test_documents_without_an_id_of_their_own(spark, scratch_dir):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(8)]
    a, b, c, d, e, f, g, h = texts
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, e), (9, e), (None, e), (10, f), (None, g), (7, h)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = lambda rows: sorted((r.doc_id or 0, r.text) for r in rows)
    kept = without_near_duplicates(spark, docs, scratch_dir)
    assert order(kept.collect()) == sorted([(0, a), (0, b), (7, c), (7, d), (8, e), (10, f), (0, g), (7, h)])
    spark.createDataFrame([("i", g), ("j", h)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert order(without_benchmark(spark, kept, scratch_dir).collect()) == sorted([(0, a), (0, b), (7, c), (7, d), (8, e), (10, f)])

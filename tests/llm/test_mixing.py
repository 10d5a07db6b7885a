"""Raked weights meet their targets, and samples follow them."""

from collections import Counter

from pyspark.sql import functions as F

from heliograph.llm.mixing import raked_in_memory, sampled


def test_sample_meets_all_targets(spark):
    rows = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") % 3 == 0, "web").when(F.col("id") % 3 == 1, "books").alias("source"),
        F.when(F.col("id") % 5 < 3, "en").otherwise("de").alias("lang"), F.when(F.col("id") % 7 < 2, "x").otherwise("y").alias("topic"), F.lit(1).alias("probability"),
    )
    wanted = {"source": {"web": 0.5, "books": 0.3, "unknown": 0.2}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"x": 0.4, "y": 0.6}}
    targets = {k: spark.createDataFrame(list(v.items()), f"{k} string, share double") for k, v in wanted.items()}
    found = sampled(rows, F.col("topic"), targets).select("doc_id", "mix.*").collect()
    assert len(found) == 20000 and max(r.probability for r in found) == 1
    kept = [r for r in found if r.kept]
    for margin, shares in wanted.items():
        chances = Counter()
        for r in found:
            chances[r[margin]] += r.probability
        for value, share in shares.items():
            assert abs(chances[value] / sum(chances.values()) - share) < 0.005
            assert abs(sum(r[margin] == value for r in kept) / len(kept) - share) < 0.03


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, None, None, None), (2, "", "s", "en"), (2, "", "s", "en"), (3, "w " * 50000, "s", None)], "doc_id long, text string, source string, lang string")
    assert sampled(frame).count() == 4
    assert sampled(frame.limit(0)).count() == 0


def test_stray_documents_do_not_set_the_scale(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 150).alias("text"),
        F.when(F.col("id") % 4 == 0, "books").otherwise("web").alias("source"), F.when(F.col("id") % 10 < 3, "de").otherwise("en").alias("lang"),
    )
    stray = spark.createDataFrame([(-1, "one", "new", "en"), (-2, "one", "books", "xx")], rows.schema)
    expected = lambda found: sum(r.probability for r in found if r.doc_id >= 0)
    before = expected(sampled(rows).select("doc_id", "mix.*").collect())
    found = sampled(rows.union(stray)).select("doc_id", "mix.*").collect()
    assert before > 3000 and abs(expected(found) - before) < 0.01 * before
    assert {(r.source, r.lang) for r in found if r.doc_id < 0} == {("new", "en"), ("books", "xx")}
    assert all(r.probability > 0 for r in found)


def test_topics_follow_the_words_of_a_text_not_its_length(spark):
    # Texts made up for the test.
    subjects = ["planet orbit telescope galaxy comet", "flour butter oven dough sugar", "striker goalkeeper penalty referee stadium"]
    rows = [(i, " ".join([subjects[i % 3]] * (1 + i % 40 * 10)), "web", "en") for i in range(240)]
    found = sampled(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).select("doc_id", "mix.topic").collect()
    topics = [{r.topic for r in found if r.doc_id % 3 == k} for k in range(3)]
    assert [len(t) for t in topics] == [1, 1, 1] and len(set.union(*topics)) == 3


def test_targets_are_met_where_topics_keep_to_one_language(spark):
    tokens = {("web", "en", "a"): 5000, ("books", "en", "a"): 900, ("web", "en", "b"): 300, ("web", "de", "c"): 700, ("books", "de", "c"): 60}
    cells = spark.createDataFrame([(*k, n) for k, n in tokens.items()], "source string, lang string, topic string, tokens long")
    fitted = raked_in_memory(cells, 0.5).collect()
    for margin, place in (("source", 0), ("lang", 1), ("topic", 2)):
        for value in {k[place] for k in tokens}:
            target = sum(n**0.5 for k, n in tokens.items() if k[place] == value) / sum(n**0.5 for n in tokens.values())
            assert abs(sum(r.weight for r in fitted if r[margin] == value) - target) < 0.002

"""Benchmark contamination by a positional inverted index of the training documents.

A benchmark item is searched as windows of consecutive words. For each window the index
stores where its two rarest words occur: a posting list of positions per word and
document. Shifting both lists by the words' places in the window and intersecting them
gives the starts at which the window may occur, which the document's own words confirm.
Everything is DataFrame functions; the documents are never paired with the items.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch, bound, node_of
from heliograph.sources.tables import table_path

WINDOW = 10
# After lower-casing, everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: only A-Z are lower-cased, characters beyond ASCII stay as they are."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows (``phrase``, an array of words) and the items (``item_ids``) that hold them."""
    windows = bound(words_of(F.col("text")), lambda w: F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))), lambda i: F.slice(w, i, size))))
    held = items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(windows).alias("phrase"))
    return held.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids")).withColumn("window_id", F.monotonically_increasing_id())


def with_rarest_words(windows: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``rare``: the two rarest words of each window over all documents, with their places.

    A window with a word that no document holds cannot occur and is left out.
    """
    placed = windows.select("window_id", F.posexplode("phrase").alias("place", "word"))
    known = scratch.keep(placed.select("word").distinct(), "item_words")
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("word")).join(known, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = scratch.keep(counts, "word_counts")
    ranked = placed.join(counts, "word", "left").groupBy("window_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place"))), 1, 2).alias("rare")
    )
    return windows.join(ranked.where("rare[0].n > 0"), "window_id").withColumn("rare", F.expr("if(size(rare) = 2, rare, array(rare[0], rare[0]))"))


def postings(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The positional index of ``words``: ``word``, ``doc_id`` and the ascending ``positions`` from 0."""
    placed = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "word"))
    return placed.join(words, "word").groupBy("word", "doc_id").agg(F.array_sort(F.collect_list("position")).alias("positions"))


def within(a: Column, b: Column, near: int) -> Column:
    """True if a position of ``a`` and one of ``b`` are at most ``near`` apart, in linear steps after a sort.

    The closest two positions of different lists are neighbours once both are sorted together.
    """
    both = F.sort_array(F.concat(F.transform(a, lambda p: p * 2), F.transform(b, lambda q: q * 2 + 1)))
    gaps = bound(both, lambda m: F.zip_with(m, F.slice(m, 2, F.size(m)), lambda p, q: (p % 2 != q % 2) & (F.shiftright(q, 1) - F.shiftright(p, 1) <= near)))
    return F.coalesce(F.array_contains(gaps, True), F.lit(False))


def candidates(windows: DataFrame, index: DataFrame, near: int) -> DataFrame:
    """Per document, the windows whose two rarest words occur in it close to each other.

    ``starts`` are where both stand as in the window; ``found`` holds a window each.
    Windows whose words are only within ``near`` words of each other have no starts.
    """
    first = windows.select("phrase", "item_ids", F.expr("rare[0].place").alias("place_a"), F.expr("rare[1].place").alias("place_b"), F.expr("rare[1].word").alias("word_b"), F.expr("rare[0].word").alias("word"))
    a = index.join(first, "word").withColumnRenamed("positions", "a").drop("word").withColumnRenamed("word_b", "word")
    both = a.join(index.withColumnRenamed("positions", "b"), ["word", "doc_id"])
    starts = F.array_intersect(F.transform("a", lambda p: p - F.col("place_a")), F.transform("b", lambda p: p - F.col("place_b")))
    met = both.select("doc_id", "phrase", "item_ids", starts.alias("starts"), within(F.col("a"), F.col("b"), near).alias("close")).where("close or size(starts) > 0")
    return met.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "item_ids", "starts")).alias("found"))


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, near: int = WINDOW) -> DataFrame:
    """Mark the words of each document that stand in an occurrence of a benchmark window.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``n_items`` (items with a window that occurs), ``items_sha256`` (of those
    item ids, sorted as text and joined by commas), ``contaminated``, and
    ``n_near_items`` (items of which two rare words stand within ``near`` words).
    Documents without an id are marked like any other. An item shorter than a window is one
    window; NULL and empty texts have no words; items without an id mark words but are not
    counted; an empty table of items marks nothing.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    docs = docs.select(F.col("doc_id").alias("own_id"), node_of(F.col("doc_id").cast("long"), F.col("text")).alias("doc_id"), "text")
    windows = scratch.keep(item_windows(items, size), "windows")
    windows = scratch.keep(with_rarest_words(windows, docs, scratch), "searches")
    rare = scratch.keep(windows.select(F.explode("rare.word").alias("word")).distinct(), "rare_words")
    index = scratch.keep(postings(docs, rare), "index")
    met = scratch.keep(candidates(windows, index, near), "candidates")

    def marked(words: Column) -> Column:
        true = F.filter(
            F.transform(F.coalesce("found", F.array().cast(met.schema["found"].dataType)), lambda f: F.struct(
                f["item_ids"].alias("item_ids"), F.size(f["phrase"]).alias("size"),
                F.filter(f["starts"], lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, F.size(f["phrase"])) == f["phrase"])).alias("starts"),
            )),
            lambda f: F.size(f["starts"]) > 0,
        )
        return F.struct(F.size(words).cast("long").alias("n_words"), true.alias("true"))

    read = docs.join(met, "doc_id", "left").select(F.col("own_id").alias("doc_id"), "found", bound(words_of(F.col("text")), marked).alias("m"))
    covered = F.array_distinct(F.flatten(F.transform("m.true", lambda f: F.flatten(F.transform(f["starts"], lambda s: F.sequence(s, s + f["size"] - 1))))))
    held = F.array_sort(F.array_distinct(F.flatten("m.true.item_ids")))
    near_items = F.coalesce(F.size(F.array_distinct(F.flatten("found.item_ids"))), F.lit(0))
    return read.select("doc_id", "m.n_words", F.size(covered).cast("long").alias("n_hit"), held.alias("held"), near_items.cast("long").alias("n_near_items")).select(
        "doc_id", "n_words", "n_hit", F.size("held").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "held"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near_items",
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of all ``documents`` by the items of ``benchmark``."""
    return contamination(spark.read.parquet(table_path(source_dir, "documents")), spark.read.parquet(table_path(source_dir, "benchmark")))

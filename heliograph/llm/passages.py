"""Remove passages that an earlier document already holds.

A window is a run of consecutive words of one document; a word goes when a window that
covers it also starts in a document with a smaller id. Whole windows are never shuffled
for all text. Each window has an anchor, the phrase of half its length with the least
hash in it, so equal windows have equal anchors and a run of neighbouring windows shares
one. Only runs whose anchor recurs in another document are looked at further:

1. runs with the same words are confirmed and get the first document that holds them;
2. where runs of one anchor differ, their windows are compiled into Aho-Corasick automata,
   one per shard of anchors, and the runs of all documents stream through them to locate
   every occurrence. A word is one symbol there, which keeps the automata small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch, runs, tiled
from heliograph.sources.tables import table_path

WINDOW = 50
PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
ROWS_PER_TILE = 2000
# First code point for words, above the surrogates, and how many there are.
FIRST_SYMBOL, SYMBOLS = 0xE000, 0x10FFFF - 0xE000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Borders of each text among all words, and a 64-bit hash of every word."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = lists.flatten()
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    borders = np.concatenate([[0], np.cumsum(full)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = words.filter(pa.array(full)).dictionary_encode()
    if not len(coded.dictionary):
        return borders, np.empty(0, np.uint64)
    distinct = coded.dictionary.cast(pa.large_binary())
    offsets = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64) + np.uint64(1)
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    power = np.cumprod(np.full(int(sizes.max()), PRIME))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    return borders, _mixed(np.add.reduceat(data * power[place], starts))[coded.indices.to_numpy()]


def anchored_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor hash."""
    size = window // 2
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), PRIME)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * power[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) - size, INVERSE)]))
    phrases = _mixed((sums[size:] - sums[:-size]) * back)
    views = np.lib.stride_tricks.sliding_window_view(phrases, window - size + 1)
    anchor = np.arange(len(views)) + views.argmin(axis=1)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return first, np.diff(np.append(first, len(views))), phrases[anchor[first]].view(np.int64)


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """All runs of all documents: ``doc_id``, ``text_key``, ``start``, ``n``, ``anchor``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                borders, words = word_hashes(some.column(2))
                found = [anchored_runs(words[a:b], window) for a, b in zip(borders[:-1], borders[1:])]
                row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                start, n, anchor = (np.concatenate([f[i] for f in found]) for i in range(3))
                yield pa.record_batch(
                    [some.column(0).take(pa.array(row)), some.column(1).take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(anchor)],
                    names=["doc_id", "text_key", "start", "n", "anchor"],
                )

    return docs.select("doc_id", "text_key", "text").mapInArrow(run, "doc_id long, text_key long, start int, n int, anchor long")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def described(docs: DataFrame) -> DataFrame:
    """Every document as if nothing was removed; the text stays only where it has recurring ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(t.as_py()) for t in batch.column(2)]
            text = pc.if_else(pc.is_valid(batch.column(3)), batch.column(2), pa.scalar(None, batch.column(2).type))
            columns = [batch.column(0), batch.column(1), pa.array([len(w) for w in words], pa.int64()), pa.array([_digest(w) for w in words], pa.string()), text, batch.column(3)]
            yield pa.record_batch(columns, names=["doc_id", "text_key", "n_words", "kept_sha256", "text", "runs"])

    return docs.select("doc_id", "text_key", "text", "runs").mapInArrow(
        run, "doc_id long, text_key long, n_words long, kept_sha256 string, text string, runs array<struct<start: int, n: int, anchor: long>>"
    )


def segments(touched: DataFrame, window: int) -> DataFrame:
    """The words of every recurring run, from its first window's start to its last one's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = _words(batch.column(2)[i].as_py())
                found = batch.column(3)[i].as_py()
                rows = {k: [r[k] for r in found] for k in ("start", "n", "anchor")}
                rows["words"] = [b" ".join(words[r["start"] : r["start"] + r["n"] + window - 1]) for r in found]
                rows |= {"doc_id": [batch.column(0)[i].as_py()] * len(found), "text_key": [batch.column(1)[i].as_py()] * len(found)}
                yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("start", pa.int32()), ("n", pa.int32()), ("anchor", pa.int64()), ("words", pa.binary()), ("doc_id", pa.int64()), ("text_key", pa.int64())]))

    found = touched.select("doc_id", "text_key", "text", "runs").mapInArrow(run, "start int, n int, anchor long, words binary, doc_id long, text_key long")
    return found.withColumn("words_key", F.xxhash64("words"))


def earlier_windows(passages: DataFrame, window: int) -> DataFrame:
    """Windows of ``passages`` that a different passage holds in an earlier document.

    Returns ``anchor``, ``words_key``, ``place`` of the window in the passage and ``earlier``,
    the smallest document id found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[pa.Table] = []
        for tile in runs(batches, ["anchor", "tile_a", "tile_b"]):
            shard.append(tile)
            if sum(t.num_rows for t in shard) >= ROWS_PER_TILE:
                yield located(pa.concat_tables(shard))
                shard = []
        if shard:
            yield located(pa.concat_tables(shard))

    def located(shard: pa.Table) -> pa.RecordBatch:
        symbol: dict[bytes, str] = {}
        texts = ["".join(symbol.setdefault(w, chr(FIRST_SYMBOL + len(symbol) % SYMBOLS)) for w in words.as_py().split(b" ")) for words in shard["words"]]
        first = shard["first_doc"].to_pylist()
        automaton = ahocorasick.Automaton()
        for i in sorted(range(len(texts)), key=first.__getitem__):
            for at in range(len(texts[i]) - window + 1):
                phrase = texts[i][at : at + window]
                if phrase not in automaton:
                    automaton.add_word(phrase, first[i])
        automaton.make_automaton()
        rows = [(i, end - window + 1, doc) for i, text in enumerate(texts) for end, doc in automaton.iter(text) if doc < first[i]]
        at = pa.array([r[0] for r in rows], pa.int64())
        columns = [shard["anchor"].combine_chunks().take(at), shard["words_key"].combine_chunks().take(at), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.int64())]
        return pa.record_batch([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], names=["anchor", "words_key", "place", "earlier"])

    found = tiled(passages, ["anchor"], "words_key", ROWS_PER_TILE).mapInArrow(run, "anchor long, words_key long, place int, earlier long")
    return found.groupBy("anchor", "words_key", "place").agg(F.min("earlier").alias("earlier"))


def cleaned(docs: DataFrame, window: int) -> DataFrame:
    """Take the words covered by ``gone`` windows out of each text and describe what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for n_words, sha, text, gone in zip(*(batch.column(i) for i in range(1, 5))):
                if not gone.is_valid:
                    out.append((0, sha.as_py(), None))
                    continue
                words = _words(text.as_py())
                edges = np.zeros(len(words) + 1, np.int64)
                for g in gone.as_py():
                    edges[g["start"]] += 1
                    edges[g["start"] + g["n"] + window - 1] -= 1
                kept = [w for w, c in zip(words, np.cumsum(edges)) if not c]
                out.append((len(words) - len(kept), _digest(kept), b" ".join(kept).decode()))
            removed, sha, text = zip(*out) if out else ((), (), ())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(sha, pa.string()), pa.array(text, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return docs.select("doc_id", "n_words", "kept_sha256", "text", "gone").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window that also starts in an earlier document.

    Returns per input row ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by a space) and ``kept_text`` (NULL where nothing was removed). Words are runs
    of anything but ASCII white space, compared as they are. NULL and empty texts have no
    words; texts shorter than a window keep all of theirs; rows with one ``doc_id`` never
    remove each other's words; documents without an id come in no order, so they neither lose
    words nor take any from others; an empty table gives no rows; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    found = scratch.keep(anchors(docs, window), "anchors")
    recurring = scratch.keep(found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor"), "recurring")
    key = ["doc_id", "text_key"]
    held = found.join(recurring, "anchor", "left_semi").groupBy(*key).agg(F.collect_set(F.struct("start", "n", "anchor")).alias("runs"))
    table = scratch.keep(described(docs.join(held, key, "left")), "described")
    scratch.drop("anchors")
    parts = segments(table.where("runs IS NOT NULL"), window)
    passages = scratch.keep(parts.groupBy("anchor", "words_key").agg(F.first("words").alias("words"), F.min("doc_id").alias("first_doc")), "passages")
    earlier = scratch.keep(earlier_windows(passages, window), "earlier")
    places = parts.select(*key, "start", "n", "anchor", "words_key").join(passages.select("anchor", "words_key", "first_doc"), ["anchor", "words_key"])
    whole = places.where("first_doc < doc_id").select(*key, "start", "n")
    single = places.where("first_doc = doc_id").join(earlier, ["anchor", "words_key"]).where("earlier < doc_id").select(*key, (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("n"))
    gone = whole.unionByName(single).groupBy(*key).agg(F.collect_set(F.struct("start", "n")).alias("gone"))
    return cleaned(table.drop("runs").join(gone, key, "left"), window)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` without passages of 50 words that an earlier document holds."""
    return without_repeats(spark.read.parquet(table_path(source_dir, "documents"))).drop("kept_text")

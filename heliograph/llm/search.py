"""Ranked lexical search over an inverted index, by best-first search on intervals of documents.

The index cuts the documents into shards of bounded size, each with a posting list for every
term. Sparse tables answer which posting of a list has the largest impact on the score within
any interval of documents, so their sum bounds the score of every document there. The search
takes the interval with the highest bound first, scores the document of largest impact, and
puts the intervals on both sides of it back; it ends when no bound reaches the best documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch
from heliograph.sources.tables import table_path

TOP = 20
# A shard ends with the document that brings its words to this number.
SHARD_WORDS = 1_000_000
# Queries that are searched together; each shard is read once for each such block.
BLOCK_QUERIES = 1_000
# Intervals with fewer postings than this are scored whole: bounding them costs more.
SMALL = 4_096

# ASCII letters in lower case; other ASCII characters but digits become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# The row of a shard that lists its documents has this term, which no text holds.
DOCUMENTS = b""

INDEX = "shard long, term binary, documents int, place array<int>, times array<int>, doc_id array<long>"
FIELDS = {"shard": pa.int64(), "term": pa.binary(), "documents": pa.int32(), "place": pa.list_(pa.int32()), "times": pa.list_(pa.int32()), "doc_id": pa.list_(pa.int64())}


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def shard_rows(shard: int, ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    """The posting lists of one shard, its documents numbered by falling priority: by id, NULL last."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    words = pa.array([w for i in order for w in texts[i]], pa.binary()).dictionary_encode()
    codes, places = words.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(order)), lengths)
    postings, times = np.unique(codes * len(order) + places, return_counts=True)
    starts = np.searchsorted(postings, np.arange(len(words.dictionary) + 1) * len(order))
    lists = np.concatenate([starts, [len(postings) + len(order)]]).astype(np.int32)
    values = {
        "shard": np.full(len(lists) - 1, shard),
        "term": pa.concat_arrays([words.dictionary, pa.array([DOCUMENTS], pa.binary())]),
        "documents": np.diff(lists),
        "place": pa.ListArray.from_arrays(lists, pa.array(np.concatenate([postings % len(order), np.arange(len(order))]).astype(np.int32))),
        "times": pa.ListArray.from_arrays(lists, pa.array(np.concatenate([times, lengths]).astype(np.int32))),
        "doc_id": pa.array([None] * (len(lists) - 2) + [[ids[i] for i in order]], FIELDS["doc_id"]),
    }
    return pa.RecordBatch.from_arrays([pa.array(v, FIELDS[k]) if isinstance(v, np.ndarray) else v for k, v in values.items()], list(values))


def build_index(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Posting lists of all terms of ``docs``: per shard and term the places of its documents and the times it occurs there.

    A further row of each shard, with an empty term, lists its documents: ``times`` holds their
    lengths and ``doc_id`` their ids. Shards need no shuffle. Their numbers hold for one
    evaluation, so write the index before reading it twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids, texts, words = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(terms(text.as_py()))
                words += len(texts[-1])
                if words >= shard_words:
                    yield shard_rows(shard, ids, texts)
                    shard, ids, texts, words = shard + 1, [], [], 0
        if ids:
            yield shard_rows(shard, ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, INDEX)


def asked_terms(queries: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and its ``times`` in the query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, term) for item, text in zip(batch.column(0).to_pylist(), batch.column(1)) for term in terms(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), pa.array([t for _, t in found], pa.binary())], ["item_id", "term"])

    distinct = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct()
    return distinct.mapInArrow(run, "item_id long, term binary").groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))


class Postings:
    """The posting lists of a shard, one behind the other, with a sparse table over all of them."""

    def __init__(self, places: list[np.ndarray], impacts: list[np.ndarray], documents: int):
        self.documents = documents
        self.place, self.impact = np.concatenate(places), np.concatenate(impacts)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in places])])
        self.first, self.last = bounds[:-1], bounds[1:]
        self.key = self.place + np.repeat(np.arange(len(places)), np.diff(bounds)) * documents
        # best[k][i] is the posting of largest impact among the 2^k postings from i on.
        self.best = [np.arange(len(self.place))]
        for k in range(int(max(len(p) for p in places)).bit_length() - 1):
            a, b = self.best[-1][: -(1 << k)], self.best[-1][1 << k :]
            self.best.append(np.where(self.impact[b] > self.impact[a], b, a))
        self.starts = np.concatenate([[0], np.cumsum([len(level) for level in self.best])])[:-1]
        self.best = np.concatenate(self.best)
        self.log = np.frexp(np.arange(1 + max(len(p) for p in places)))[1] - 1

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting of largest impact in each interval ``low`` to ``high`` of postings; none may be empty."""
        k = self.log[high - low]
        a, b = self.best[self.starts[k] + low], self.best[self.starts[k] + high - (1 << k)]
        return np.where(self.impact[b] > self.impact[a], b, a)

    def top(self, lists: np.ndarray, times: np.ndarray, wanted: int, small: int) -> list[tuple[int, int]]:
        """(score, place) of the ``wanted`` best documents; ``lists`` are the query's, ``times`` their weights.

        Intervals of fewer than ``small`` postings are scored whole.
        """
        found: list[tuple[int, int]] = []  # a heap of (score, -place): the worst comes first
        queue: list = []
        turn = 0

        def offer(score: int, place: int) -> None:
            if len(found) < wanted:
                heapq.heappush(found, (score, -place))
            elif (score, -place) > found[0]:
                heapq.heapreplace(found, (score, -place))

        def put(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            nonlocal turn
            some = high > low
            if some.any():
                rows, low, high = rows[some], low[some], high[some]
                peaks = self.largest(low, high)
                worth = times[rows] * self.impact[peaks]
                turn += 1
                heapq.heappush(queue, (-int(worth.sum()), turn, rows, low, high, int(self.place[peaks[worth.argmax()]])))

        put(np.arange(len(lists)), self.first[lists], self.last[lists])
        while queue:
            bound, _, rows, low, high, place = heapq.heappop(queue)
            if len(found) == wanted and -bound < found[0][0]:
                break
            sizes = high - low
            if sizes.sum() < small:
                postings = np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
                places = self.place[postings]
                base = places.min()
                # Whole numbers below 2^53, which doubles add exactly.
                scores = np.bincount(places - base, np.repeat(times[rows], sizes) * self.impact[postings])
                good = np.flatnonzero(scores >= max(1, found[0][0] if len(found) == wanted else 1))
                for i in good[np.argsort(-scores[good], kind="stable")[:wanted]]:
                    offer(int(scores[i]), int(i + base))
                continue
            at = np.clip(np.searchsorted(self.key, lists[rows] * self.documents + place), low, high)
            held = (at < high) & (self.place[np.minimum(at, high - 1)] == place)
            offer(int((times[rows[held]] * self.impact[at[held]]).sum()), place)
            put(rows, low, at)
            put(rows, at + held, high)
        return [(score, -place) for score, place in found if score > 0]


def search(index: DataFrame, queries: DataFrame, top: int = TOP, small: int = SMALL) -> DataFrame:
    """The ``top`` documents of a written ``index`` for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores by ascending id,
    NULL last. Frequent terms weigh less, and so do documents longer than the average. Queries
    that share an id are one query, of all their different texts. A query without terms, or whose
    terms no document holds, has no rows. Repeated documents have a rank each.
    """
    scratch = Scratch(index.sparkSession, "search")
    lengths = F.col("times")
    all_docs = index.where(F.col("term") == F.lit(DOCUMENTS)).agg(
        F.sum(F.size(F.filter(lengths, lambda n: n > 0)).cast("long")).alias("n"),
        F.sum(F.aggregate(lengths, F.lit(0).cast("long"), lambda a, n: a + n)).alias("words"),
    ).first()
    count, words = all_docs.n or 0, max(all_docs.words or 0, 1)

    asked = scratch.keep(asked_terms(queries), "asked")
    blocks = -(-asked.select("item_id").distinct().count() // BLOCK_QUERIES)
    by_term = asked.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))).alias("block"), "term").agg(F.collect_list(F.struct("item_id", "times")).alias("asked"))
    held = index.select("term", "documents").join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1)))
    by_term = by_term.join(held, "term").select("block", "term", "asked", weight.alias("weight"))
    documents = by_term.select("block").distinct().select("block", F.lit(DOCUMENTS).alias("term"), F.lit(None).cast(by_term.schema["asked"].dataType).alias("asked"), F.lit(0).cast("long").alias("weight"))
    by_term = scratch.keep(by_term.unionByName(documents), "terms")

    def run(shard: pa.Table) -> pa.Table:
        rows = shard.to_pydict()
        home = rows["term"].index(DOCUMENTS)
        lengths = np.array(rows["times"][home], np.int64)
        longer = 75 + 25 * lengths * count // words
        places, impacts, queries = [], [], {}
        for i, asked in enumerate(rows["asked"]):
            if i != home:
                place, times = np.array(rows["place"][i], np.int64), np.array(rows["times"][i], np.int64)
                for query in asked:
                    queries.setdefault(query["item_id"], []).append((len(places), query["times"]))
                places.append(place)
                impacts.append(rows["weight"][i] * (1_000_000_000 * times // (1000 * times + 12 * longer[place])))
        found = []
        if places:
            postings = Postings(places, impacts, len(lengths))
            for item, lists in queries.items():
                best = postings.top(*np.array(lists).T, top, small)
                found += [{"item_id": item, "doc_id": rows["doc_id"][home][place], "score": score} for score, place in best]
        return pa.Table.from_pylist(found, pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    # A fixed number of tasks: shards are small in bytes but long to search.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = index.drop("documents").join(by_term, "term").repartition(tasks, "block", "shard")
    best = shards.groupBy("block", "shard").applyInArrow(run, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that rank highest for each ``benchmark`` item."""
    index = Scratch(spark, "search-index").keep(build_index(spark.read.parquet(table_path(source_dir, "documents"))), "index")
    return search(index, spark.read.parquet(table_path(source_dir, "benchmark")))

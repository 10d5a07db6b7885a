"""Toxicity scores of whole documents from a recurrent network over overlapping windows.

Each word enters the network by what its characters and the word itself say: how much
more often its character n-grams (of 4, 6 and 8 bytes, with the word's start) and the word occur
in toxic than in other training documents. A bidirectional gated recurrent network with
attention pooling reads windows of words; every document is covered by overlapping
windows to its end, and its score is that of its worst window.

The model is fitted in one task from a bounded sample of labelled documents
(``SAMPLE_PER_CLASS``, ``SAMPLE_CHARS``), so that no text comes to the driver; scoring runs over
all documents on the executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliograph.llm.recurrent import Params, _sigmoid, fit, forward, new_params
from heliograph.sources.tables import table_path

WINDOW = 64
STRIDE = 32
# Bound of the training sample: labelled documents of each class, which are read whole.
SAMPLE_PER_CLASS = 1500
# Bound of the characters learned from in each class. No document may take over a hundredth of them.
SAMPLE_CHARS = 20_000_000
THRESHOLD = 0.3
GRAMS = (4, 6, 8)
BUCKETS = 1 << 18
# Documents that each count is mixed with, so that a few occurrences prove little.
PRIOR_DOCS = 2
# Windows scored together.
BATCH_WINDOWS = 2048
# Distinct words whose n-grams are looked up together.
BATCH_WORDS = 1 << 14
PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Evidence:
    """Log-odds of toxic documents by hashed word and by hashed character n-gram."""

    words: np.ndarray
    grams: np.ndarray


@dataclass(frozen=True)
class Model:
    evidence: Evidence
    params: Params


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text as numbers: borders per text, number of each word, distinct words."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = lists.flatten()
    # Splitting leaves empty strings at white space that begins or ends a text.
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    borders = np.concatenate([[0], np.cumsum(full)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = words.filter(pa.array(full)).dictionary_encode()
    return borders, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def _buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of distinct words: one per word; of each n-gram; and each n-gram's word."""
    marked = pc.binary_join_element_wise("", words.cast(pa.string()), " ").cast(pa.large_string())
    if isinstance(marked, pa.ChunkedArray):
        marked = marked.combine_chunks()
    offsets = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset : marked.offset + len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    starts = offsets[:-1] - offsets[0]
    owner = np.repeat(np.arange(len(starts)), np.diff(offsets))
    power = np.cumprod(np.full(int(np.diff(offsets).max()), PRIME))
    whole = np.add.reduceat((data + np.uint64(1)) * power[np.arange(len(data)) - starts[owner]], starts)
    grams, owners = [], []
    for n in GRAMS:
        if len(data) < n:
            continue
        code = np.zeros(len(data) - n + 1, np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + data[i : len(data) - n + 1 + i]
        inside = owner[: len(code)] == owner[n - 1 :]
        grams.append(code[inside] * PRIME >> np.uint64(46))
        owners.append(owner[: len(code)][inside])
    return whole * PRIME >> np.uint64(46), np.concatenate(grams or [np.empty(0, np.uint64)]), np.concatenate(owners or [np.empty(0, np.int64)])


def word_inputs(words: pa.Array, evidence: Evidence) -> np.ndarray:
    """The network's inputs of distinct words: the word's evidence and its n-grams' strongest and mean."""
    out = np.zeros((len(words), 3), np.float32)
    for at in range(0, len(words), BATCH_WORDS):
        some = out[at : at + BATCH_WORDS]
        whole, grams, owner = _buckets(words.slice(at, BATCH_WORDS))
        odds = evidence.grams[grams]
        np.maximum.at(some[:, 1], owner, odds)
        some[:, 0] = evidence.words[whole]
        some[:, 2] = np.bincount(owner, odds, len(some)) / np.maximum(np.bincount(owner, minlength=len(some)), 1)
    return out


def windows_of(borders: np.ndarray, numbers: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that cover every text to its end, and the text of each."""
    sizes = np.diff(borders)
    counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (borders[text] + nth * STRIDE).astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    padded = np.append(numbers, np.int32(padding))
    return np.where(at < borders[text + 1][:, None], padded[np.minimum(at, len(numbers))], padding), text


def _evidence(texts: list[str], labels: np.ndarray) -> Evidence:
    """Smoothed log-odds from document counts; a hash seen nowhere says nothing."""
    counts = np.zeros((2, 2, BUCKETS), np.float32)
    for text, label in zip(texts, labels):
        _, _, words = _words(pa.array([text], pa.string()))
        if len(words):
            whole, grams, _ = _buckets(words)
            counts[0, label, np.unique(whole)] += 1
            counts[1, label, np.unique(grams)] += 1
    docs = np.maximum(np.bincount(labels, minlength=2), 1)
    prior = PRIOR_DOCS * docs / docs.sum()
    odds = np.log((counts[:, 1] + prior[1]) / docs[1]) - np.log((counts[:, 0] + prior[0]) / docs[0])
    return Evidence(*(odds / 2).astype(np.float32))


def _calibrated(params: Params, logits: np.ndarray, labels: np.ndarray, share: float) -> Params:
    """Scale and shift the output so that a score is the chance of the label where ``share`` are toxic."""
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    inputs, fitted = np.stack([logits, np.ones_like(logits)], axis=1).astype(float), np.array([1.0, 0.0])
    for _ in range(25):
        chance = _sigmoid(np.clip(inputs @ fitted, -30, 30))
        slope = inputs.T @ (weight * (chance - labels)) + 0.1 * (fitted - [1, 0])
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        fitted -= np.clip(np.linalg.solve(curve, slope), -1, 1)
    scale = max(fitted[0], 0.05)
    return params | {"out": (params["out"] * scale).astype(np.float32), "bias": (params["bias"] * scale + fitted[1]).astype(np.float32)}


def train(texts: list[str], labels: np.ndarray, share: float | None = None, seed: int = 17) -> Model:
    """Fit the network to labelled texts; ``share`` is the toxic share where they come from.

    Evidence for a text's words always comes from the other half of the sample, so the
    network learns how far to trust it. A document is represented by its worst window,
    chosen by evidence first and by the network itself later.
    """
    rng = np.random.default_rng(seed)
    params = new_params(3, rng)
    evidence = _evidence(texts, labels)
    if len(set(labels.tolist())) < 2:
        params["out"][:] = 0
        return Model(evidence, params | {"bias": np.array([4.0 if len(labels) and labels[0] else -4.0], np.float32)})
    half = rng.permutation(len(texts)) % 2
    tables, windows, owners, shift = [], [], [], 0
    parts = []
    for side in (0, 1):
        rows = np.flatnonzero(half == side)
        other = np.flatnonzero(half != side)
        known = _evidence([texts[i] for i in other], labels[other])
        borders, numbers, words = _words(pa.array([texts[i] for i in rows], pa.string()))
        found, owner = windows_of(borders, numbers, -1)
        parts.append((word_inputs(words, known), found, rows[owner]))
    for table, found, owner in parts:
        windows.append(np.where(found < 0, -1, found + shift))
        tables.append(table)
        owners.append(owner)
        shift += len(table)
    table, all_windows, owner = np.vstack(tables), np.vstack(windows), np.concatenate(owners)
    all_windows = np.where(all_windows < 0, len(table), all_windows).astype(np.int32)
    strength = np.append(table[:, 0] + table[:, 1], 0)
    worst = np.sort(strength[all_windows], axis=1)[:, -3:].sum(axis=1)
    for steps in (120, 80, 80):
        order = np.lexsort((-worst, owner))
        chosen = order[np.unique(owner[order], return_index=True)[1]]
        params = fit(table, all_windows[chosen], labels[owner[chosen]].astype(np.float32), params, rng, steps)
        worst = _logits(table, all_windows, params)
    highest = np.full(len(labels), -np.inf)
    np.maximum.at(highest, owner, worst)
    return Model(evidence, _calibrated(params, highest, labels, labels.mean() if share is None else share))


def _logits(table: np.ndarray, windows: np.ndarray, params: Params) -> np.ndarray:
    return np.concatenate([forward(table, windows[i : i + BATCH_WINDOWS], params) for i in range(0, len(windows), BATCH_WINDOWS)])


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Scores from 0 to 1 of whole texts; 0 for NULL and blank texts, which say nothing."""
    if not len(texts):
        return np.empty(0)
    borders, numbers, words = _words(texts)
    table = word_inputs(words, model.evidence)
    windows, text = windows_of(borders, numbers, len(table))
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, text, _logits(table, windows, model.params))
    return np.where(np.diff(borders) > 0, _sigmoid(worst), 0.0)


def held_out() -> F.Column:
    """True for the quarter of document ids that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def sample_of(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float | None]:
    """Documents to learn from (``doc_id``, ``toxic``, whole ``text``), and the toxic share of all labels.

    Takes up to ``SAMPLE_PER_CLASS`` documents of each class by hash of their id, as far as
    they fit into ``SAMPLE_CHARS``; of rows that share an id, one.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(~held_out())
    ranked = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ranked.where("toxic = 1").limit(SAMPLE_PER_CLASS).unionAll(ranked.where("toxic = 0").limit(SAMPLE_PER_CLASS))
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS // 100).join(F.broadcast(chosen), "doc_id")
    before = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    one = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).withColumn("chars", F.sum(F.length("text")).over(before))
    return one.where(F.col("chars") <= SAMPLE_CHARS).select("doc_id", "toxic", "text"), known.agg(F.avg("toxic")).first()[0]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray, float | None]:
    """The texts and labels of :func:`sample_of` as :func:`train` takes them, to look at or to learn from elsewhere."""
    sample, share = sample_of(docs, labels)
    rows = sorted(sample.collect())
    return [r.text for r in rows], np.array([r.toxic for r in rows], dtype=np.int64), share


def learned(docs: DataFrame, labels: DataFrame) -> Model:
    """The model of the labelled documents, fitted by a task; only the model, of a fixed size, is sent back."""
    sample, share = sample_of(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            toxic += batch.column(0).to_pylist()
            texts += batch.column(1).to_pylist()
        yield pa.record_batch([pa.array([pickle.dumps(train(texts, np.array(toxic, dtype=np.int64), share))])], names=["model"])

    # In a fixed order, as the network's first steps depend on it.
    rows = sample.repartition(1).sortWithinPartitions("doc_id", "toxic").select("toxic", "text")
    found = rows.mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else train([], np.empty(0, np.int64), share)


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document, having learned from the labelled ones that are not held out.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on). Only texts and labels are learned from, and only texts are scored. NULL and
    blank texts score 0; repeated rows are scored alike; an empty table gives no
    rows; without labels of both classes every text gets the same score.
    """
    model = learned(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                yield pa.record_batch([some.column(0), pa.array(score_texts(some.column(1), model), pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    return toxicity(spark.read.parquet(table_path(source_dir, "documents")), spark.read.parquet(table_path(source_dir, "labels")))

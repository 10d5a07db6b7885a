"""Token ids of documents in compressed binary blocks with short-document access.

Documents are encoded in ascending ``doc_id`` order. A document's ids are serialized as
little-endian integers of the vocabulary's width and compressed alone, with a zstandard
dictionary trained on such arrays, so that reading one short document decompresses only
that document. About a megabyte of compressed documents forms a block: a row holding the
bytes, the dictionary's SHA-256 and an index of (doc_id, offset, length, tokens). The
dictionary is written beside the blocks, so that the folder alone is enough to read them.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliograph.llm.graph import Scratch
from heliograph.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
# Bounds of the sample that the dictionary is trained on: documents, and ids of each.
SAMPLE_DOCS = 1000
SAMPLE_IDS = 4096
# Words whose ids an encoder remembers before it starts anew.
CACHED_WORDS = 600_000

BLOCK = (
    "part int, first_token long, first_doc_id long, last_doc_id long, id_bytes int, dictionary_sha256 string, "
    "payload binary, index array<struct<doc_id: long, offset: int, length: int, n_tokens: long>>"
)
# Byte-level vocabularies write bytes as signs: printable ones as themselves, the others from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
_ENCODERS: dict[str, "Encoder"] = {}


class Known(dict):
    """Ids by word; a missing word is encoded and remembered when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class Encoder:
    """Encodes texts to serialized ids with a vocabulary file of the tokenizers library.

    Where the vocabulary drops white space, a text's ids are those of its words one
    after the other, so each distinct word is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(f"<{self.code}")
        self.known = Known(self._encode_word)
        self.by_word = self._ids(" \n") == [] and self._ids("Ab, cd\nef") == self._ids("Ab,") + self._ids("cd") + self._ids("ef")
        # Letters can go straight to the merges where the vocabulary lower-cases them and splits marks off.
        self.merges = self.tokenizer.model
        self.by_letters = self.by_word and self.tokenizer.normalizer is not None and all(
            self._ids(word + ",.") == np.frombuffer(self._letters(word) or b"", self.dtype).tolist() + self._ids(",.") for word in ("Straightforward", "Éclair", "Ñandú", "Großmütig", "Слово")
        )

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """The encoder of this process, kept while the worker lives."""
        if path not in _ENCODERS:
            _ENCODERS[path] = cls(path)
        return _ENCODERS[path]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _serialized(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def _letters(self, word: str) -> bytes | None:
        """The ids of a run of letters, which such a vocabulary never splits before merging.

        None if normalizing turns some letter into a letter and a mark: the mark would go with
        the punctuation after it.
        """
        text = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
        if not text.isascii():
            if not text.isalpha():
                return None
            text = text.encode().decode("latin-1").translate(BYTE_SIGNS)
        return self._serialized([t.id for t in self.merges.tokenize(text)])

    def _encode_word(self, word: str) -> bytes:
        """The ids of one word: of its letters and the marks after them, or of the whole."""
        letters = word.rstrip(",.;:!?")
        if self.by_letters and letters.isalpha():
            ids = self._letters(letters) if letters == word or not letters.isascii() else self.known[letters]
            if ids is not None:
                return ids if letters == word else ids + self.known[word[len(letters) :]]
        return self._serialized(self._ids(word))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The serialized ids of each text."""
        for text in texts:
            # str.split() also cuts at these four control characters, which are not white space to a vocabulary.
            if not self.by_word or any(c in text for c in "\x1c\x1d\x1e\x1f"):
                yield self._serialized(self._ids(text))
                continue
            words = text.split()
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            yield b"".join(map(self.known.__getitem__, words))


def _compressor(dictionary: bytes, cls=zstandard.ZstdCompressor):
    return cls(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else cls()


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A shared dictionary from a bounded sample: ``SAMPLE_DOCS`` documents by hash of their id.

    Only the dictionary rests on the sample. Returns no bytes when there is too little to train on.
    """
    sample = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    encoder = Encoder.of(vocabulary)
    cut = SAMPLE_IDS * encoder.dtype.itemsize
    rows = sample.select(F.substring(F.coalesce("text", F.lit("")), 1, 8 * SAMPLE_IDS).alias("text")).toLocalIterator()
    samples = [ids[:cut] for ids in encoder.encode([r.text for r in rows]) if ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_corpus(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the token blocks of ``docs`` to ``path``/blocks and their dictionary to ``path``/dictionary."""
    dictionary = train_dictionary(docs, vocabulary)
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    write_blocks(docs, f"{path}/blocks", dictionary, vocabulary)


def read_corpus(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read the documents that :func:`write_corpus` wrote to ``path``; see :func:`read_documents`."""
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)
    return read_documents(spark.read.schema(BLOCK).parquet(f"{path}/blocks"), dictionary, doc_ids)


def write_blocks(docs: DataFrame, path: str, dictionary: bytes, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every document with ``end_id`` appended and write the blocks to ``path``."""
    sha = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(vocabulary)
        end = np.array([end_id], encoder.dtype).tobytes()
        compress = _compressor(dictionary).compress
        part, first, total, size, frames, index = None, 0, 0, 0, [], []

        def block() -> pa.RecordBatch:
            row = {
                "part": part, "first_token": first, "first_doc_id": index[0]["doc_id"], "last_doc_id": index[-1]["doc_id"],
                "id_bytes": encoder.dtype.itemsize, "dictionary_sha256": sha, "payload": b"".join(frames), "index": index,
            }
            return pa.RecordBatch.from_pylist([row], schema=SCHEMA)

        for batch in batches:
            part = batch.column(0)[0].as_py() if batch.num_rows else part
            for doc_id, ids in zip(batch.column(1).to_pylist(), encoder.encode([t.as_py() or "" for t in batch.column(2)])):
                frame = compress(ids + end)
                tokens = len(ids) // encoder.dtype.itemsize + 1
                index.append({"doc_id": doc_id, "offset": size, "length": len(frame), "n_tokens": tokens})
                frames.append(frame)
                size, total = size + len(frame), total + tokens
                if size >= BLOCK_BYTES:
                    yield block()
                    first, size, frames, index = total, 0, [], []
        if index:
            yield block()

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(run, BLOCK).write.parquet(path)


SCHEMA = pa.schema([
    ("part", pa.int32()), ("first_token", pa.int64()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64()),
    ("id_bytes", pa.int32()), ("dictionary_sha256", pa.string()), ("payload", pa.binary()),
    ("index", pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32()), ("length", pa.int32()), ("n_tokens", pa.int64())]))),
])


def read_documents(blocks: DataFrame, dictionary: bytes, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back: ``doc_id``, ``part``, ``first_token`` (within the part), ``n_tokens``, ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers. With ``doc_ids``, only
    blocks whose id range holds one of them are read, and only their documents decompressed.
    A block written with another dictionary is refused.
    """
    sha = hashlib.sha256(dictionary).hexdigest()
    wanted = set(doc_ids) if doc_ids is not None else None
    if wanted is not None:
        ranges = [(F.col("first_doc_id") <= d) & (F.col("last_doc_id") >= d) for d in sorted(wanted)]
        blocks = blocks.where(F.array_contains(F.array(*ranges), True)) if ranges else blocks.limit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = _compressor(dictionary, zstandard.ZstdDecompressor).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, width, used, payload, index = (c[row].as_py() for c in batch.columns)
                if used != sha:
                    raise ValueError("these blocks were written with another dictionary")
                out = {"doc_id": [], "part": [], "first_token": [], "n_tokens": [], "ids": []}
                for e in index:
                    if wanted is None or e["doc_id"] in wanted:
                        ids = decompress(payload[e["offset"] : e["offset"] + e["length"]])
                        for k, v in (("doc_id", e["doc_id"]), ("part", part), ("first_token", first), ("n_tokens", e["n_tokens"])):
                            out[k].append(v)
                        out["ids"].append(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())
                    first += e["n_tokens"]
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]))

    columns = ["part", "first_token", "id_bytes", "dictionary_sha256", "payload", "index"]
    return blocks.select(*columns).mapInArrow(run, "doc_id long, part int, first_token long, n_tokens long, ids binary")


def token_digest(docs: DataFrame, vocabulary: str | None = None, path: str | None = None) -> DataFrame:
    """Write the tokens of ``docs`` to ``path`` and describe each document as read back from there.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers).
    A NULL or empty text has only the end id; rows that repeat a ``doc_id`` are kept, in the
    order of their texts, those without one first; an empty table gives no rows; other columns are
    ignored. Without ``path`` the files lie in a new folder below the shared checkpoint folder.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark = docs.sparkSession
    scratch = Scratch(spark, "tokens")
    path = path or f"{scratch.root}/corpus"
    write_corpus(docs, path, vocabulary)
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # One row per part: the parts are in doc_id order, so their running sum places each one.
    sizes = blocks.select("part", F.aggregate("index", F.lit(0).cast("long"), lambda n, e: n + e["n_tokens"]).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = scratch.keep(sizes.select("part", F.expr("coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("before")), "parts")
    read = read_corpus(spark, path).select("doc_id", "part", "first_token", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return read.join(before, "part").select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")


def token_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token blocks of all ``documents``, written and read back."""
    return token_digest(spark.read.parquet(table_path(source_dir, "documents")))

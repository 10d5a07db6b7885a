"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's fingerprint has 64 bits; bit i is 1 when it is 1 in over half of the
hashes of the document's word shingles. Two documents link when their fingerprints
differ in at most ``radius`` bits.

Links are found without comparing all pairs and without missing any: each bit position
gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector v defines a mask
of the positions whose vector has an odd product with v. The vectors of any ``radius``
positions leave some v orthogonal to all of them, so two fingerprints within the radius
are equal under that v's mask and meet in that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch, components, id_of, merge, node_of, runs, tiled
from heliograph.sources.tables import table_path

BITS = 64
SEED = 42
# Shingles turned into bits at a time, so that a very long text needs no more memory.
CHUNK = 1 << 15
ROWS_PER_TILE = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks that cover every set of ``radius`` positions."""
    vectors = range(1, 2 ** (radius + 1))
    position = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (position[i] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links (``src``, ``dst``) that join all ``classes`` within ``radius`` bits.

    ``classes`` has one row per distinct ``fingerprint`` with a ``node`` id. Of the links
    inside one tile only a star per connected group is returned, which keeps the
    connectivity and at most one row per member.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("hash_table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket")) for i, m in enumerate(covering_masks(radius))])
    keyed = classes.select("node", "fingerprint", F.explode(tables).alias("t")).select("node", "fingerprint", "t.*")
    group = ["hash_table", "bucket"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, [*group, "tile_a", "tile_b"]):
            if tile.num_rows < 2:
                continue
            node = tile["node"].to_numpy()
            prints = tile["fingerprint"].to_numpy().view(np.uint64)
            root = np.arange(len(node))
            for i in range(0, len(node), 256):
                a, b = np.nonzero(np.bitwise_count(prints[i : i + 256, None] ^ prints) <= radius)
                merge(root, a + i, b)
            away = root != np.arange(len(node))
            if away.any():
                yield pa.record_batch([pa.array(node[away]), pa.array(node[root[away]])], names=["src", "dst"])

    return tiled(keyed, group, "fingerprint", ROWS_PER_TILE).mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes any table with ``doc_id`` and ``text`` and returns a row per input row:
    ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable. A NULL, empty or blank text has fingerprint zero and
    links like any other; fewer words than a shingle count as one shingle; equal texts
    always share a component; an empty table gives no rows; other columns are ignored.
    Documents without an id join groups too; a group where none has one has no component id.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(fingerprints(docs, shingle_words), "fingerprints")
    classes = scratch.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).select("fingerprint", node_of(F.col("least"), F.col("fingerprint")).alias("node")), "classes")
    groups = components(fingerprint_links(classes, radius), scratch)
    named = classes.join(groups, "node", "left").select("fingerprint", id_of(F.coalesce("component", "node")).alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: 3-word shingles, 3 differing bits."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))

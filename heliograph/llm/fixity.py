"""Fixity of web archives: find damaged records by comparing hash trees of two replicas.

Pages are stored as WARC response records, one after the other in archive files. A tree
per file hashes its records into ordered offset ranges, and the ranges into ever larger
ones up to the whole file. Two replicas are compared from the top: only ranges whose hashes
differ are opened, so equal files cost one comparison each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch

RECORDS_PER_FILE = 1000
# Bytes of the smallest offset range, and how many ranges form the next larger one.
RANGE_BYTES = 1 << 16
FANOUT = 16
LEVELS = 4


def warc_record(url: Column, page_id: Column, html: Column) -> Column:
    """A WARC response record of a page, headers and all."""
    body = F.coalesce(html, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), page_id.cast("string"), F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n"))


def archived(pages: DataFrame) -> DataFrame:
    """Lay out pages as records: ``file``, ``offset``, ``length`` and the ``record`` itself.

    A file holds the pages of one range of ids, so its size is bounded. NULL urls and pages
    are empty; repeated pages are stored one after the other.
    """
    records = pages.select("page_id", warc_record(F.col("url"), F.col("page_id"), F.col("html")).alias("record"))
    sized = records.select(F.floor(F.col("page_id") / RECORDS_PER_FILE).alias("file"), "page_id", F.octet_length("record").cast("long").alias("length"), "record")
    return sized.withColumn("offset", F.expr("coalesce(sum(length) OVER (PARTITION BY file ORDER BY page_id, record ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"))


def digests(records: DataFrame) -> DataFrame:
    """The leaves of the tree: place, length and SHA-256 of every record."""
    return records.select("file", "offset", "length", F.sha2("record", 256).alias("hash"))


def _level(below: DataFrame, place: Column) -> DataFrame:
    """Hash the entries of each range in their order."""
    entries = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    return below.groupBy("file", place.alias("offset")).agg(F.sha2(F.array_join(F.transform(entries, lambda e: F.concat_ws(":", e["offset"], e["hash"])), ","), 256).alias("hash"))


def tree(leaves: DataFrame) -> list[DataFrame]:
    """Levels of ranges from the smallest to whole files; ``offset`` numbers a level's ranges."""
    levels = [_level(leaves.select("file", "offset", F.concat_ws("/", "length", "hash").alias("hash")), F.floor(F.col("offset") / RANGE_BYTES))]
    for _ in range(LEVELS - 2):
        levels.append(_level(levels[-1], F.floor(F.col("offset") / FANOUT)))
    return [*levels, _level(levels[-1], F.lit(0).cast("long"))]


def damaged(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given as ``file``, ``offset``, ``length``, ``record``.

    Returns ``file``, ``offset``, ``length`` and ``state``: "changed", or "missing" from the
    second replica, or "extra" in it. Equal replicas, and two empty ones, give no rows; a NULL
    record counts as one without content; copies of a record at one place count once.
    """
    scratch = Scratch(first.sparkSession, "fixity")
    leaves = [scratch.keep(digests(side).fillna({"hash": ""}).distinct(), f"digests-{i}") for i, side in enumerate((first, second))]
    trees = [[scratch.keep(level, f"level-{i}-{n}") for n, level in enumerate(tree(side))] for i, side in enumerate(leaves)]
    step = None
    for n in range(LEVELS - 1, -1, -1):
        a, b = (t[n] for t in trees)
        if step is not None:
            # The smallest ranges are numbered by themselves, so the parent's number is theirs over the fanout.
            parent = F.lit(0).cast("long") if n == LEVELS - 2 else F.floor(F.col("offset") / FANOUT)
            a, b = (side.withColumn("parent", parent).join(step, ["file", "parent"], "left_semi").drop("parent") for side in (a, b))
        apart = a.withColumnRenamed("hash", "a").join(b.withColumnRenamed("hash", "b"), ["file", "offset"], "full").where("NOT a <=> b")
        step = scratch.keep(apart.select("file", F.col("offset").alias("parent")), f"apart-{n}")
    a, b = (side.withColumn("parent", F.floor(F.col("offset") / RANGE_BYTES)).join(step, ["file", "parent"], "left_semi").drop("parent") for side in leaves)
    both = a.withColumnRenamed("hash", "a").join(b.withColumnRenamed("hash", "b"), ["file", "offset", "length"], "full").where("NOT a <=> b")
    state = F.when(F.col("a").isNull(), "extra").when(F.col("b").isNull(), "missing").otherwise("changed")
    return both.select("file", "offset", "length", state.alias("state"))

"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept. Its result is written as
Parquet below the shared checkpoint folder and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.contamination import contamination
from heliograph.llm.graph import Scratch
from heliograph.llm.mixing import sampled
from heliograph.llm.simhash import near_duplicates
from heliograph.llm.tokens import token_digest
from heliograph.llm.toxicity import toxicity
from heliograph.sources.tables import table_path


def identified(docs: DataFrame) -> DataFrame:
    """Add ``_row``, an id that only rows with the same ``doc_id`` and text share.

    It is the ``doc_id``, unless that is NULL or stands for different texts. Such documents get a
    hash of both from 2^62 on, so that of near duplicates one with an id of its own is kept.
    """
    hashed = docs.withColumn("_hash", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62)))
    shared = hashed.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_key")).agg(F.min("_hash").alias("a"), F.max("_hash").alias("b")).where("a != b")
    shared = Scratch(docs.sparkSession, "shared-ids").keep(shared.select("_key", F.lit(True).alias("_shared")), "ids")
    own = F.col("doc_id").cast("long")
    keyed = hashed.withColumn("_key", F.coalesce(own, "_hash")).join(shared, "_key", "left")
    return keyed.select(*docs.columns, F.when(own.isNull() | F.col("_shared"), F.col("_hash")).otherwise(own).alias("_row"))


def by_row(rows: DataFrame) -> DataFrame:
    """The identified ``rows`` as documents whose ``doc_id`` is ``_row``."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Drop the identified ``rows`` whose ``_row`` is a ``doc_id`` of ``found``."""
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti")


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents predicted toxic."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    rows = identified(docs)
    return without(rows, toxicity(by_row(rows), labels).where("predicted = 1")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id, and one of repeated rows.

    Documents without an id, or with one that stands for different texts too, are kept unless
    they are near duplicates.
    """
    rows = identified(docs)
    copies = near_duplicates(by_row(rows)).where("doc_id != component_id")
    return without(rows, copies).dropDuplicates(["_row"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(table_path(source_dir, "benchmark"))
    rows = identified(docs)
    return without(rows, contamination(by_row(rows), items).where("contaminated")).select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample the documents to the target weights of sources, languages and topics."""
    return sampled(docs).where("mix.kept").select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the documents as token blocks; returns each one's place, size and checksum."""
    return token_digest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark contamination", without_benchmark),
    ("source mixture", mixture),
    ("token output", token_output),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, source_dir), f"stage-{number}")
    return docs

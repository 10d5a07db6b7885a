"""Mix training sources to target weights by iterative proportional fitting.

Token counts are summed per cell of (source, language, topic). Raking scales the cells
until their sums meet a target share for every source, every language and every topic at
once. A cell's raked weight over its tokens gives the chance at which each of its
documents is sampled, so the sample has the target mixture in expectation.

Topics are learned from the texts unless the table names them.

Without given targets, rare sources, languages and topics count as one value while raking,
so that a few stray documents do not lower the chance of all others.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch
from heliograph.llm.topics import with_topics
from heliograph.sources.tables import table_path

MARGINS = ("source", "lang", "topic")
# Targets: a value's share is that of its cells' tokens to this power, which lifts the small ones.
# As all margins are sums of the same cells, weights that meet them all exist, also where a
# topic is found in one language only.
TEMPER = 0.9
# Values with less than this share of all tokens are raked as one. Cells with the highest
# rates are kept whole until they hold this share; the next rate sets the scale.
LEAST_SHARE = 0.01
TOLERANCE = 1e-3
MAX_SWEEPS = 30
SEED = 11


def common_names(cells: DataFrame, margin: str) -> DataFrame:
    """The name (``_margin``) under which each value of a margin is raked.

    Values below ``LEAST_SHARE`` of the tokens share the name of the largest of them. If they
    stay below it together, they join the smallest of the other values.
    """
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("n"))
    least = LEAST_SHARE * (sums.agg(F.sum("n")).first()[0] or 0)
    rare, value = F.col("n") < least, F.struct("n", F.col(margin).alias("name"))
    together, largest, following = sums.agg(F.sum(F.when(rare, F.col("n"))), F.max(F.when(rare, value)), F.min(F.when(~rare, value))).first()
    if together is None:
        return sums.select(margin, F.col(margin).alias(f"_{margin}"))
    last = largest if together >= least else following
    common = (F.col("n") < last["n"]) | (F.col("n") == last["n"]) & (F.col(margin) <= last["name"])
    return sums.select(margin, F.when(common, F.lit(last["name"])).otherwise(F.col(margin)).alias(f"_{margin}"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], scratch: Scratch) -> DataFrame:
    """Fit ``weight`` of ``cells`` so that its sums meet the ``share`` of every margin's values.

    ``cells`` has one row per combination with its ``tokens``; each target has the margin's
    column and ``share``. Values without a target get no weight. Sweeps go on until no
    margin is off by over ``TOLERANCE`` of the whole, or ``MAX_SWEEPS`` are done, as targets
    that no weights can meet never settle.
    """
    shares = {}
    for margin, target in targets.items():
        whole = target.join(cells.select(margin).distinct(), margin, "left_semi")
        total = whole.agg(F.sum("share")).first()[0] or 1.0
        shares[margin] = scratch.keep(whole.select(margin, (F.col("share") / total).alias("share")), f"share_{margin}")
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for sweep in range(MAX_SWEEPS):
        off = F.lit(0.0)
        for margin, share in shares.items():
            scale = fitted.groupBy(margin).agg(F.sum("weight").alias("_sum")).join(share, margin).select(margin, (F.col("share") / F.col("_sum")).alias("_scale"), F.abs(F.col("share") - F.col("_sum")).alias("_off"))
            fitted = fitted.join(scale, margin).withColumn("weight", F.col("weight") * F.col("_scale")).withColumn(f"_off_{margin}", F.col("_off")).drop("_scale", "_off")
            off = F.greatest(off, F.col(f"_off_{margin}"))
        fitted = scratch.keep(fitted.withColumn("_worst", off).select(*cells.columns, "weight", "_worst"), f"sweep_{sweep}")
        worst = fitted.agg(F.max("_worst")).first()[0]
        fitted = fitted.drop("_worst")
        if worst is None or worst < TOLERANCE:
            break
    return fitted


def raked_in_memory(cells: DataFrame, power: float = TEMPER) -> DataFrame:
    """Rake ``cells`` to tempered targets of every margin; adds ``weight``.

    For cells of common names only: no margin has more than about ``1 / LEAST_SHARE`` of them,
    however large the corpus is, so the table is raked here instead of in a job per sweep.
    """
    rows = [r.asDict() for r in cells.collect()]
    shares = {}
    for margin in MARGINS:
        sums: dict[str, float] = defaultdict(float)
        for r in rows:
            sums[r[margin]] += r["tokens"] ** power
        whole = sum(sums.values())
        shares[margin] = {value: n / whole for value, n in sums.items()}
    for r in rows:
        r["weight"] = float(r["tokens"])
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for margin, share in shares.items():
            sums = defaultdict(float)
            for r in rows:
                sums[r[margin]] += r["weight"]
            worst = max([worst, *(abs(share[value] - n) for value, n in sums.items())])
            for r in rows:
                r["weight"] *= share[r[margin]] / sums[r[margin]]
        if worst < TOLERANCE:
            break
    table = F.from_json(F.lit(json.dumps(rows)), "array<struct<source string, lang string, topic string, tokens long, weight double>>")
    return cells.sparkSession.range(1).select(F.inline(table))


def sampled(docs: DataFrame, topic: Column | None = None, targets: dict[str, DataFrame] | None = None, seed: int = SEED, returned: Sequence[str] | None = None) -> DataFrame:
    """Add ``mix``, a struct of each document's cell, chance and whether it is sampled.

    Its fields: ``source``, ``lang`` and ``topic``, ``tokens`` (words between spaces),
    ``probability`` and ``kept``. The most wanted cells are kept whole. With given ``targets``
    that is only the one with the highest rate, so that they are met exactly. A document's draw is a hash of its ``doc_id``, or of its text if that is NULL, so it is the same in every run. NULL sources and languages
    form a value of their own, "unknown"; without a given ``topic``, texts get those learned from their words; empty texts count as one token; all input rows and
    columns (or only those ``returned``) come back, repeated rows with equal draws.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    columns = docs.columns if returned is None else list(returned)
    tokens = F.greatest(F.coalesce(F.size(F.split("text", " ")), F.lit(1)).cast("long"), F.lit(1))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)), 11) / F.lit(float(1 << 53))
    own = {"_source": F.col("source"), "_lang": F.col("lang"), "_tokens": tokens, "_draw": draw}
    rows = docs.withColumns(own)
    if topic is None:
        rows = with_topics(rows, "_topic", scratch, [*columns, *own])
    else:
        rows = rows.withColumn("_topic", topic)
    cell = F.struct(*[F.coalesce(F.col(f"_{m}").cast("string"), F.lit("unknown")).alias(m) for m in MARGINS])
    cells = scratch.keep(rows.select(cell.alias("c"), "_tokens").groupBy("c").agg(F.sum("_tokens").alias("tokens")).select("c.*", "tokens"), "cells")
    if targets:
        rate = rake(cells, targets, scratch).withColumn("_rate", F.col("weight") / F.col("tokens"))
        most = rate.agg(F.max("_rate")).first()[0] or 1.0
    else:
        for m in MARGINS:
            cells = cells.join(common_names(cells, m), m)
        cells = scratch.keep(cells, "named_cells")
        raked = scratch.keep(cells.groupBy(*[F.col(f"_{m}").alias(m) for m in MARGINS]).agg(F.sum("tokens").alias("tokens")), "raked_cells")
        rate = raked_in_memory(raked).withColumn("_rate", F.col("weight") / F.col("tokens"))
        most = rate.agg(F.percentile("_rate", F.lit(1 - LEAST_SHARE), F.col("tokens"))).first()[0] or 1.0
        rate = cells.join(rate.select(*[F.col(m).alias(f"_{m}") for m in MARGINS], "_rate"), [f"_{m}" for m in MARGINS])
    chances = scratch.keep(rate.select(F.struct(*MARGINS).alias("_cell"), F.least(F.col("_rate") / most, F.lit(1.0)).alias("_chance")), "chances")
    chance = F.coalesce("_chance", F.lit(0.0))
    mixed = rows.withColumn("_cell", cell).join(chances, "_cell", "left")
    return mixed.select(*[F.col(f"`{c}`") for c in columns], F.struct("_cell.*", F.col("_tokens").alias("tokens"), chance.alias("probability"), (F.col("_draw") < chance).alias("kept")).alias("mix"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every one of the ``documents`` with its sampling chance and whether it is in the mixture."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text", "source", "lang")
    return sampled(docs, returned=["doc_id"]).select("doc_id", "mix.*")

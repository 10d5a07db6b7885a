"""Secret scan: find credentials in documents with one automaton for all rules.

The automaton reads each text once, from its end, and marks every place where some rule's match
begins. Only from those places a rule's own automaton looks for the match's end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.automaton import Automaton
from heliograph.sources.tables import table_path


class Rule(NamedTuple):
    """``head``, then one or more of ``value``; a secret if there are ``least`` or more of them."""

    kind: str
    head: str
    value: str
    least: int


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abeprs]-", "[A-Za-z0-9-]", 20),
    Rule("web", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 20),
    Rule("pem", "-----BEGIN ([A-Z]+ )*PRIVATE KEY----", "-", 1),
)
BASE_KINDS = ("assign", "access", "hex")
CONTINUATION = bytes(range(0x80, 0xC0))


class Scanner:
    """The compiled rules. Per rule, matches are the leftmost ones that do not overlap."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.kinds = [r.kind for r in rules]
        # A run without a head is searched at full length: no shorter one can hold a match.
        self.starts = Automaton([f"{r.head}{r.value}+" if r.head else f"{r.value}{{{r.least},}}" for r in rules], anywhere=True, backwards=True)
        # Pattern 0 is what a match takes up, pattern 1 what makes it long enough.
        self.ends = [Automaton([f"{r.head}{r.value}+", f"{r.head}{r.value}{{{r.least},}}"]) for r in rules]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, number of the rule, end) of each secret in UTF-8 ``text``, in bytes, in order."""
        free, found = [0] * len(self.ends), []
        for read, state in reversed(self.starts.hits(text[::-1])):
            start = len(text) - read
            for rule in self.starts.matched[state]:
                if start >= free[rule]:
                    free[rule], matched = self.ends[rule].longest(text, start)
                    if 1 in matched:
                        found.append((start, rule, free[rule]))
        return found

    def secrets(self, text: bytes) -> list[dict]:
        """The spans of ``text`` counted in characters, ends exclusive."""
        spans = self.spans(text)
        places, byte, character = {}, 0, 0
        for place in sorted({p for start, _, end in spans for p in (start, end)}):
            character += len(text[byte:place].translate(None, CONTINUATION))
            byte, places[place] = place, character
        return [{"kind": self.kinds[rule], "start": places[start], "end": places[end]} for start, rule, end in spans]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``) of each document's whole text.

    Secrets are listed by start, then by the order of ``rules``. A NULL or empty text has none.
    NULL ids and repeated rows are kept; an empty table gives no rows; other columns are ignored.
    """
    scanner = Scanner(rules)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.secrets(text.as_py() or b"") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def listed(secrets: Column) -> Column:
    """The secrets as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the number of secrets of each base kind, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(source_dir, "documents")))
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

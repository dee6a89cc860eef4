"""Quality rules kept as a ledger: every rule runs once, policies are applied later.

The ledger has one row per document with the measurements and one ``failures``
number whose bit *i* is set if rule *i* fails.  A policy is a named set of
rules, so a new policy or an ablation reads the ledger and never the texts.

Null and empty texts have no words: they fail the length rule.  Repeated rows
give repeated ledger rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.llm import words as w

SYMBOLS = b"#*$%&|<>"

#: Rule name and the measured condition under which a document fails it.
#: A rule's place in this list is its bit; add new rules at the end.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
    ("capitals", "2 * n_capitals > n_letters"),
]

#: Policy versions and the rules that each applies.
POLICIES = {
    "v1": ["few_words", "repeated_phrases"],
    "v2": ["few_words", "repeated_phrases", "symbols", "repeated_lines", "word_length", "capitals"],
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals"]


def _measure(texts: w.Texts) -> list[np.ndarray]:
    found = w.split(texts)
    lines = w.split(texts, separators=b"\n")
    data = texts.data
    not_space = ~w.byte_set(w.WHITESPACE)[data]
    begins_char = (data & 0xC0) != 0x80
    filled = w.running(not_space)
    filled = filled[lines.end] > filled[lines.start]
    own = lines.hash ^ w.mix(lines.text().astype(np.uint64) + np.uint64(1))
    own = np.where(filled, own, np.uint64(0))
    again = np.ones(len(own), bool)
    again[np.unique(own, return_index=True)[1]] = False
    lower, upper = (data >= 97) & (data <= 122), (data >= 65) & (data <= 90)
    return [
        found.counts(),
        texts.per_text(not_space & begins_char),
        texts.per_text(w.byte_set(SYMBOLS)[data]),
        lines.per_text(filled),
        lines.per_text(again & filled),
        found.per_text(_in_repeated_windows(found, 3)),
        texts.per_text(lower | upper),
        texts.per_text(upper),
    ]


def _in_repeated_windows(found: w.Words, width: int) -> np.ndarray:
    """Which words lie in a window that its text holds twice or more."""
    hashes, at = w.shingles(found, width)
    own = hashes ^ w.mix(found.text()[at].astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(own, return_inverse=True, return_counts=True)
    covered = np.zeros(len(found.hash), bool)
    for k in range(width):
        covered[at[times[which] > 1] + k] = True
    return covered


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in w.chunks(batch.column(1)):
            ids = batch.column(0).slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x, pa.int64()) for x in _measure(texts))], ["doc_id", *MEASURES])


def failure_bits() -> Column:
    bits = F.lit(0).cast("long")
    for bit, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0).cast("long"))
    return bits


def rule_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    places = {name: bit for bit, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every document."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    schema = f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)
    return texts.mapInArrow(_measure_batches, schema).withColumn("failures", failure_bits())


def passes(policy: str) -> Column:
    """True where a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those failing it alone.

    The second number is how many more documents the policy would keep
    without the rule.  One pass of sums over the bits, whatever the policy.
    """
    rules = POLICIES[policy]
    failed = F.col("failures").bitwiseAND(F.lit(rule_mask(rules)))
    sums = []
    for rule in rules:
        bit = rule_mask([rule])
        sums += [F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_fails"),
                 F.count_if(failed == bit).alias(f"{rule}_alone")]
    total = entries.agg(*sums)
    rows = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_fails").alias("fails"),
                     F.col(f"{r}_alone").alias("fails_alone")) for r in rules]
    return total.select(F.inline(F.array(*rows)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and whether the current policy keeps it."""
    rows = ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("v1")).alias("base_failed"), passes("v2").alias("kept"), "failures")

"""Delivered sequences as one table, and those that turn up under several orders."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labsort.functions.text import java_trim_sql, raw
from labsort.operators.delivery import delivered_texts
from labsort.session import shared

#: The bases and the codes for several possible bases.
LETTERS = "ACGTRYSWKMBDHVN"
#: What each letter pairs with on the other strand, in the order of ``LETTERS``.
PAIRED = "TGCAYRSWMKVHDBN"

RECORD = ["batch", "sample", "name", "record_no"]
REASON = (f"CASE WHEN record_no = 0 THEN 'text before the first record' "
          f"WHEN sequence RLIKE '[^{LETTERS}{LETTERS.lower()}]' THEN 'not a base' END")


def read_records(tree: DataFrame, contents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` of the FASTA files in the Sequence folders of sorted batches.

    A line that starts with ``>`` begins a record.  Rejects are records with
    other characters than bases, text before a file's first record (with the
    record number 0) and unreadable files (without one).  Both come from one
    stored table, so that the files are read and split once.
    """
    texts, unreadable = delivered_texts(tree, contents, "Sequence", "fasta")
    pieces = texts.selectExpr("batch", "sample", "name", f"posexplode(split(__text, {raw(r'(?:\A|\r\n|\r|\n)>')}, -1)) AS (record_no, __piece)")
    parsed = (pieces.withColumn("__head", F.expr(f"IF(record_no = 0, '', regexp_extract(__piece, {raw(r'^[^\r\n]*')}, 0))"))
              .selectExpr("batch", "sample", "name", "CAST(record_no AS BIGINT) AS record_no",
                          f"{java_trim_sql('__head')} AS header",
                          f"regexp_replace(substring(__piece, char_length(__head) + 1), {raw(r'[\x00-\x20]+')}, '') AS sequence")
              .filter("record_no > 0 OR sequence != ''").withColumn("reason", F.expr(REASON)))
    parsed = shared(parsed.unionByName(unreadable, allowMissingColumns=True))
    records = parsed.filter("reason IS NULL").selectExpr(
        *RECORD, "header", "sequence", "CAST(char_length(sequence) AS BIGINT) AS length",
        "regexp_count(sequence, '[CGcg]') / nullif(regexp_count(sequence, '[ACGTacgt]'), 0) AS gc")
    return records, parsed.filter("reason IS NOT NULL").select(*RECORD, "header", "sequence", "reason")


def smallest_rotation(text: str) -> str:
    """The first in order of all texts that moving letters from the start to the end gives.

    Two starts race; the one that loses is out with all starts that it passed.
    """
    twice, size = text + text, len(text)
    one, other, same = 0, 1, 0
    while max(one, other, same) < size:
        a, b = twice[one + same], twice[other + same]
        if a == b:
            same += 1
            continue
        if a > b:
            one += same + 1
        else:
            other += same + 1
        other += one == other
        same = 0
    start = min(one, other)
    return twice[start : start + size]


@F.pandas_udf(StringType())
def circular_id(sequences: pd.Series) -> pd.Series:
    """An id that circular sequences share if they are equal from some start on either strand."""
    pairs = str.maketrans(LETTERS, PAIRED)

    def named(sequence: str) -> str:
        both = smallest_rotation(sequence), smallest_rotation(sequence.translate(pairs)[::-1])
        return hashlib.md5(min(both).encode()).hexdigest()

    return sequences.str.upper().map(named)


def shared_sequences(records: DataFrame, manifest: DataFrame, matched: DataFrame) -> DataFrame:
    """Records whose circular sequence was delivered under at least two orders, per order.

    Rotations and strands are compared only among records whose length and
    base counts occur under several orders.
    """
    orders = (matched.filter("sample IS NOT NULL").select("batch", "row_no", "sample")
              .join(manifest.filter("order_id IS NOT NULL").select("batch", "row_no", "order_id"), ["batch", "row_no"])
              .select("batch", "sample", "order_id").distinct())

    def of_several(rows: DataFrame, key: str) -> DataFrame:
        return (rows.select(key, "order_id").distinct().groupBy(key).agg(F.count("*").alias("orders")).filter("orders > 1"))

    made_of = records.filter("length > 0").withColumn("__made_of", F.expr(
        "struct(length, regexp_count(sequence, '[ATat]') AS at, regexp_count(sequence, '[CGcg]') AS cg)"))
    likely = of_several(made_of.select("batch", "sample", "__made_of").join(orders, ["batch", "sample"]), "__made_of")
    named = (made_of.join(likely, "__made_of", "left_semi").join(orders, ["batch", "sample"], "left_semi")
             .select(*RECORD, "length", circular_id("sequence").alias("match_id")))
    placed = named.join(orders, ["batch", "sample"])
    return placed.join(of_several(placed, "match_id"), "match_id").select("match_id", *RECORD, "order_id", "length", "orders")

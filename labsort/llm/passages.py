"""Passages that repeat between documents, found through all windows of ``min_words`` words.

Every window is represented by an anchor: the ``ANCHOR_WORDS`` successive words
in it with the smallest hash.  Equal windows have equal anchors, so only windows
whose anchor stands in several documents need a look, and the anchors are far
fewer than the windows.  Those windows are grouped by the hash of all their words,
which finds every repeat, however common its parts are elsewhere.  Groups are
reduced to their smallest and largest document before they are shuffled, so a
passage that stands in a third of all documents is spread like any other.

A repeated passage stays in the document with the smallest id and counts as
removable in the others.  Words are separated by ASCII white space and compared
exactly.  Null, empty and short texts have no repeats; repeats inside a single
document are left alone; rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labsort.llm import words as w
from labsort.llm.storage import small_side, stored

ANCHOR_WORDS = 8


def _anchors(hashes: np.ndarray, at: np.ndarray, stretches: np.ndarray, n: int, width: int) -> np.ndarray:
    """Start of the smallest of the ``width`` anchors in each stretch."""
    bits = np.uint64(int(n).bit_length())
    ranked = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max)
    ranked[at] = (hashes >> bits << bits) | at.astype(np.uint64)
    rows = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    least = np.minimum(ahead[stretches], behind[stretches + width - 1])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _windows(min_words: int) -> Callable:
    """Per anchor of a text: the first window that it represents, and the hashes of this and the next ones."""
    reach = min_words - ANCHOR_WORDS

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in w.chunks(batch.column(1)):
                found = w.split(texts)
                n = len(found.hash)
                stretches = np.flatnonzero(np.repeat(found.first[1:], found.counts()) - np.arange(n) >= min_words)
                if not len(stretches):
                    continue
                hashes, at = w.shingles(found, ANCHOR_WORDS)
                anchor = _anchors(hashes, at, stretches, n, reach + 1)
                by_word = np.zeros(n, np.uint64)
                by_word[at] = hashes
                whole = np.zeros(len(stretches), np.uint64)
                for step in (*range(0, reach, ANCHOR_WORDS), reach):
                    whole = whole * np.uint64(0x9E3779B97F4A7C15) + by_word[stretches + step]
                begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                owner = found.text()[stretches[begins]]
                lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(stretches)).astype(np.int32)),
                                                 pa.array(w.mix(whole).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(by_word[anchor[begins]].view(np.int64)), pa.array(ids[texts.first + owner], pa.int64()),
                     pa.array(stretches[begins] - found.first[owner]), lists], ["anchor", "doc_id", "start", "windows"])
    return windows


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Keys that stand in several documents, with the smallest of these."""
    return (rows.groupBy(key).agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
            .where("keeper < last").drop("last"))


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Stretches of at least ``min_words`` words that also stand in another document.

    Returns doc_id, start_word and end_word (exclusive), n_words, and removed:
    whether a document with a smaller id keeps the passage.  Spans of a document
    do not overlap: where a passage that it keeps runs into one that it loses,
    only the rest is listed as kept, which may be shorter than ``min_words``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    # Found twice, as all windows together take far more room than those that are kept.
    anchored = texts.mapInArrow(_windows(min_words), "anchor long, doc_id long, start long, windows array<long>")
    anchors = stored(_in_several(anchored, "anchor").select("anchor"), "anchors")
    rows = stored(anchored.join(small_side(anchors), "anchor", "left_semi").drop("anchor"), "candidates")
    single = rows.select("doc_id", "start", F.posexplode("windows").alias("step", "window"))
    repeats = stored(_in_several(single, "window"), "repeats")
    # Stored before the spans are joined, so that a very common window can be split between tasks.
    found = stored(single.join(small_side(repeats), "window")
                   .select("doc_id", (F.col("doc_id") > F.col("keeper")).alias("removed"),
                           (F.col("start") + F.col("step")).alias("start")), "repeated")
    merged = stored(_merged(found.withColumn("end", F.col("start") + min_words)), "spans")
    return (merged.where("removed").unionByName(_not_removed(merged))
            .select("doc_id", F.col("start").alias("start_word"), F.col("end").alias("end_word"),
                    (F.col("end") - F.col("start")).alias("n_words"), "removed"))


def _not_removed(spans: DataFrame) -> DataFrame:
    """What is left of a document's other spans outside its removed ones."""
    step = F.when(F.col("removed"), F.struct(F.lit(0).alias("kept"), F.lit(1).alias("lost"))).otherwise(
        F.struct(F.lit(1).alias("kept"), F.lit(0).alias("lost")))
    ends = spans.withColumn("step", step).select("doc_id", F.inline(F.array(
        F.struct(F.col("start").alias("start"), F.col("step.kept").alias("kept"), F.col("step.lost").alias("lost")),
        F.struct(F.col("end").alias("start"), (-F.col("step.kept")).alias("kept"), (-F.col("step.lost")).alias("lost")))))
    by = Window.partitionBy("doc_id").orderBy("start")
    return (ends.groupBy("doc_id", "start").agg(F.sum("kept").alias("kept"), F.sum("lost").alias("lost"))
            .select("doc_id", "start", F.lead("start").over(by).alias("end"), F.sum("kept").over(by).alias("kept"),
                    F.sum("lost").over(by).alias("lost"))
            .where("kept > 0 and lost = 0").select("doc_id", F.lit(False).alias("removed"), "start", "end"))


def _merged(spans: DataFrame) -> DataFrame:
    """Join overlapping spans of a document."""
    by = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    before = F.max("end").over(by.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
            .withColumn("n", F.sum("new").over(by))
            .groupBy("doc_id", "removed", "n").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("n"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        texts, spans = table["text"].to_pylist(), table["_spans"].to_pylist()
        for i, (text, lost) in enumerate(zip(texts, spans, strict=True)):
            if lost and text is not None:
                data = text.encode()
                found = w.split(next(w.chunks(pa.array([text]))))
                at, parts = 0, []
                for span in sorted(lost, key=lambda s: s["start_word"]):
                    if span["end_word"] <= len(found.start):
                        parts.append(data[at : found.start[span["start_word"]]])
                        at = int(found.end[span["end_word"] - 1])
                texts[i] = b"".join([*parts, data[at:]]).decode()
        place = table.schema.get_field_index("text")
        yield from table.set_column(place, "text", pa.array(texts, pa.string())).to_batches()


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents without passages that an earlier document keeps; one left blank goes.

    Keeps all columns; ``n_chars``, where present, follows the new text.
    """
    spans = stored(repeated_passages(docs, min_words).where("removed").groupBy("doc_id")
                   .agg(F.collect_list(F.struct("start_word", "end_word")).alias("_spans")), "cuts")
    rows = docs.join(small_side(spans), "doc_id", "left").select(*docs.columns, "_spans")
    rows = rows.mapInArrow(_cut, rows.schema).where("_spans is null or trim(text) != ''")
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that several documents hold."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Toxicity scores from a linear model over hashed word n-grams and skip-grams.

Features are single words, word pairs and pairs with one word between them,
in lower case and without punctuation, each counted once a text and hashed to a
slot.  The model is a logistic regression fitted with FTRL-proximal: every slot
has its own learning rate, and the L1 penalty leaves most slots at exactly zero,
so the weights that every task receives are few (``2 ** SLOT_BITS`` at most).

It is fitted on a sample of at most about ``MAX_ROWS`` labelled texts.  Texts
without words, null included, get the score of the intercept.  Repeated rows
each get a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.llm import words as w

SLOT_BITS = 20
#: Labelled texts used for fitting, chosen by a hash of their id.
MAX_ROWS = 10_000
PASSES = 8
#: Weight of a toxic text against a harmless one.
POSITIVE = 3.0
#: The L1 penalty is a share of the number of texts, so that the same words survive at any size.
ALPHA, BETA, L1_SHARE, L2 = 1.0, 1.0, 0.006, 1.0
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalnum())


def _features(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of each text in a row, and where each text's begin."""
    found = w.split(texts, separators=NOT_LETTERS, fold_case=True)
    owner, h = found.text(), found.hash
    parts = [(owner, h)]
    for gap, salt in ((1, 3), (2, 5)):
        near = owner[gap:] == owner[:-gap]
        parts.append((owner[gap:][near], w.mix(h[:-gap][near] * np.uint64(salt) + h[gap:][near])))
    slots = np.concatenate([(o.astype(np.int64) << SLOT_BITS) | (x >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                            for o, x in parts])
    slots = np.unique(slots)
    return slots & ((1 << SLOT_BITS) - 1), np.searchsorted(slots >> SLOT_BITS, np.arange(len(texts) + 1))


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on all given texts, in the order of a hash of their ids; slot -1 is the intercept."""
    rows = []
    for batch in batches:
        for texts in w.chunks(batch.column(2)):
            slots, first = _features(texts)
            place, toxic = (batch.column(i).slice(texts.first, len(texts)).to_numpy() for i in (0, 1))
            rows += [(place[i], toxic[i], np.append(slots[first[i] : first[i + 1]], 1 << SLOT_BITS)) for i in range(len(texts))]
    rows.sort(key=lambda row: row[0])
    penalty = L1_SHARE * len(rows)
    z, n, weight = np.zeros((3, (1 << SLOT_BITS) + 1))
    for _ in range(PASSES):
        for _, toxic, slots in rows:
            gradient = (1 / (1 + np.exp(-weight[slots].sum())) - toxic) * (1 + (POSITIVE - 1) * toxic)
            grown = n[slots] + gradient * gradient
            z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n[slots])) / ALPHA * weight[slots]
            n[slots] = grown
            kept = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - penalty, 0)
            weight[slots] = -kept / ((BETA + np.sqrt(grown)) / ALPHA + L2)
    used = np.flatnonzero(weight)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weight[used])], ["slot", "weight"])


def train(labelled: DataFrame) -> np.ndarray:
    """Weights by slot, the intercept last, from rows of doc_id, text and toxic (0 or 1)."""
    labelled = labelled.where("toxic is not null and doc_id is not null")
    total = labelled.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sample = labelled.select(place.alias("place"), F.col("toxic").cast("double").alias("toxic"), "text")
    sample = sample.where(F.col("place") < int((1 << 30) * min(1.0, MAX_ROWS / max(total, 1))))
    weights = np.zeros((1 << SLOT_BITS) + 1)
    for row in sample.repartition(1).mapInArrow(_fit, "slot long, weight double").collect():
        weights[row["slot"]] = row["weight"]
    return weights


def _score(model) -> Callable:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << SLOT_BITS) + 1)
        weights[model[0]] = model[1]
        for batch in batches:
            for texts in w.chunks(batch.column(1)):
                slots, first = _features(texts)
                total = np.concatenate([[0.0], np.cumsum(weights[slots])])
                odds = total[first[1:]] - total[first[:-1]] + weights[-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))],
                    ["doc_id", "score"])
    return score


def scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and the probability that the text is toxic."""
    used = np.flatnonzero(weights)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_score((used, weights[used])), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the fit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train(docs.select("doc_id", "text").join(labels.where(~held_out), "doc_id"))
    return scores(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

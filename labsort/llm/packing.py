"""Packing of tokenized documents into sequences of fixed length.

Documents become pieces: full sequences, then a rest.  Filling sequences with
the rests is a cutting-stock problem over the histogram of their lengths, which
has at most ``CLASSES`` bars whatever the number of documents.  The driver
solves its linear program by column generation: each column is a pattern of
lengths for one sequence, and a knapsack over the current prices finds the next
one.  Whole parts of the solution are used as they are; the few sequences left
over are filled largest first.  The patterns are then handed out to the pieces,
which are ranked within their length class by distributed counting.

Null and empty texts are documents of just the closing token.  Rows that
repeat an id are packed one by one.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labsort.llm.storage import small_side, stored

SEQUENCE = 4096
#: Length classes of a sequence; a piece is planned with the upper end of its class.
CLASSES = 256
#: Pieces of one class that a task ranks at once.
RANKED = 100_000
#: Words whose ids a worker process remembers, unless told otherwise.
REMEMBERED = 800_000


class WordIds(dict):
    """Packed token ids of words between ASCII white space, which the tokenizer never joins."""

    def __init__(self, tokenizer_json: str, remembered: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.roots = {b"": b""}

    def of(self, texts: list[str | None]) -> Iterator[bytes]:
        words = [(text or "").encode().split() for text in texts]
        if len(self) > self.remembered:
            self.clear()
            self.roots = {b"": b""}
        parts = {word: _root(word) for word in set().union(*words) - self.keys()}
        new = list({part for both in parts.values() for part in both if part} - self.roots.keys())
        found = self.tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)
        self.roots.update((part, np.array(x.ids, "<u4").tobytes()) for part, x in zip(new, found, strict=True))
        self.update((word, self.roots[root] + self.roots[stop]) for word, (root, stop) in parts.items())
        return (b"".join(map(self.__getitem__, x)) for x in words)


def _root(word: bytes) -> tuple[bytes, bytes]:
    """A word without its case and a closing comma or stop, which the tokenizer takes apart anyway."""
    if word.isascii() and b"|>" not in word:
        word = word.lower()
    return (word[:-1], word[-1:]) if word[-1:] in (b",", b".") and word[-2:-1].isalpha() else (word, b"")


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str, remembered: int) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(tokenizer_json, remembered)


def _cut(tokenizer, closing: int, remembered: int) -> Callable:
    end = closing.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer.value, remembered)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), words.of(part.column(1).to_pylist()), strict=True):
                    ids += end
                    rows += [(doc_id, start // 4, ids[start : start + 4 * SEQUENCE], len(ids) // 4)
                             for start in range(0, len(ids), 4 * SEQUENCE)]
                doc, start, ids, total = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])
    return cut


def pieces(docs: DataFrame, tokenizer_file: str, closing: int = 2, remembered: int = REMEMBERED) -> DataFrame:
    """Pieces of at most one sequence: doc_id, start, length, doc_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers; every document ends with ``closing``.
    A worker process keeps the ids of ``remembered`` words, also while it does other work later.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, closing, remembered), "doc_id long, start long, length long, doc_tokens long, ids binary")


def _best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of a sequence, by dynamic programming; prices[i] is for i + 1 units."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        options = value[size - 1 :: -1][: len(prices)] + prices[:size]
        last[size] = options.argmax()
        value[size] = options[last[size]]
        if value[size - 1] >= value[size]:
            value[size], last[size] = value[size - 1], -1
    pattern, left = np.zeros(len(prices)), room
    while left > 0:
        if last[left] >= 0:
            pattern[last[left]] += 1
        left -= last[left] + 1 if last[left] >= 0 else 1
    return value[room], pattern


def plan(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Patterns and how often to use each, for demand[i] pieces of i + 1 units."""
    room = len(demand)
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    columns = np.zeros((room, len(used)))
    columns[used, np.arange(len(used))] = room // (used + 1)
    inverse = np.diag(1.0 / columns[used, np.arange(len(used))])
    amount = inverse @ demand[used]
    for _ in range(40 * len(used)):
        prices = np.full(room, -1.0)
        prices[used] = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, room)
        if value <= 1 + 1e-7:
            break
        step = inverse @ pattern[used]
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        columns[:, leaves] = pattern
        pivot = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, pivot)
        inverse[leaves] = pivot
        taken = ratio[leaves]
        amount -= taken * step
        amount[leaves] = taken
    whole = np.floor(np.maximum(amount, 0) + 1e-6).astype(np.int64)
    left = demand - (columns @ whole).astype(np.int64)
    while (left < 0).any():  # rounding noise: use one sequence less of a pattern that asks too much
        over = np.flatnonzero((columns[left < 0].sum(axis=0) > 0) & (whole > 0))[0]
        whole[over] -= 1
        left = demand - (columns @ whole).astype(np.int64)
    patterns = [(int(n), columns[:, i].astype(np.int64)) for i, n in enumerate(whole) if n]
    return patterns + [(n, np.array(p)) for p, n in Counter(map(tuple, _largest_first(left))).items()]


def _largest_first(left: np.ndarray) -> Iterator[np.ndarray]:
    left = left.copy()
    while left.any():
        pattern, room = np.zeros(len(left), np.int64), len(left)
        for size in np.flatnonzero(left)[::-1]:
            pattern[size] = min(left[size], room // (size + 1))
            room -= pattern[size] * (size + 1)
        left -= pattern
        yield pattern


def _slots(patterns: list[tuple[int, np.ndarray]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (class, first rank, rank after the last, pieces per sequence, first sequence)."""
    rows, rank, sequence = [], Counter(), 0
    for times, pattern in patterns:
        for size in np.flatnonzero(pattern).tolist():
            each = int(pattern[size])
            rows.append((size + 1, rank[size], rank[size] + times * each, each, sequence))
            rank[size] += times * each
        sequence += times
    return rows


def pack(parts: DataFrame) -> DataFrame:
    """Give every piece its sequence_id and its offset there; all other columns stay.

    Needs doc_id, start and length (1 to ``SEQUENCE``).  The rows are written once,
    so that the counts and the final ranks see the same ones.
    """
    spark = parts.sparkSession
    width = SEQUENCE // CLASSES
    parts = stored(parts.withColumn("_class", F.ceil(F.col("length") / width).cast("int"))
                   .withColumn("_tie", F.monotonically_increasing_id()), "pieces")
    counts = {r["_class"]: r["count"] for r in parts.groupBy("_class").count().collect()}
    demand = np.array([counts.get(k + 1, 0) for k in range(CLASSES)], np.int64)
    slots = spark.createDataFrame(_slots(plan(demand)), "_class int, low long, high long, each long, sequence long")

    groups = int(demand.max(initial=0)) // RANKED + 1
    parts = parts.withColumn("_group", F.pmod(F.xxhash64("_tie"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("_class").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_class", "_group").count()
               .select("_class", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("_class", "_group").orderBy("doc_id", "start", "_tie")) - 1
    ranked = (parts.select("_tie", "doc_id", "start", "length", "_class", "_group").withColumn("_rank", within)
              .join(offsets, ["_class", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    placed = (ranked.join(F.broadcast(slots), "_class").where("_rank >= low and _rank < high")
              .withColumn("sequence_id", F.expr("sequence + (_rank - low) div each")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_tie")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.select("_tie", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return parts.drop("_class", "_group").join(small_side(stored(placed, "places")), "_tie").drop("_tie")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids.

    The tokenizer file is by default ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file)
    return pack(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

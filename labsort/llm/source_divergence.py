"""How far the sources of each language differ in the terms they use.

Only terms that stand in enough documents of a language count.  Most different
terms of a corpus are rare, so they are found by iceberg refinement: the first
bytes of all terms are counted first, then longer prefixes, each only where the
shorter one stands in enough documents, until the complete terms remain.  A
prefix that is too rare rules out every term that begins with it, so rare terms
are never counted or shuffled as strings.

Frequent prefixes are handed to the next level as a bitmap of fixed size.  A
collision there lets a rare prefix through and never drops a frequent one; the
complete terms are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labsort.llm import words as w
from labsort.llm.storage import stored

#: Prefix lengths in bytes, shortest first, before the complete terms.
LEVELS = (4, 8)
BITMAP_CELLS = 1 << 26
#: Bits in one row of Spark's bitmap functions.
BITMAP_BITS = 32768
#: Masks that keep the first bytes of eight in a row.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Characters that end a term: ASCII except letters.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalpha())
#: Prefixes and terms of texts that a task gathers before it passes on their counts.
GATHERED_PREFIXES, GATHERED_TERMS = 1 << 22, 1 << 20
#: Sources that one task compares with all others of their language.
BLOCK_SOURCES = 64
#: Term counts that one such task reads, and cells of its table of terms and sources.
TASK_COUNTS, TABLE_CELLS = 1 << 20, 1 << 21
#: Shares are whole numbers of this part.
SHARE = 1_000_000_000


@dataclass
class Terms:
    """Terms in text order: byte range and index of the text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def _cells(texts: w.Texts, terms: Terms, length: int, lang: np.ndarray) -> np.ndarray:
    """Bitmap cell of each term's language and first bytes, A-Z as a-z; a shorter term is its own prefix."""
    data = np.append(texts.data, np.zeros(8, np.uint8))
    data[(data >= 65) & (data <= 90)] += 32
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    hashes = lang[terms.text]
    for at in range(0, length, 8):
        inside = np.clip(terms.end - terms.start - at, 0, min(8, length - at))
        packed = eights[np.minimum(terms.start + at, terms.end)].view("<u8")[:, 0]
        hashes = w.mix(hashes + (packed & FIRST_BYTES[inside]))
    return hashes % np.uint64(BITMAP_CELLS)


class Frequent:
    """Prefixes of one length that stand in enough documents."""

    def __init__(self, length: int, bits: Broadcast):
        self.length = length
        self.bits = bits

    def among(self, texts: w.Texts, terms: Terms, lang: np.ndarray) -> Terms:
        """The terms that begin with such a prefix."""
        cell = _cells(texts, terms, self.length, lang).astype(np.int64)
        keep = (self.bits.value[cell >> 3] >> (cell & 7) & 1).astype(bool)
        return Terms(terms.start[keep], terms.end[keep], terms.text[keep])


def _candidates(batch: pa.RecordBatch, frequent: Frequent | None) -> Iterator[tuple[w.Texts, Terms, np.ndarray]]:
    """Terms of the texts whose prefix is frequent, and a hash of each text's language."""
    lang = pd.util.hash_array(batch.column(1).to_numpy(zero_copy_only=False).astype(object))
    for texts in w.chunks(batch.column(0)):
        start, end = w.edges(texts, SEPARATORS)
        found = Terms(start, end, np.searchsorted(texts.offsets, start, side="right") - 1)
        mine = lang[texts.first : texts.first + len(texts)]
        yield texts, frequent.among(texts, found, mine) if frequent else found, mine


def _count_prefixes(length: int, frequent: Frequent | None) -> Callable:
    """Documents that hold a prefix of each bitmap cell."""
    def summed(kept: list[np.ndarray]) -> pa.RecordBatch:
        cell, n = np.unique(np.concatenate(kept), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), pa.array(n)], ["cell", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for batch in batches:
            for texts, found, lang in _candidates(batch, frequent):
                cells = np.uint64(BITMAP_CELLS)
                of_text = np.sort(found.text.astype(np.uint64) * cells + _cells(texts, found, length, lang))
                new = np.append(True, of_text[1:] != of_text[:-1])[: len(of_text)]
                kept.append((of_text[new] % cells).astype(np.uint32))
                if sum(map(len, kept)) > GATHERED_PREFIXES:
                    yield summed(kept)
                    kept = []
        if kept:
            yield summed(kept)
    return count


def _refined(texts: DataFrame, length: int, frequent: Frequent | None, least: int) -> Frequent:
    """The next level: frequent prefixes of ``length`` bytes below those found before."""
    cell = (F.col("cell") + 1).alias("cell")
    rows = (texts.select("text", "lang").mapInArrow(_count_prefixes(length, frequent), "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(cell)
            .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    table = np.zeros((BITMAP_CELLS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows.collect():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return Frequent(length, texts.sparkSession.sparkContext.broadcast(table.reshape(-1)))


def _strings(texts: w.Texts, start: np.ndarray, end: np.ndarray) -> pa.Array:
    raw = texts.data.tobytes()
    return pc.ascii_lower(pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()).cast(pa.string()))


def _count_terms(frequent: Frequent | None) -> Callable:
    """Occurrences and documents of each candidate term per language and source."""
    def grouped(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        total = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
        yield from total.select(["lang", "source", "term", "n_sum", "n_count"]).rename_columns(
            ["lang", "source", "term", "n", "docs"]).to_batches()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for batch in batches:
            for texts, found, _ in _candidates(batch, frequent):
                hashes = w.hashes(texts, found.start, found.end, fold_case=True)
                hashes, first, term = np.unique(hashes, return_index=True, return_inverse=True)
                pairs, n = np.unique(found.text * max(len(hashes), 1) + term, return_counts=True)
                owner, term = np.divmod(pairs, max(len(hashes), 1))
                of_text = pa.array(owner + texts.first)
                tables.append(pa.table({
                    "lang": batch.column(1).take(of_text), "source": batch.column(2).take(of_text),
                    "term": _strings(texts, found.start[first], found.end[first]).take(pa.array(term)), "n": pa.array(n)}))
                if sum(map(len, tables)) > GATHERED_TERMS:
                    yield from grouped(tables)
                    tables = []
        if tables:
            yield from grouped(tables)
    return count


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])


def frequent_terms(docs: DataFrame, least: int = 10, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Counts (lang, source, term, n) of terms that stand in at least ``least`` documents of their language.

    A term is a run of letters and non-ASCII characters, A-Z in lower case.
    Null text, lang and source are empty.  Each row is one document.
    """
    texts, frequent = _texts(docs), None
    for length in levels:
        frequent = _refined(texts, length, frequent, least)
    counts = stored(texts.mapInArrow(_count_terms(frequent), "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    return stored(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "frequent-terms")


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in its group; decimals keep it exact beyond the range of a long."""
    return F.expr(f"1 + cast({SHARE} as decimal(10, 0)) * cast({count} + 2 as decimal(19, 0)) "
                  f"div cast(nullif({total} + 2 * terms, 0) as decimal(19, 0))")


def _distances(absent: Broadcast) -> Callable:
    """Distance of each source in a block to all sources of the language, over the terms in the table."""
    def distances(table: pa.Table) -> pa.Table:
        lang, block = table["lang"][0].as_py(), table["block"][0].as_py()
        term, names = pd.factorize(table["term"].to_numpy())
        order = np.argsort(term, kind="stable")
        term, source, share = term[order], table["number"].to_numpy()[order], table["share"].to_numpy()[order]
        missing = absent.value[lang]
        own = np.arange(block * BLOCK_SOURCES, min((block + 1) * BLOCK_SOURCES, len(missing)))
        total = np.zeros((len(own), len(missing)), np.int64)
        step = max(1, TABLE_CELLS // len(missing))
        for at in range(0, len(names), step):
            low, high = np.searchsorted(term, [at, at + step])
            shares = np.repeat(missing[:, None], min(step, len(names) - at), axis=1)
            shares[source[low:high], term[low:high] - at] = share[low:high]
            for i, number in enumerate(own):
                gap = shares - shares[number]
                total[i] += (gap * gap // (shares + shares[number])).sum(axis=1)
        return pa.table({"lang": pa.array([lang] * total.size, pa.string()), "number": pa.array(np.repeat(own, len(missing))),
                         "other": pa.array(np.tile(np.arange(len(missing)), len(own))), "value": pa.array(total.reshape(-1))})
    return distances


def divergence(docs: DataFrame, least: int = 10, top: int = 10, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """How each source differs from the others of its language, and by which terms from the language.

    Shares are smoothed and rounded to parts of a thousand million; the distance
    of shares p and q is ``(p - q)^2 / (p + q)``, rounded down.  Columns: lang,
    source, part, item, value and rank.  Part ``pair`` has a row for each other
    source with the sum over all frequent terms (0 if there are none), part
    ``term`` the ``top`` terms that the source uses more than its language does.
    Greater values rank first, then smaller items in byte order.

    A result row per pair of sources bounds their number, so the list of
    sources, with the share of a term that each lacks, is small enough to be
    sent to every task.
    """
    terms = frequent_terms(docs, least, levels)
    of_source = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long")
    sources = stored(
        _texts(docs).select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
        .select("lang", "source", number.alias("number"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("total", "lang_total", "terms")])
        .withColumn("absent", F.coalesce(_share("0", "total"), F.lit(1))), "sources")
    lists: dict[str, list] = {}
    for row in sources.select("lang", "number", "absent").orderBy("lang", "number").collect():
        lists.setdefault(row["lang"], []).append(row["absent"])
    absent = docs.sparkSession.sparkContext.broadcast({lang: np.array(x, np.int64) for lang, x in lists.items()})

    counts = stored(terms.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total")), "shares")
    last = sources.groupBy("lang").agg(F.floor(F.max("number") / BLOCK_SOURCES).alias("last"))
    parts = counts.count() // TASK_COUNTS + 1
    sums = (counts.select("lang", "term", "number", "share").join(last, "lang")
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
            .groupBy("lang", "block", F.pmod(F.xxhash64("term"), F.lit(parts)))
            .applyInArrow(_distances(absent), "lang string, number long, other long, value long")
            .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))
    others = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (sources.select("lang", "source", "number").join(others, "lang").where("number != other")
             .join(sums, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))

    whole = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    typical = (counts.join(whole, ["lang", "term"]).withColumn("lang_share", _share("lang_n", "lang_total"))
               .where("share > lang_share")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of every language in the documents table."""
    return divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))

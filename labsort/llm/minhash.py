"""Near-duplicate documents by MinHash signatures.

A document's words give a set of shingles.  Many universal hash functions map
the set to their minima, the signature; the share of equal minima estimates the
similarity of two sets.  Bands of the signature put similar sets into common
buckets: with the default numbers two sets at the threshold miss each other in
all buckets with a chance below one in ten million.

Work on a bucket grows with its members, not with its pairs, where they belong
together:

* documents with equal sets are one node;
* every member of a bucket is first compared with the smallest one only, and
  links that hold on the full sets merge into groups;
* only members of different groups are compared with each other, in blocks of
  bounded size that hold their signatures and full sets.  A block passes on
  only the links that join groups, so a large family of texts that are nearly
  similar enough gives few rows.

Groups are connected components, found by alternating star operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.llm import words as w
from labsort.llm.components import components
from labsort.llm.storage import small_side, stored

BANDS = 32
BAND_HASHES = 5
#: A pair's estimate may lie this many standard deviations below the threshold.
SLACK = 6
#: Bucket members that a task compares with as many others, and the shingles of their sets.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 20
#: Shingles of the sets that one task checks against each other.
TASK_SHINGLES = 1 << 22

_DRAWN = np.random.default_rng(7).integers(1, 1 << 63, (2, BANDS * BAND_HASHES), dtype=np.uint64)
MULTIPLIERS, OFFSETS = _DRAWN[0] * np.uint64(2) + np.uint64(1), _DRAWN[1]


def shingle_sets(texts: w.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a row and where each text's begin; a shorter text is one shingle."""
    found = w.split(texts, fold_case=True)
    hashes, at = w.shingles(found, width)
    owner = found.text()[at]
    short = np.flatnonzero((found.counts() > 0) & (found.counts() < width))
    whole = np.array([_one_hash(found.hash[found.first[i] : found.first[i + 1]]) for i in short], np.uint64)
    hashes, owner = np.append(hashes, whole), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _one_hash(words: np.ndarray) -> np.uint64:
    powers = np.cumprod(np.full(len(words), 0x100000001B3, np.uint64), dtype=np.uint64)
    return w.mix(np.array([(words * powers).sum() + np.uint64(len(words))], np.uint64))[0]


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Minima of every set (a row each, of the sets that are not empty) under every hash function."""
    starts = first[:-1][np.diff(first) > 0]
    minima = np.empty((len(starts), len(MULTIPLIERS)), np.uint32)
    for i, (a, b) in enumerate(zip(MULTIPLIERS, OFFSETS, strict=True)):
        minima[:, i] = np.minimum.reduceat(((hashes * a + b) >> np.uint64(32)).astype(np.uint32), starts)
    return minima


def _described(width: int) -> Callable:
    """Per document: size of its set, two keys that only equal sets share, and the signature."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.chunks(batch.column(1)):
                hashes, first = shingle_sets(texts, width)
                keys = [w.running(w.mix(hashes + np.uint64(salt)).view(np.int64)) for salt in (3, 11)]
                filled = np.diff(first) > 0
                minima = np.zeros((len(texts), len(MULTIPLIERS)), np.uint32)
                if len(hashes):
                    minima[filled] = signatures(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(first)),
                     *(pa.array(k[first[1:]] - k[first[:-1]]) for k in keys), _binary_rows(minima)],
                    ["doc_id", "n_shingles", "key_a", "key_b", "signature"])
    return describe


def _binary_rows(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.itemsize * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _signature_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket keys of each set, one per band; the remainder of a key by ``BANDS`` is its band."""
    for batch in batches:
        if not len(batch):
            continue
        bands = _signature_rows(batch.column(1)).reshape(len(batch), BANDS, BAND_HASHES).astype(np.uint64)
        number = np.arange(BANDS, dtype=np.uint64)
        keys = np.broadcast_to(number, bands.shape[:2])
        for i in range(BAND_HASHES):
            keys = w.mix(keys * np.uint64(0x100000001B3) + bands[:, :, i])
        keys = keys - keys % np.uint64(BANDS) + number
        ids = np.repeat(batch.column(0).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.reshape(-1).view(np.int64))], ["id", "bucket"])


def _least_equal(percent: int) -> int:
    """Equal minima that any pair at the threshold has, but for a negligible chance."""
    share, n = percent / 100, len(MULTIPLIERS)
    return int(max(1, n * share - SLACK * (n * share * (1 - share)) ** 0.5))


def _alike(percent: int) -> Callable:
    least = _least_equal(percent)

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                equal = (_signature_rows(batch.column(2)) == _signature_rows(batch.column(3))).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(equal >= least))
    return alike


def _joining_links(percent: int) -> Callable:
    """Links within each bucket block that join groups; members of one group are not compared."""
    least = _least_equal(percent)

    def links(table: pa.Table) -> pa.Table:
        ids, group, side, bucket, part, size = (table[c].to_numpy() for c in ("id", "grp", "side", "bucket", "part", "n_shingles"))
        minima, raw = _signature_rows(table["signature"]), table["shingles"].to_pylist()
        group = group.copy()
        order = np.argsort(part, kind="stable")
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            sets, number = _numbered_sets([raw[i] for i in rows])
            place = dict(zip(rows.tolist(), range(len(rows)), strict=True))
            own = np.zeros(number, bool)
            second = rows[(side[rows] & 2) > 0]
            for i in rows[(side[rows] & 1) > 0]:
                other = second[(group[second] != group[i])
                               & (100 * np.minimum(size[second], size[i]) >= percent * np.maximum(size[second], size[i]))]
                if side[i] == 3:
                    other = other[ids[other] > ids[i]]
                equal = minima[other] == minima[i]
                # Of the buckets that two sets share, only the first compares them.
                first = equal.reshape(-1, BANDS, BAND_HASHES).all(axis=2).argmax(axis=1) == bucket[i] % BANDS
                other = other[first & (equal.sum(axis=1) >= least)]
                if not len(other):
                    continue
                own[sets[place[i]]] = True
                shared = np.array([np.count_nonzero(own[sets[place[j]]]) for j in other.tolist()])
                own[sets[place[i]]] = False
                linked = other[100 * shared >= percent * (size[i] + size[other] - shared)]
                for joined, j in zip(*np.unique(group[linked], return_index=True), strict=True):
                    found.append((ids[i], ids[linked[j]]))
                    group[rows[group[rows] == joined]] = group[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})
    return links


def _numbered_sets(raw: list[bytes]) -> tuple[list[np.ndarray], int]:
    """The sets with their shingles numbered from 0, and how many different ones there are."""
    shingles = np.frombuffer(b"".join(raw), np.uint64)
    different, numbers = np.unique(shingles, return_inverse=True)
    return np.split(numbers.astype(np.int32), np.cumsum([len(r) // 8 for r in raw])[:-1]), len(different)


def _whole_sets(width: int) -> Callable:
    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.chunks(batch.column(1)):
                hashes, first = shingle_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), _binary_sets(hashes, first)], ["id", "shingles"])
    return whole


def _binary_sets(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(first) - 1,
                                 [None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(hashes.tobytes())])


def _linked(percent: int) -> Callable:
    """Members of each star whose full set is similar enough to that of its centre."""
    def linked(table: pa.Table) -> pa.Table:
        star, centre, member = (table[c].to_numpy() for c in ("star", "centre", "id"))
        raw = table["shingles"].to_pylist()
        own = np.flatnonzero(centre == member)
        sets = {star[i]: np.frombuffer(raw[i], np.uint64) for i in own}
        links = []
        for i in np.flatnonzero(centre != member):
            a, b = sets[star[i]], np.frombuffer(raw[i], np.uint64)
            # Both sets are sorted, so equal neighbours of the merged array are what they share.
            merged = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int((merged[1:] == merged[:-1]).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                links.append((int(centre[i]), int(member[i])))
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})
    return linked


def _sets(ids: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Full sets (id, shingles) of the documents named in the only column of ``ids``."""
    ids = stored(ids.toDF("doc_id").distinct(), "compared")
    return stored(texts.join(small_side(ids), "doc_id", "left_semi").mapInArrow(_whole_sets(width), "id long, shingles binary"), "sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Pairs with one ``a`` form a star.  Its set is sent once per block of
    members, so a centre with very many members is spread over tasks.
    """
    pairs = stored(pairs, "pairs")
    sets = _sets(pairs.select("a").union(pairs.select("b")), texts, width)
    sizes = nodes.select(F.col("doc_id").alias("b"), "n_shingles")
    stars = pairs.join(sizes, "b").groupBy("a").agg(F.sum("n_shingles").alias("n"))
    block = F.pmod(F.xxhash64("b"), F.floor(F.col("n") / (TASK_SHINGLES // 4)) + 1)
    members = pairs.join(stars, "a").select(F.col("a").alias("centre"), block.alias("block"), F.col("b").alias("id"))
    members = stored(members.union(members.select("centre", "block", F.col("centre").alias("id")).distinct()), "stars")
    total = members.join(nodes.select(F.col("doc_id").alias("id"), "n_shingles"), "id").agg(F.sum("n_shingles")).first()[0] or 0
    placed = members.join(sets, "id").withColumn("star", F.xxhash64("centre", "block"))
    tasks = F.pmod("star", F.lit(int(total) // TASK_SHINGLES + 1))
    return placed.groupBy(tasks).applyInArrow(_linked(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id of its group) and kept.

    Documents link when ``100 * intersection >= percent * union`` of their sets
    of ``width``-word shingles (A-Z in lower case).  A shorter text is one
    shingle.  Null, empty and blank texts have none and link with nothing.
    ``kept`` marks the document that stands for its group.  Ids must be unique.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(
        _described(width), "doc_id long, n_shingles long, key_a long, key_b long, signature binary"), "signatures")
    key = ["n_shingles", "key_a", "key_b"]
    filled = described.where("n_shingles > 0")
    copies = stored(filled.groupBy(*key).agg(F.min("doc_id").alias("rep")), "copies")
    nodes = filled.join(copies.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")

    buckets = nodes.select("doc_id", "signature").mapInArrow(_buckets, "id long, bucket long")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(stored(shared, "buckets"), "bucket"), "members")
    signed = nodes.select(F.col("doc_id").alias("id"), "signature")
    pairs = (members.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
             .join(signed.select(F.col("id").alias("a"), F.col("signature").alias("x")), "a")
             .join(signed.select(F.col("id").alias("b"), F.col("signature").alias("y")), "b"))
    links = stored(_confirmed(pairs.select("a", "b", "x", "y").mapInArrow(_alike(percent), "a long, b long"),
                              nodes, texts, width, percent), "links")

    links = links.union(_between_groups(members, components(links), nodes, texts, width, percent))
    groups = components(links).select(F.col("node").alias("rep"), "root")
    named = copies.join(groups, "rep", "left").select(*key, F.coalesce("root", "rep").alias("component"))
    return (described.drop("signature").join(named, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _between_groups(members: DataFrame, groups: DataFrame, nodes: DataFrame, texts: DataFrame,
                    width: int, percent: int) -> DataFrame:
    """Links between bucket members that are in different groups so far.

    Pairs with a bucket's centre have been decided.
    """
    placed = (members.where("id != centre and n > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", F.coalesce("root", "id").alias("grp"))
              .join(nodes.select(F.col("doc_id").alias("id"), "n_shingles"), "id"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    mixed = (placed.groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), blocks.alias("blocks"))
             .where("low < high").select("bucket", "blocks"))
    placed = stored(placed.join(mixed, "bucket"), "mixed")
    total = placed.agg(F.sum(F.col("n_shingles") * F.col("blocks"))).first()[0] or 0
    sets = _sets(placed.select("id"), texts, width)
    paired = (placed.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("part", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
              .withColumn("side", F.when(F.col("own") == F.col("other"), 3).when(F.col("own") < F.col("other"), 1).otherwise(2))
              .join(nodes.select(F.col("doc_id").alias("id"), "signature"), "id").join(sets, "id")
              .select("bucket", "part", "side", "id", "grp", "n_shingles", "signature", "shingles"))
    tasks = F.pmod("part", F.lit(int(total) // TASK_SHINGLES + 1))
    return paired.groupBy(tasks).applyInArrow(_joining_links(percent), "a long, b long").distinct()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=5, percent=85)

"""Nearest neighbours by inner product, found by counting hash collisions.

Each hash is one random projection, and an index block keeps its vectors sorted
by each of them.  A query opens a window around its own place in every sorted
array; vectors that fall into at least ``COLLISIONS`` of the windows are
candidates.  While a block yields too few, the windows widen by a fixed ratio,
which acts like hashing anew with wider buckets.  Candidates are then ranked by
their exact inner product in double precision.

To make a large inner product a small distance, vectors get one more
coordinate that brings them to equal length; for a query it is zero.

The index and the queries are cut into blocks of bounded size and every pair of
blocks is searched by itself, so no task holds all vectors.  Vectors that are
null, zero, or hold a null or non-finite component take no part; vectors of
different dimension do not meet.  Of rows that repeat an id, one counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 32
#: Windows a vector must share with the query.
COLLISIONS = 19
#: First half-width of a window, in units of the common length, and its growth.
WINDOW, RATIO = 1.0, 1.2
#: Candidates that a block must yield before the windows stop growing: a share of it and a number.
CANDIDATES, AT_LEAST = 0.45, 1000
#: Most vectors and most queries that one task holds.
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 4096


def _search(k: int, seed: int) -> Callable:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows = _nearest(*_arrays(vectors), *_arrays(queries), k, seed) if len(vectors) and len(queries) else np.zeros((3, 0))
        return pa.table({"query_id": pa.array(rows[0], pa.int64()), "vec_id": pa.array(rows[1], pa.int64()),
                         "score": pa.array(rows[2], pa.float64())})
    return search


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, float]:
    table = table.combine_chunks()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(len(table), -1), float(table["longest"][0].as_py())


def _nearest(ids: np.ndarray, vectors: np.ndarray, longest: float, query_ids: np.ndarray, queries: np.ndarray,
             _: float, k: int, seed: int) -> list[np.ndarray]:
    n, size = vectors.shape
    lines = np.random.default_rng(seed).standard_normal((size + 1, PROJECTIONS))
    unit = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (unit * unit).sum(axis=1)))
    places = (unit @ lines[:-1] + rest[:, None] * lines[-1]).T
    order = np.argsort(places, axis=1, kind="stable")
    arrays = np.take_along_axis(places, order, axis=1)
    # Where each vector stands in each sorted array: a window is then a range of ranks.
    ranks = np.empty((PROJECTIONS, n), np.uint16)
    np.put_along_axis(ranks, order, np.arange(n, dtype=np.uint16)[None], axis=1)
    lengths = np.sqrt((queries * queries).sum(axis=1))
    centres = ((queries / lengths[:, None]) @ lines[:-1]).T
    wanted = min(n, AT_LEAST + k + int(CANDIDATES * n))
    rough = vectors.astype(np.float32)
    out, width, left = [], WINDOW, np.arange(len(queries))
    while len(left):
        edges = [[np.searchsorted(a, c[left] + move, side=side) for a, c in zip(arrays, centres, strict=True)]
                 for move, side in ((-width, "left"), (width, "right"))]
        low, high = np.array(edges[0]), np.array(edges[1])
        wider = []
        for i, q in enumerate(left):
            span = (high[:, i] - low[:, i]).astype(np.uint16)[:, None]
            counts = (ranks - low[:, i].astype(np.uint16)[:, None] < span).sum(axis=0, dtype=np.uint8)
            found = np.flatnonzero(counts >= COLLISIONS)
            if len(found) < wanted and span.min() < n:
                wider.append(q)
            else:
                out.append(_best(ids, vectors, rough, found, query_ids[q], queries[q], k))
        left, width = np.array(wider, np.int64), width * RATIO
    return [np.concatenate(x) for x in zip(*out, strict=True)]


def _best(ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, found: np.ndarray, query_id: int,
          query: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k largest inner products among the candidates, ties to smaller ids."""
    found = found[ids[found] != query_id]
    score = rough[found] @ query.astype(np.float32)
    # Huge components overflow the rough scores; then the exact ones decide alone.
    if len(found) > k and np.isfinite(score).all():
        edge = np.partition(score, len(score) - k)[len(score) - k]
        found = found[score >= edge - 1e-4 * np.abs(score).max()]
    # Summed row by row, so that equal vectors have equal scores.
    score = (vectors[found] * query).sum(axis=1)
    best = np.lexsort((ids[found], -score))[:k]
    return np.full(len(best), query_id), ids[found[best]], score[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank, vec_id and score.

    Both tables have vec_id and vector (array<double>); a query never finds its own id.
    """
    whole = ("vector is not null and size(vector) > 0 and vec_id is not null and exists(vector, x -> x != 0)"
             " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    vectors = vectors.select("vec_id", "vector").where(whole).dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    queries = queries.select("vec_id", "vector").where(whole).dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    n, longest = vectors.agg(F.count("*"), F.max(length)).first()
    blocks, groups = n // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1

    def cut(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .withColumn("longest", F.lit(float(longest or 1.0))))

    left = cut(vectors, "block", blocks, "part", groups).groupBy("size", "block", "part")
    right = cut(queries, "part", groups, "block", blocks).groupBy("size", "block", "part")
    found = left.cogroup(right).applyInArrow(_search(k, seed), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))

"""Neighbour search against all inner products."""

from __future__ import annotations

import numpy as np

from labsort.llm.neighbours import nearest


def test_recall_ties_and_vectors_that_take_no_part(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 16))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None, *[1.0] * 15]), (5004, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found: dict[int, list] = {}
    for r in nearest(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 100):
        score = (vectors * vectors[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20].tolist()) & set(found[q]))
    assert hits >= 0.9 * 20 * 30 and not {5000, 5001, 5002, 5003} & set(found)
    copies = [i for i in found[0] if 100 <= i < 140]
    assert copies == list(range(100, 100 + len(copies))) and copies
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_a_huge_vector_takes_no_neighbours_from_others(spark):
    vectors = np.random.default_rng(5).standard_normal((300, 8))
    vectors[7] *= 1e60
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0")).collect()
    for query in range(0, 300, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.argsort(-score) if i != query][:20]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best

"""Connected components of a link table, without gathering it anywhere.

Alternating star operations: each round points nodes at the smallest neighbour,
first for larger neighbours, then for smaller ones, until nothing changes.
The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsort.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, root): root is the smallest node that node reaches.

    Only nodes with a link to another node get a row.  Nulls link nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = stored(edges.where("node > root").distinct(), "links")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if seen[0] == 0 or seen == before:
            return edges
        before = seen
        edges = stored(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at its smallest neighbour."""
    both = edges.select("node", F.col("root").alias("other")).union(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), "least")
    return moved.union(least).select("node", F.col("least").alias("root")).distinct()

"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns; conversations that start with it
are its members.  A turn is stored by the digest of its role and text, and a
node by the sums of its turns' digests, so a prefix of any length has a key of
fixed size.

Most prefixes belong to one conversation only.  A count-min sketch of all
prefix keys screens them: an estimate of one proves that nobody else has the
prefix, so everything below it is written down at once.  Only the other
prefixes are grouped exactly.  A sketch that is too small for its input sends
more prefixes to the exact grouping and changes no result.

Figures over a node's whole subtree need no walk through the levels.  Each node
is represented by its smallest member, and a member that represents a node also
represents every node that it passes further down.  So a member adds to a node
what it repeats from there until it first represents one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsort.functions.ordering import number_within
from labsort.llm.storage import stored
from labsort.session import released

#: Turns of one conversation that a task numbers together.
BLOCK_TURNS = 4096
#: Cells per sketch row, as a power of two: four or more per prefix within these bounds.
CELL_BITS = (15, 27)
#: Bits in one row of Spark's bitmap functions.
BITMAP_BITS = 32768

NODE = ["depth", "key_a", "key_b"]
PARENT = ["up_depth", "up_a", "up_b"]
SUMS = ["sum_0", "sum_1", "sum_2", "sum_3"]


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their depth (from 1), two digests and the bytes of their text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.left(text, F.lit(32)).alias("start"), F.xxhash64(role, text).alias("digest_a"),
        F.xxhash64(text, F.lit(1), role).alias("digest_b"), F.octet_length(text).cast("long").alias("bytes"))
    rows = rows.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    order = [F.col("turn").asc_nulls_first(), "role", "start", "digest_a"]
    with released():
        return stored(number_within(rows, ["conv_id"], ["block"], order, "depth")
                      .select("conv_id", "depth", "digest_a", "digest_b", "bytes"), "turns")


def _halves(digest: Column) -> list[Column]:
    # Sums of 32-bit halves stay far from the limits of a long.
    return [digest.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(digest, 32)]


def _running(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column by its sum up to and including the row, per conversation.

    Blocks of a conversation are summed apart and then joined with what came before.
    """
    rows = rows.withColumn("part", F.floor(F.col("depth") / BLOCK_TURNS))
    parts = rows.groupBy("conv_id", "part").agg(*[F.sum(c).alias(f"all_{c}") for c in columns])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", *[F.coalesce(F.sum(f"all_{c}").over(earlier), F.lit(0)).alias(f"all_{c}") for c in columns])
    inside = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.sum(c).over(inside).alias(f"own_{c}") for c in columns])
    kept = [c for c in rows.columns if c != "part" and not c.startswith("own_") and c not in columns]
    return rows.join(parts, ["conv_id", "part"]).select(
        *kept, *[F.col(c).alias(f"one_{c}") for c in columns],
        *[(F.col(f"own_{c}") + F.col(f"all_{c}")).alias(c) for c in columns])


def _keys(sums: list[Column], names: list[str]) -> list[Column]:
    return [F.xxhash64(*sums).alias(names[0]), F.xxhash64(F.lit(1), *reversed(sums)).alias(names[1])]


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and depth: its node, the node above, bytes before it and in all."""
    turns = _numbered(turns)
    digests = [*_halves(F.xxhash64("depth", "digest_a", "digest_b")), *_halves(F.xxhash64("digest_b", "digest_a", "depth"))]
    sums = _running(turns.select("conv_id", "depth", "bytes", *[d.alias(s) for d, s in zip(digests, SUMS, strict=True)]),
                    [*SUMS, "bytes"])
    lengths = turns.groupBy("conv_id").agg(F.max("depth").alias("length"), F.sum("bytes").alias("total"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        lengths = (lengths.join(known, "conv_id", "full_outer")
                   .select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("length", "total")]))
    lengths = stored(lengths, "lengths")
    below = sums.join(lengths, "conv_id").select(
        "conv_id", "depth", *_keys([F.col(s) for s in SUMS], NODE[1:]), (F.col("depth") - 1).alias("up_depth"),
        *_keys([F.col(s) - F.col(f"one_{s}") for s in SUMS], PARENT[1:]),
        (F.col("bytes") - F.col("one_bytes")).alias("before"), "total", (F.col("depth") == F.col("length")).alias("last"))
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    top = lengths.select(
        "conv_id", zero.alias("depth"), *_keys([zero] * 4, NODE[1:]), *[none.alias(c) for c in PARENT],
        zero.alias("before"), "total", (F.col("length") == 0).alias("last"))
    return stored(below.unionByName(top), "prefixes")


def _screen(prefixes: DataFrame) -> Column:
    """Whether the node above a row may have more than one member, by a count-min sketch."""
    low, high = CELL_BITS
    cells = 1 << min(high, max(low, (4 * prefixes.count()).bit_length()))
    cell = F.explode(F.array(F.pmod("key_a", F.lit(cells)) + 1, F.pmod("key_b", F.lit(cells)) + 1 + cells)).alias("cell")
    several = prefixes.select(cell).groupBy("cell").count().where("count > 1")
    bitmaps = (several.groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect())
    table = np.zeros((2 * cells // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in bitmaps:
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = prefixes.sparkSession.sparkContext.broadcast(table.reshape(-1))

    @F.pandas_udf("boolean")
    def may_be_shared(key_a: pd.Series, key_b: pd.Series) -> pd.Series:
        found = np.ones(len(key_a), bool)
        for row, key in enumerate((key_a, key_b)):
            at = key.to_numpy(np.int64) % cells + row * cells
            found &= (shared.value[at >> 3] >> (at & 7) & 1).astype(bool)
        return pd.Series(found)

    return may_be_shared(F.coalesce("up_a", "key_a"), F.coalesce("up_b", "key_b"))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined member ids, from rows in order of node and id."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            ids = ",".join(map(str, batch.column(3).slice(start, end - start).to_pylist())).encode()
            key = tuple(keys[start].tolist())
            if key == node:
                digest.update(b"," + ids)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids)
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], [*NODE, "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` holds conv_id, turn, role and text.  Turns are ordered by turn,
    null first; equal ones by role and text.  Repeated rows are turns of their
    own, null roles and texts are empty, and rows without conv_id are left out.
    ``conversations`` may name further conversations, without any turn.  No
    conversations give no rows.

    Columns: conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (bytes of text that members below and at
    the node repeat) and ends_sha256 (digest of the ids of members that end here).
    """
    prefixes = _prefixes(turns, conversations)
    screened = stored(prefixes.withColumn("exact", _screen(prefixes)), "screened")
    nothing, one = F.sha2(F.lit(""), 256), F.lit(1).cast("long")
    alone = screened.where("not exact").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))

    members = screened.where("exact").drop("exact")
    nodes = stored(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.min("before").alias("before"), *[F.min(c).alias(c) for c in PARENT]), "nodes")
    represented = nodes.groupBy(F.col("first").alias("conv_id")).agg(
        F.min("before").alias("repeats_until"), F.bool_or(F.expr("n_ends = n_convs or n_convs = 1")).alias("has_leaf"))
    below = members.join(represented, "conv_id", "left").groupBy(*NODE).agg(
        F.count_if("has_leaf").alias("n_leaves"),
        F.sum(F.greatest(F.coalesce("repeats_until", "total") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    ends = (members.where("last").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digests, "depth long, key_a long, key_b long, ends_sha256 string"))
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE, strict=True)]).agg(
        F.count("*").alias("n_children"))
    above = nodes.select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT, strict=True)], F.col("first").alias("parent_conv_id"))
    shared = (nodes.join(below, NODE).join(ends, NODE, "left").join(children, NODE, "left").join(above, PARENT, "left")
              # A missing node above was written down as belonging to this conversation alone.
              .select(F.col("first").alias("conv_id"), "depth",
                      F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "first")).alias("parent_conv_id"), "n_convs",
                      F.coalesce("n_children", (F.col("n_convs") - F.col("n_ends")).cast("long")).alias("n_children"),
                      "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
    return shared.unionByName(alone)

"""Ordered numbering and fill-forward without one task per group.

A plain ``row_number().over(Window.partitionBy(order))`` sorts a whole group
in one task.  One customer order, plate or log file may hold a large share of
all rows, so the helpers here work in two levels: rows are cut into blocks by
a coarse key that follows the sort order, each block is numbered on its own,
and block offsets come from a running sum over per-block counts -- a window
over one row per block, which stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsort.session import reused


def number_within(df: DataFrame, group_cols: list[str], block_cols: list[str],
                  order_cols: list[Column | str], alias: str) -> DataFrame:
    """Add ``alias`` = 1, 2, ... within ``group_cols`` in ``order_cols`` order.

    ``block_cols`` must be columns of ``df`` whose ascending order agrees
    with ``order_cols`` (sorting by ``order_cols`` never puts a later block
    first), for example ``row_no div 4096``.
    """
    df = reused(df)
    in_block = Window.partitionBy(*group_cols, *block_cols).orderBy(*order_cols)
    numbered = df.withColumn("__rn", F.row_number().over(in_block))
    sizes = df.groupBy(*group_cols, *block_cols).agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*group_cols).orderBy(*block_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    offsets = offsets.drop("__n")
    keys = group_cols + block_cols
    renamed = offsets.select(*[F.col(c).alias(f"__k_{c}") for c in keys], "__offset")
    cond = reduce(lambda a, b: a & b,
                  [numbered[c].eqNullSafe(renamed[f"__k_{c}"]) for c in keys])
    joined = numbered.join(renamed, cond, "inner")
    return (joined.withColumn(alias, (F.col("__offset") + F.col("__rn")).cast("bigint"))
            .drop("__rn", "__offset", *[f"__k_{c}" for c in keys]))


def last_marker_at_or_before(df: DataFrame, group_cols: list[str], order_col: str,
                             is_marker: Column, alias: str, block_size: int = 4096) -> DataFrame:
    """Add ``alias`` = greatest ``order_col`` of a marker row at or before each row.

    Used to attach continuation lines of a log file to the event line above
    them.  Null when no marker precedes the row in its group.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")
    with_block = reused(df.withColumn("__block", block).withColumn("__marker", is_marker))
    upto = (Window.partitionBy(*group_cols, "__block").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0))
    in_block = with_block.withColumn(
        "__in_block", F.max(F.when(F.col("__marker"), F.col(order_col))).over(upto))
    # One row per block with its last marker (null when it has none); the
    # running max over earlier blocks carries a marker across marker-less blocks.
    blocks = (with_block.groupBy(*group_cols, "__block")
              .agg(F.max(F.when(F.col("__marker"), F.col(order_col))).alias("__block_last")))
    earlier = (Window.partitionBy(*group_cols).orderBy("__block")
               .rowsBetween(Window.unboundedPreceding, -1))
    prev = (blocks.withColumn("__prev", F.max("__block_last").over(earlier))
            .drop("__block_last"))
    out = in_block.join(prev, [*group_cols, "__block"], "left")
    return (out.withColumn(alias, F.coalesce(F.col("__in_block"), F.col("__prev")))
            .drop("__block", "__marker", "__in_block", "__prev"))

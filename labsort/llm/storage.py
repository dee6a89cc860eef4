"""Tables that one run writes for itself in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.session import checkpoint_root, shuffles_removed


def new_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    Later steps read files instead of computing the rows again, and losing an
    executor loses nothing that was written.
    """
    path = new_path(df.sparkSession, purpose)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most rows of a key table that is sent whole to every task (some tens of megabytes at most).
SMALL = 500_000


def small_side(keys: DataFrame) -> DataFrame:
    """A stored key table, marked for broadcast if it has at most ``SMALL`` rows.

    Beyond that the join shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() <= SMALL else keys

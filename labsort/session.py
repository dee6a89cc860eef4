"""Spark session defaults and the shared work folder.

All jobs assume a UTC session time zone (timestamps in the tables are UTC
instants or zone-less local times) and adaptive query execution, which
coalesces small shuffle partitions, splits skewed join partitions (one pooled
batch can hold a large share of all rows) and turns joins against small
per-batch tables into broadcast joins only after measuring them at run time.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "labsort",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode
    session without the setting (a developer machine or a test) gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "jobs can write their staging output and cut lineage")
    folder = tempfile.mkdtemp(prefix="labsort-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, purpose: str, mounted: bool = False) -> str:
    """A new, unique folder below the checkpoint root for one run's output.

    Spark writers accept any file system URI (``hdfs://``, ``s3a://``, ...)
    and create the folder themselves.  ``mounted=True`` is for writers that
    open files directly on executors: they need a path every executor sees
    as a mounted folder, so a checkpoint root on another file system is
    refused and the caller must name such a folder.
    """
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    scheme = root.split("://", 1)[0] if "://" in root else ""
    if scheme:
        if mounted:
            raise ValueError(
                f"the checkpoint folder {root} is not a mounted path; pass an "
                "output folder that every executor mounts")
        return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    return folder


def io_width(spark: SparkSession) -> int:
    """Number of tasks for work done on executors per file.

    A plan row there (a path to open, a file to copy) is tiny next to the
    bytes it moves, so adaptive execution, which merges shuffle partitions
    by their size, would pack all of them into a handful of tasks.  File
    work therefore always shuffles to an explicit partition count: every
    core of the cluster, or the configured shuffle partitions if larger.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Delete the shuffle files of each query in the block as soon as it has ended.

    Spark otherwise keeps them on the executors' disks until the driver
    collects garbage, so those of many steps in a row add up.  Meant for
    queries whose result is stored: nobody reads their shuffles again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    if before == "true":
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared(df):
    """Materialize a table that several later plans read, cutting its lineage.

    The rows are written to the shared checkpoint folder (reliable
    checkpoint), so later plans start from a small leaf instead of
    re-deriving the table in every branch, and a lost executor does not
    force recomputation from the raw inputs.  Partitioning is preserved.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.checkpoint(eager=True)


def bucketed(df, *keys: str):
    """Store a table dealt out by ``keys``, so that later joins and aggregates on them shuffle nothing.

    Spark knows such a table by its catalog entry only; its files lie in the
    shared checkpoint folder.  Inside ``released()`` the entry is dropped when
    the block ends.
    """
    spark = df.sparkSession
    width = io_width(spark)
    name = f"labsort_{uuid.uuid4().hex}"
    (df.repartition(width, *keys).write.bucketBy(width, *keys)
     .option("path", f"{checkpoint_root(spark).rstrip('/')}/{name}").saveAsTable(name))
    _at_the_end(lambda: spark.sql(f"DROP TABLE IF EXISTS {name}"))
    return spark.table(name)


_SCOPES = threading.local()


def _at_the_end(release) -> None:
    """Call ``release`` when the innermost ``released()`` block of this thread ends."""
    stack = getattr(_SCOPES, "stack", None)
    if stack:
        stack[-1].append(release)


def reused(df):
    """Keep a DataFrame that two branches of one operator read.

    Lazy: the first branch to run fills the cache, the second reads it.
    Memory and disk storage lets large inputs spill; lost blocks are
    recomputed from lineage.  Inside ``released()`` the cache is dropped
    when the block ends.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _at_the_end(kept.unpersist)
    return kept


@contextmanager
def released():
    """Let go, on leaving the block, of what ``reused`` and ``bucketed`` kept in it.

    A cached Dataset stays cached until it is unpersisted, so code that runs
    the same operators again and again (a micro-batch handler, a job run in a
    loop) must finish all its actions inside this block.  Scopes are per
    thread: each stream runs its handler on its own thread.
    """
    stack = getattr(_SCOPES, "stack", None)
    if stack is None:
        stack = _SCOPES.stack = []
    stack.append([])
    try:
        yield
    finally:
        for release in stack.pop():
            release()

"""Upload readiness from periodic size polls.

An upload is ready when its visible total size is non-zero and unchanged
since a poll at least ``interval`` earlier; a single file is ready on the
same rule for its own size.  Only totals are compared, so offsetting changes
look stable.  The comparison is a range frame over each batch's (or file's)
polls ordered by time: one row per poll, so the sorted groups stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsort.sources.tables import one_copy

DEFAULT_INTERVAL_SECONDS = 10
# Lower-cased system file names that never count towards an upload's size.
HIDDEN_SYSTEM_FILES = ["thumbs.db", "desktop.ini", ".ds_store", "ntuser.dat", "iconcache.db"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """A row repeated in one poll counts once."""
    return one_copy(polls)


def directory_sizes(polls: DataFrame) -> DataFrame:
    """Visible bytes and files of each batch at each poll."""
    hidden = ", ".join(f"'{n}'" for n in HIDDEN_SYSTEM_FILES)
    counted = f"(NOT is_dir AND NOT startswith(name, '.') AND lower(name) NOT IN ({hidden}))"
    return (distinct_polls(polls)
            .withColumn("batch", F.expr("substring_index(path, '/', 1)"))
            .groupBy("batch", "observed_at")
            .agg(F.expr(f"CAST(coalesce(sum(IF({counted}, coalesce(size, 0), 0)), 0) AS BIGINT) AS total_bytes"),
                 F.expr(f"count_if({counted}) AS files")))


def _earlier(partition: list[str], interval_seconds: float) -> Window:
    """Rows observed at least ``interval`` before the current one."""
    micros = int(round(interval_seconds * 1_000_000))
    return (Window.partitionBy(*partition).orderBy(F.expr("unix_micros(observed_at)"))
            .rangeBetween(Window.unboundedPreceding, -micros))


def batch_readiness(sizes: DataFrame, interval_seconds: float = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per batch and poll: ready when the total is non-zero and equal to the
    total of the latest poll at least ``interval`` earlier."""
    w = _earlier(["batch"], interval_seconds)
    with_prev = sizes.select(
        "batch", "observed_at", "total_bytes",
        F.last("total_bytes").over(w).alias("__prev"),
        F.last("observed_at").over(w).alias("__prev_at"))
    return with_prev.selectExpr(
        "batch", "observed_at", "total_bytes",
        "coalesce(__prev_at IS NOT NULL AND total_bytes > 0 AND total_bytes = __prev, false) AS ready")


def file_readiness(polls: DataFrame, interval_seconds: float = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per file and poll: ready when the size is non-zero and equal to the size
    at the latest poll at least ``interval`` earlier."""
    files = distinct_polls(polls.filter("NOT is_dir")).select("root", "path", "observed_at", "size")
    w = _earlier(["root", "path"], interval_seconds)
    with_prev = files.select(
        "path", "observed_at", "size",
        F.last("size").over(w).alias("__prev"), F.last("observed_at").over(w).alias("__prev_at"))
    return with_prev.selectExpr(
        "path", "observed_at", "size",
        "coalesce(__prev_at IS NOT NULL AND size > 0 AND size = __prev, false) AS ready")


def stalled_uploads(readiness: DataFrame) -> DataFrame:
    """Batches whose latest poll is not ready, with how long they were watched."""
    per_batch = readiness.groupBy("batch").agg(
        F.expr("count(1) AS polls"), F.expr("min(observed_at) AS first_observed_at"),
        F.expr("max(struct(observed_at, ready, total_bytes)) AS __last"),
        F.expr("bool_or(ready) AS __any_ready"))
    return per_batch.filter("NOT __last.ready").selectExpr(
        "batch", "polls", "first_observed_at", "__last.observed_at AS last_observed_at",
        "__last.total_bytes AS last_total_bytes", "__any_ready AS ever_ready")


def settle_points(readiness: DataFrame) -> DataFrame:
    """Polls where a batch becomes ready: ready now, and not ready (or absent) at its previous poll."""
    w = Window.partitionBy("batch").orderBy("observed_at")
    return (readiness.withColumn("__before", F.lag("ready").over(w))
            .filter("ready AND NOT coalesce(__before, false)")
            .selectExpr("batch", "observed_at AS ready_at", "total_bytes"))


def settle_times(readiness: DataFrame) -> DataFrame:
    """How long each upload took to settle: one row per settle point.

    An upload is watched from the batch's first poll after its previous
    settle point (its first poll, for the first upload) until the poll where
    it becomes ready.  Polls after a batch's last settle point belong to an
    upload still in progress (see ``stalled_uploads``) and give no row.
    """
    w = Window.partitionBy("batch").orderBy("observed_at")
    marked = (readiness.withColumn("__before", F.lag("ready").over(w))
              .withColumn("__settles", F.expr("ready AND NOT coalesce(__before, false)")))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    numbered = marked.withColumn(
        "upload_no", F.coalesce(F.sum(F.expr("CAST(__settles AS INT)")).over(earlier), F.lit(0)) + 1)
    per_upload = numbered.groupBy("batch", "upload_no").agg(
        F.expr("min(observed_at) AS watched_from"), F.expr("count(1) AS polls"),
        F.expr("max(IF(__settles, struct(observed_at, total_bytes), NULL)) AS __settle"))
    return per_upload.filter("__settle IS NOT NULL").selectExpr(
        "batch", "CAST(upload_no AS BIGINT) AS upload_no", "watched_from", "__settle.observed_at AS ready_at",
        "(unix_micros(__settle.observed_at) - unix_micros(watched_from)) / 1000000.0D AS wait_seconds",
        "polls", "__settle.total_bytes AS total_bytes")

"""Sorting again what failed splits lost, from the archive.

A split archives its upload whether or not it worked, so nothing retries a
failed one.  A recovery takes every batch whose latest attempt failed as a
whole or lost samples, sorts just those samples again, and records that as a
new attempt: what it recovers is not retried, what fails again is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.functions.text import quoted
from labsort.operators import manifest, outcomes, retire, routing
from labsort.plans import outputs
from labsort.plans.stages import task_id_sql
from labsort.session import released, shared
from labsort.sinks import tables, writers
from labsort.sources.files import Mount
from labsort.sources.tables import COPY_ERRORS, DEFAULT_LAYOUT, SCHEMAS, SPLIT_ATTEMPTS, Layout
from labsort.streaming import state


def lost_splits(inventory: DataFrame, attempts: DataFrame, copy_errors: DataFrame,
                layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Batches that left the inbox although their latest attempt lost all (scope 'batch') or some samples."""
    waiting = inventory.filter(F.col("root") == layout.inbox).select(F.expr("substring_index(path, '/', 1)").alias("batch"))
    lossy = copy_errors.select("batch", "task_id").distinct().withColumn("__lossy", F.lit(True))
    return (outcomes.latest_attempts(attempts).filter("ended_at IS NOT NULL").join(waiting, "batch", "left_anti")
            .join(lossy, ["batch", "task_id"], "left")
            .selectExpr("batch", "task_id", "CASE WHEN error_message IS NOT NULL THEN 'batch' WHEN __lossy THEN 'samples' END AS scope")
            .filter("scope IS NOT NULL"))


def recover_failures(spark: SparkSession, inventory: DataFrame, attempts: DataFrame, copy_errors: DataFrame,
                     result_dir: str, run_id: str, retries_dir: str, mount: Mount = "",
                     layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Sort lost samples again; one row per batch with samples tried, samples failed and files written.

    ``retries_dir`` keeps the attempts and copy errors of all recoveries; they
    count as later attempts of their batches.  A run repeated under its id
    replaces its own.  Archived uploads are only read, and a sample that fails
    stops no other.
    """
    folders = {name: os.path.join(retries_dir, name) for name in (SPLIT_ATTEMPTS, COPY_ERRORS)}

    def with_retries(rows: DataFrame, name: str) -> DataFrame:
        stored = state.read_or_empty(spark, folders[name], f"{SCHEMAS[name]}, run_id STRING, step STRING")
        return rows.unionByName(stored.filter(F.col("run_id") != run_id).select(*rows.columns))

    with released():
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        errors = with_retries(copy_errors, COPY_ERRORS)
        lost = shared(lost_splits(inventory, with_retries(attempts, SPLIT_ATTEMPTS), errors, layout))
        archived = routing.locate_samples(inventory.filter(F.col("root") == layout.archive), layout)
        entries = routing.by_sample(archived.join(lost, "batch", "left_semi"))
        named = errors.join(lost.filter("scope = 'samples'"), ["batch", "task_id"], "left_semi").select("batch", "sample")
        wanted = (entries.filter("sample IS NOT NULL").select("batch", "sample").distinct()
                  .join(lost.select("batch", "scope"), "batch"))
        samples = shared(wanted.filter("scope = 'batch'").unionByName(
            wanted.filter("scope = 'samples'").join(named, ["batch", "sample"], "left_semi")).drop("scope"))
        routed = shared(routing.route_files(entries).join(samples, ["batch", "sample"], "left_semi"))

        plan = outputs.tree_plan(samples, routed, lost.select("batch", F.lit(layout.archive).alias("source_root")))
        failed = shared(writers.write_tree(plan, result_dir, mount).filter("error IS NOT NULL")
                        .selectExpr("batch", "get(split(target_path, '/'), 1) AS sample", "error")
                        .groupBy("batch", "sample").agg(F.min("error").alias("error")))
        files = routed.groupBy("batch", "sample").agg(F.count("*").alias("files"))
        counts = shared(samples.join(failed, ["batch", "sample"], "left").join(files, ["batch", "sample"], "left")
                        .groupBy("batch").agg(F.count("*").alias("samples"), F.expr("count_if(error IS NOT NULL) AS failed"),
                                              F.expr("coalesce(sum(files) FILTER (WHERE error IS NULL), 0) AS files")))

        ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        retries = counts.selectExpr(
            f"{task_id_sql(run_id)} AS task_id", "batch", *[f"CAST({quoted(at.isoformat(sep=' '))} AS TIMESTAMP_NTZ) AS {name}"
                                                           for name, at in (("started_at", started), ("ended_at", ended))],
            "CAST(NULL AS STRING) AS error_message")
        # The errors first: an attempt without them would look like a full recovery.
        tables.replace_run(failed.selectExpr(f"{task_id_sql(run_id)} AS task_id", "batch", "sample", "error"),
                           folders[COPY_ERRORS], run_id, "recover")
        tables.replace_run(retries, folders[SPLIT_ATTEMPTS], run_id, "recover")
        return shared(
            lost.join(counts, "batch", "left").join(retire.delivered_batches(manifest.result_tree(inventory, layout)), "batch", "left")
            .selectExpr("batch", "task_id", "scope", "coalesce(samples, 0) AS samples", "coalesce(failed, 0) AS failed",
                        "coalesce(files, 0) AS files",
                        "CASE WHEN samples IS NULL THEN 'no_source' WHEN failed > 0 THEN 'partial' ELSE 'recovered' END AS status",
                        "coalesce(delivered, false) AS delivered"))

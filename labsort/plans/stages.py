"""Whole jobs: stage 1 (split) and stage 2 (deliver) over all batches at once.

Both follow the same shape: decide with DataFrame operators which batches
are due, write every output file through the distributed writers, and record
the outcome in tables.  One failing sample or batch never stops the others:
errors are rows.  Side tables are Parquet folders on shared storage:

* ledger   -- task log events (``record_tasks`` rows) per ``run_id`` and step
* history  -- one outcome row per split task, per ``run_id``
* listing  -- the inbox/archive listing after retirement, one partition per batch
* journal  -- batches that a delivery run was about to publish, per ``run_id``

A run that is repeated under its id replaces what it recorded before.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.functions.text import quoted
from labsort.operators import delivery, manifest, outcomes, readiness, retire, routing, tasklog
from labsort.operators.manifest import PLATES_FOLDER_SUFFIX, RESULT_MARKER_SUFFIX
from labsort.plans import outputs
from labsort.session import io_width, released, shared
from labsort.sinks import tables, writers
from labsort.sources.files import Mount
from labsort.sources.tables import DEFAULT_LAYOUT, Layout
from labsort.streaming import state


def _record(df: DataFrame, folder: str | None, run_id: str, step: str) -> None:
    if folder:
        tables.replace_run(df, folder, run_id, step)


def task_id_sql(run_id: str) -> str:
    """Id of the task that a run gives each ``batch``."""
    return (f"regexp_replace(substring(sha2(concat({quoted(run_id)}, '/', batch), 256), 1, 32), "
            r"r'^(.{8})(.{4})(.{4})(.{4})(.{12})$', '$1-$2-$3-$4-$5')")


# ---- stage 1 ----------------------------------------------------------------------

def latest_readiness(polls: DataFrame, interval_seconds: float = readiness.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Whether each polled batch was ready at its latest poll."""
    return (readiness.batch_readiness(readiness.directory_sizes(polls), interval_seconds)
            .groupBy("batch").agg(F.expr("max(struct(observed_at, ready)).ready AS ready")))


def ready_batches(entries: DataFrame, polls: DataFrame,
                  interval_seconds: float = readiness.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Batches with samples whose latest poll is ready, or that were never polled."""
    with_samples = routing.sample_folders(entries).select("batch").distinct()
    return (with_samples.join(latest_readiness(polls, interval_seconds), "batch", "left")
            .filter("ready IS NULL OR ready").select("batch"))


def store_listing(listing: DataFrame, attempted: DataFrame, folder: str) -> None:
    """Store the listing after retirement: whole at first, later only the batches that left the inbox."""
    rows = shared(listing.withColumn("batch", F.expr("substring_index(path, '/', 1)")))
    if state.exists(folder):
        rows = rows.join(attempted, "batch", "left_semi")
    tables.replace_partitions(rows, folder, "batch", touched=attempted)


@dataclass
class Split:
    """What a split did: a row per sample, an outcome per batch, and the entries written to the result tree."""

    samples: DataFrame
    outcomes: DataFrame
    written: DataFrame


def split_batches(spark: SparkSession, inventory: DataFrame, polls: DataFrame, result_dir: str,
                  run_id: str, **options) -> DataFrame:
    """The samples of ``run_split``, which takes the same arguments."""
    return run_split(spark, inventory, polls, result_dir, run_id, **options).samples


def run_split(spark: SparkSession, inventory: DataFrame, polls: DataFrame, result_dir: str,
              run_id: str, mount: Mount = "", ledger_dir: str | None = None,
              history_dir: str | None = None, listing_dir: str | None = None,
              mode: str = "archive", layout: Layout = DEFAULT_LAYOUT, started_at: dt.datetime | None = None,
              interval_seconds: float = readiness.DEFAULT_INTERVAL_SECONDS) -> Split:
    """Split every settled inbox batch; one row per sample of a split batch.

    The START event of every batch is recorded before any file is copied.
    A batch whose own folder cannot be created has failed as a whole.  Task
    ids derive from ``run_id`` and the batch, and a run repeated under its id
    replaces the events and outcomes it recorded before.
    """
    started = started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    inbox_only = inventory.filter(F.col("root") == layout.inbox)
    entries = routing.by_sample(routing.locate_samples(inbox_only, layout, include_archive=False))
    due = shared(ready_batches(entries, polls, interval_seconds))
    entries = entries.join(due, "batch", "left_semi")
    profiles = routing.profile_samples(entries)
    routed = shared(routing.route_files(entries, profiles))
    samples = routing.sample_folders(entries)

    runs = shared(due.selectExpr(f"{task_id_sql(run_id)} AS task_id", "batch",
                                 f"CAST({quoted(started.isoformat(sep=' '))} AS TIMESTAMP_NTZ) AS started_at"))
    start_events = tasklog.start_events(runs.selectExpr(
        "task_id", "batch", "CAST(0 AS BIGINT) AS size_bytes", "started_at AS start_time"))
    _record(start_events, ledger_dir, run_id, "start")

    plan = outputs.batch_folders(due).unionByName(
        outputs.tree_plan(samples, routed, due.withColumn("source_root", F.lit(layout.inbox))))
    receipts = writers.write_tree(plan, result_dir, mount)
    batch_errors = (receipts.filter("error IS NOT NULL AND target_path = batch")
                    .selectExpr("batch", "error AS error_message"))
    copy_errors = (receipts.filter("error IS NOT NULL AND bytes IS NULL AND target_path != batch")
                   .selectExpr("batch", "get(split(target_path, '/'), 1) AS sample", "error")
                   .groupBy("batch", "sample").agg(F.min("error").alias("error")))
    classified = shared(outcomes.classify_samples(entries, routed, copy_errors))
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    attempts = runs.join(batch_errors, "batch", "left").selectExpr(
        "task_id", "batch", "started_at", f"CAST({quoted(ended.isoformat(sep=' '))} AS TIMESTAMP_NTZ) AS ended_at",
        "error_message")
    batch_results = shared(outcomes.batch_outcomes(classified, attempts, layout))
    _record(tasklog.record_tasks(batch_results).filter("seq = 2"), ledger_dir, run_id, "end")
    _record(batch_results, history_dir, run_id, "end")
    if listing_dir:
        store_listing(retire.retire_batches(inventory, batch_results, mode, layout),
                      retire.attempted_batches(inventory, batch_results, layout), listing_dir)
    counts = outcomes.sample_category_counts(classified, routed)
    rows = (counts.join(classified.select("batch", "sample", "classification", "error"), ["batch", "sample"])
            .select("batch", "sample", "classification", "bam", "var", "sequence", "qc", "error"))
    written = (receipts.filter("error IS NULL").drop("error")
               .join(plan.select("target_path", "is_dir", "mtime"), "target_path")
               .selectExpr("target_path AS path", "is_dir", "bytes AS size", "mtime"))
    return Split(rows, batch_results, written)


# ---- stage 2 ----------------------------------------------------------------------

def _plate_tree_plan(layout_rows: DataFrame, tree: DataFrame, result_root: str) -> DataFrame:
    """Plate folders holding whole copies of the stage 1 sample folders."""
    base = f"concat(batch, '{RESULT_MARKER_SUFFIX}/', batch, {quoted(PLATES_FOLDER_SUFFIX)}, '/', plate_key)"
    empty = layout_rows.filter("sample IS NULL").selectExpr(
        "batch", f"{base} AS target_path", "true AS is_dir", "CAST(NULL AS STRING) AS source",
        "CAST(NULL AS TIMESTAMP) AS mtime")
    under = tree.filter("depth >= 2").selectExpr(
        "batch", "get(parts, 1) AS sample", "array_join(slice(parts, 3, greatest(depth - 2, 0)), '/') AS rest",
        "is_dir", "path", "mtime")
    copies = layout_rows.filter("sample IS NOT NULL").join(under, ["batch", "sample"], "inner").selectExpr(
        "batch", f"concat({base}, '/', sample, IF(rest = '', '', concat('/', rest))) AS target_path", "is_dir",
        f"IF(is_dir, NULL, concat({quoted(result_root + '/')}, path)) AS source", "mtime")
    return empty.unionByName(copies)


def publish_deliveries(spark: SparkSession, inventory: DataFrame, sheet_cells: DataFrame,
                       file_contents: DataFrame, result_dir: str, staging_dir: str, mount: Mount = "",
                       layout: Layout = DEFAULT_LAYOUT, run_id: str | None = None, journal_dir: str | None = None,
                       busy: DataFrame | None = None, done: DataFrame | None = None) -> DataFrame:
    """Deliver every pending batch, all or nothing per batch.

    Everything is written to a new folder below ``staging_dir`` first, which
    must be on the file system of ``result_dir``.  A batch whose rows, merges
    and writes are all clean is then moved into ``result_dir`` as a whole (its
    ``<batch>-result`` folder appears at once).  Failed batches' staged output
    is removed; they stay pending.

    With ``journal_dir`` the run notes which batches it is about to move.  If
    it stops halfway and is repeated under its ``run_id``, the batches it had
    moved count as delivered and the others are staged afresh.

    Files that ``file_contents`` holds are written from there; the others are
    opened below ``mount``.

    ``busy`` names batches that must wait, which get the status 'waiting', and
    ``done`` batches to leave alone although the inventory shows no delivery.
    The returned statuses are materialized, so the caches of the intermediate
    steps are dropped.
    """
    with released():
        pending = manifest.pending_batches(tree := manifest.result_tree(inventory, layout))
        if done is not None:
            pending = pending.join(done, "batch", "left_anti")
        pending = shared(pending)
        moved = _moved_before(pending, result_dir, run_id, journal_dir)
        waiting = pending.join(busy, "batch", "left_semi") if busy is not None else pending.limit(0)
        waiting = shared(waiting.join(moved, "batch", "left_anti").select("batch"))
        pending = pending.join(moved.union(waiting), "batch", "left_anti")
        staging = os.path.join(os.path.abspath(staging_dir), uuid.uuid4().hex)
        verdict = _staged(spark, tree, shared(pending), sheet_cells, file_contents, staging, mount, layout)
        if journal_dir:
            about_to = verdict.filter("status = 'delivered'").select("batch").union(moved)
            tables.replace_run(about_to, journal_dir, run_id, "publish")
        return (_publish(verdict, staging, result_dir)
                .unionByName(moved.selectExpr("batch", "'delivered' AS status", "CAST(NULL AS STRING) AS error"))
                .unionByName(waiting.selectExpr("batch", "'waiting' AS status", "CAST(NULL AS STRING) AS error")))


def _moved_before(pending: DataFrame, result_dir: str, run_id: str | None, journal_dir: str | None) -> DataFrame:
    """Pending batches that an earlier try of this run had moved into place."""
    if not journal_dir:
        return pending.select("batch").limit(0)
    if run_id is None:
        raise ValueError("a journal needs the run's id")
    target_root = os.path.abspath(result_dir)

    def in_place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[[os.path.isdir(os.path.join(target_root, f"{b}{RESULT_MARKER_SUFFIX}")) for b in pdf["batch"]]]

    noted = (state.read_or_empty(pending.sparkSession, journal_dir, "batch STRING, run_id STRING, step STRING")
             .filter(F.col("run_id") == run_id).select("batch"))
    return shared(pending.select("batch").join(noted, "batch", "left_semi").mapInPandas(in_place, "batch STRING"))


def _staged(spark: SparkSession, tree: DataFrame, pending: DataFrame, sheet_cells: DataFrame,
            file_contents: DataFrame, staging_dir: str, mount: Mount, layout: Layout) -> DataFrame:
    """Write the output of pending batches below ``staging_dir``; batch, status and error of each.

    Batches that cannot be delivered whatever is written get no output.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    values = manifest.normalize_cells(sheet_cells, tz)
    rows = manifest.workbook_rows(values, pending.select("batch", "workbook"))
    parsed = shared(manifest.parse_rows(rows))
    headers = manifest.manifest_headers(values, pending)
    matched = shared(manifest.match_samples(parsed, manifest.result_samples(tree)))
    health = delivery.sample_health(tree)
    order_rows = shared(delivery.deliverable_rows(parsed, matched, health))
    contents = file_contents.filter(F.col("root") == layout.result)
    entries = shared(delivery.bundle_entries(order_rows, delivery.category_members(tree)))
    conflicts = delivery.bundle_name_conflicts(entries)
    broken = delivery.broken_variant_groups(entries, contents)
    problems = shared(
        conflicts.selectExpr("batch", "concat('duplicate member name ', entry_name) AS problem")
        .unionByName(broken.selectExpr("batch", "concat('unreadable variant file in order ', order_key) AS problem"))
        .groupBy("batch").agg(F.min("problem").alias("problem")))

    has_rows = parsed.select("batch").distinct()
    sound = shared(pending.join(has_rows, "batch", "left_semi").join(problems, "batch", "left_anti"))

    def of_sound(df: DataFrame) -> DataFrame:
        return df.join(sound.select("batch"), "batch", "left_semi")

    parsed, order_rows, entries = of_sound(parsed), of_sound(order_rows), of_sound(entries)
    summary = shared(delivery.order_summary(order_rows))
    lengths = delivery.fasta_lengths(tree, of_sound(matched), contents)
    tree_plan = _plate_tree_plan(manifest.plate_layout(parsed, matched), tree, layout.result)
    copies = sound.selectExpr(
        "batch", f"concat(batch, '{RESULT_MARKER_SUFFIX}/', workbook) AS target_path", "false AS is_dir",
        f"concat({quoted(layout.result + '/')}, workbook) AS source", "CAST(NULL AS TIMESTAMP) AS mtime")
    file_receipts = writers.write_tree(tree_plan.unionByName(copies), staging_dir, mount, contents)
    sheet_receipts = writers.write_sheets(
        outputs.sheet_rows(manifest.plate_sheets(parsed, headers),
                           delivery.detail_report(order_rows, summary, lengths), summary), staging_dir)
    bundle_receipts = writers.write_bundles(
        outputs.bundle_plan(summary, entries, delivery.merge_variants(entries, contents), of_sound(conflicts), layout),
        staging_dir, mount, contents)
    write_errors = (file_receipts.select("batch", "error").unionByName(sheet_receipts.select("batch", "error"))
                    .unionByName(bundle_receipts.select("batch", "error")).filter("error IS NOT NULL")
                    .groupBy("batch").agg(F.min("error").alias("problem")))
    return shared(pending.join(has_rows.withColumn("__rows", F.lit(True)), "batch", "left")
                  .join(problems.unionByName(write_errors), "batch", "left").selectExpr(
        "batch", """CASE WHEN __rows IS NULL THEN 'skipped' WHEN problem IS NOT NULL THEN 'failed'
                         ELSE 'delivered' END AS status""",
        "IF(__rows IS NULL, NULL, problem) AS error"))


def _publish(verdict: DataFrame, staging_dir: str, result_dir: str) -> DataFrame:
    """Move delivered batches' staged folders into place; drop the others' staged output."""
    staging = os.path.abspath(staging_dir)
    target_root = os.path.abspath(result_dir)

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for r in (r for pdf in batches for r in pdf.to_dict("records")):
            staged = os.path.join(staging, f"{r['batch']}{RESULT_MARKER_SUFFIX}")
            status, error = r["status"], r["error"]
            try:
                if status == "delivered":
                    os.makedirs(target_root, exist_ok=True)
                    target = os.path.join(target_root, f"{r['batch']}{RESULT_MARKER_SUFFIX}")
                    # A repeated task finds its folder moved: only pending batches, which had none, get here.
                    if os.path.isdir(staged) or not os.path.isdir(target):
                        os.rename(staged, target)
                elif os.path.isdir(staged):
                    shutil.rmtree(staged)
            except OSError as exc:
                status, error = "failed", f"{type(exc).__name__}: {exc}"
            out.append((r["batch"], status, error))
        with suppress(OSError):  # other tasks may still have batches there
            os.rmdir(staging)
        yield pd.DataFrame(out, columns=["batch", "status", "error"])

    by_batch = verdict.repartition(io_width(verdict.sparkSession), "batch")
    return shared(by_batch.mapInPandas(move, "batch STRING, status STRING, error STRING"))

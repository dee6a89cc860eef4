"""Named queries: one ``(spark, tables_dir) -> DataFrame`` function each.

``tables_dir`` is a folder holding the service's input tables as
``<name>.parquet`` (see ``labsort.sources.tables``).  Each function wires the
operators together over the whole tables and returns a lazy DataFrame; the
caller decides when to run it.

Shared intermediate tables (the located upload entries, the result tree, the
parsed manifest, ...) are built once per session and folder by ``Pipeline``
and persisted, so queries that share them share the work.  Call
``forget(spark, tables_dir)`` after the input tables change.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsort.operators import (
    delivery, manifest, outcomes, readiness, retire, routing, sequences, tasklog, tracking, variants)
from labsort.plans import outputs, stages
from labsort.session import shared, work_folder
from labsort.sinks import tables as table_sinks
from labsort.sinks import writers
from labsort.sources import text as text_source
from labsort.sources.tables import Tables

_PIPELINES: dict[tuple[str, str], "Pipeline"] = {}


class Pipeline:
    """Intermediate tables of one input folder, each built at most once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = Tables(spark, tables_dir)

    # stage 1 ----------------------------------------------------------------
    @cached_property
    def trees(self) -> DataFrame:
        return routing.upload_trees(self.t.inventory, self.t.layout)

    @cached_property
    def located(self) -> DataFrame:
        return routing.locate_samples(self.t.inventory, self.t.layout)

    @cached_property
    def entries(self) -> DataFrame:
        return routing.by_sample(self.located)

    @cached_property
    def profiles(self) -> DataFrame:
        return routing.profile_samples(self.entries)

    @cached_property
    def offered(self) -> DataFrame:
        return routing.offered_files(self.entries, self.profiles)

    @cached_property
    def routed(self) -> DataFrame:
        return routing.route_files(self.entries, self.profiles)

    @cached_property
    def copy_errors(self) -> DataFrame:
        return outcomes.sample_errors(self.t.split_attempts, self.t.copy_errors)

    @cached_property
    def classified(self) -> DataFrame:
        return outcomes.classify_samples(self.entries, self.routed, self.copy_errors)

    @cached_property
    def outcomes(self) -> DataFrame:
        return outcomes.batch_outcomes(self.classified, self.t.split_attempts, self.t.layout)

    # stage 2 ----------------------------------------------------------------
    @cached_property
    def tree(self) -> DataFrame:
        return manifest.result_tree(self.t.inventory, self.t.layout)

    @cached_property
    def pairs(self) -> DataFrame:
        return manifest.pair_manifests(self.tree)

    @cached_property
    def values(self) -> DataFrame:
        tz = self.spark.conf.get("spark.sql.session.timeZone")
        return manifest.normalize_cells(self.t.sheet_cells, tz)

    @cached_property
    def workbooks(self) -> DataFrame:
        return manifest.manifest_files(self.tree)

    @cached_property
    def all_rows(self) -> DataFrame:
        """Pivoted first-sheet rows of every manifest workbook, orphans included."""
        return shared(manifest.workbook_rows(self.values, self.workbooks))

    @cached_property
    def manifest(self) -> DataFrame:
        """Manifest rows of paired batches."""
        rows = self.all_rows.join(self.pairs.select("batch", "workbook"), ["batch", "workbook"], "left_semi")
        return shared(manifest.parse_rows(rows))

    @cached_property
    def headers(self) -> DataFrame:
        return manifest.manifest_headers(self.values, self.pairs)

    @cached_property
    def matched(self) -> DataFrame:
        return shared(manifest.match_samples(self.manifest, manifest.result_samples(self.tree)))

    @cached_property
    def health(self) -> DataFrame:
        return delivery.sample_health(self.tree)

    @cached_property
    def order_rows(self) -> DataFrame:
        return shared(delivery.deliverable_rows(self.manifest, self.matched, self.health))

    @cached_property
    def summary(self) -> DataFrame:
        return delivery.order_summary(self.order_rows)

    @cached_property
    def contents(self) -> DataFrame:
        return self.t.file_contents.filter(F.col("root") == self.t.layout.result)

    @cached_property
    def lengths(self) -> DataFrame:
        return delivery.fasta_lengths(self.tree, self.matched, self.contents)

    @cached_property
    def members(self) -> DataFrame:
        return delivery.category_members(self.tree)

    @cached_property
    def bundle(self) -> DataFrame:
        return shared(delivery.bundle_entries(self.order_rows, self.members))

    @cached_property
    def variants(self) -> DataFrame:
        return delivery.merge_variants(self.bundle, self.contents)

    @cached_property
    def sequences(self) -> tuple[DataFrame, DataFrame]:
        return sequences.read_records(self.tree, self.contents)

    # task log and readiness ---------------------------------------------------
    @cached_property
    def parsed_log(self) -> tuple[DataFrame, DataFrame]:
        return tasklog.ingest_task_log(self.t.task_log)

    @cached_property
    def events(self) -> DataFrame:
        return shared(self.parsed_log[0])

    @cached_property
    def history(self) -> DataFrame:
        return shared(tasklog.task_history(self.events))

    @cached_property
    def sizes(self) -> DataFrame:
        return shared(readiness.directory_sizes(self.t.size_polls))

    @cached_property
    def readiness(self) -> DataFrame:
        return readiness.batch_readiness(self.sizes)


def pipeline(spark: SparkSession, tables_dir: str) -> Pipeline:
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _PIPELINES:
        _PIPELINES[key] = Pipeline(spark, tables_dir)
    return _PIPELINES[key]


def forget(spark: SparkSession, tables_dir: str) -> None:
    """Drop the intermediate tables built for a folder (after its inputs change)."""
    _PIPELINES.pop((spark.sparkContext.applicationId, tables_dir), None)


# ---- stage 1: routing -------------------------------------------------------

def locate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload entry at or below its batch's results folder, tagged with its sample."""
    return pipeline(spark, tables_dir).located


def profile_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate and type (reference-analysis or whole folder) of every upload sample."""
    return pipeline(spark, tables_dir).profiles


def scope_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each non-gated sample offers for routing."""
    return pipeline(spark, tables_dir).offered.drop("path")


def select_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered files routed to Bam."""
    return routing.select_alignments(pipeline(spark, tables_dir).offered)


def select_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered files routed to Var."""
    return routing.select_variants(pipeline(spark, tables_dir).offered)


def select_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered files routed to Sequence."""
    return routing.select_sequences(pipeline(spark, tables_dir).offered)


def select_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered files routed to QC."""
    return routing.select_qc(pipeline(spark, tables_dir).offered)


def prefer_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FASTA files each sample delivers."""
    return routing.prefer_fasta(pipeline(spark, tables_dir).offered).select(
        "batch", "sample", "rel_path", "name")


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 routing of every upload sample, name collisions resolved."""
    return pipeline(spark, tables_dir).routed


def category_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and samples routed per batch and category."""
    return outcomes.category_volume(pipeline(spark, tables_dir).routed)


def copy_error_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample copy errors grouped by kind (exception class)."""
    t = Tables(spark, tables_dir)
    return outcomes.copy_error_kinds(t.split_attempts, t.copy_errors)


def classify_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NORMAL / EMPTY per upload sample, with the latest attempt's copy error."""
    return pipeline(spark, tables_dir).classified


def sample_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload sample: deliverable, and Bam / Var / Sequence / QC file counts."""
    p = pipeline(spark, tables_dir)
    return outcomes.sample_category_counts(p.classified, p.routed)


def skipped_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload batches a split would skip, with the reason."""
    p = pipeline(spark, tables_dir)
    return outcomes.skipped_batches(p.trees, p.entries)


def batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One split outcome per batch, tied to its latest split attempt."""
    return pipeline(spark, tables_dir).outcomes


# ---- stage 2: result tree and manifests ---------------------------------------

def pair_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage 1 batch folder with its manifest workbook file."""
    return pipeline(spark, tables_dir).pairs


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 batches with a manifest and no delivery marker yet."""
    return manifest.pending_batches(pipeline(spark, tables_dir).tree)


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """delivered / pending / no_manifest for every stage 1 batch."""
    return manifest.delivery_status(pipeline(spark, tables_dir).tree)


def orphan_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files whose batch has no sorted folder (yet)."""
    return manifest.orphan_manifests(pipeline(spark, tables_dir).tree)


def normalize_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text value of every spreadsheet cell."""
    return pipeline(spark, tables_dir).values


def parse_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows of every paired batch."""
    return pipeline(spark, tables_dir).manifest


def ingest_manifests(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Manifest rows of every workbook at the result root, orphans included.

    Also stores, below ``store_dir`` (default: a new work folder), the
    manifest table, its quarantine and the table of original header rows.
    Each replaces only the batches that have a workbook now; a workbook that
    gives no rows any more clears its batch.
    """
    p = pipeline(spark, tables_dir)
    rows = manifest.parse_rows(p.all_rows)
    store = store_dir or work_folder(spark, "manifests")
    for name, table in (("manifest", rows), ("quarantine", manifest.reject_rows(p.all_rows)),
                        ("headers", manifest.manifest_headers(p.values, p.workbooks))):
        table_sinks.replace_partitions(table, os.path.join(store, name), "batch", touched=p.workbooks)
    return rows


def manifest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loading drops, with the reason."""
    return manifest.reject_rows(pipeline(spark, tables_dir).all_rows)


def manifest_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original header row of each paired manifest."""
    return pipeline(spark, tables_dir).headers


def match_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample folder of each manifest row (prefix match on the production code)."""
    return pipeline(spark, tables_dir).matched


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows whose code matches no sample folder of their batch."""
    return pipeline(spark, tables_dir).matched.filter("sample IS NULL").select("batch", "row_no", "production_code")


def duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production codes listed more than once in a batch's manifest."""
    return manifest.duplicate_codes(manifest.parse_rows(pipeline(spark, tables_dir).all_rows))


def plate_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample folders under each plate folder of a delivery."""
    p = pipeline(spark, tables_dir)
    return manifest.plate_layout(p.manifest, p.matched)


def plate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, matched rows and distinct samples per plate."""
    p = pipeline(spark, tables_dir)
    return manifest.plate_counts(p.manifest, p.matched)


def plate_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each plate's spreadsheet."""
    p = pipeline(spark, tables_dir)
    return manifest.plate_sheets(p.manifest, p.headers)


# ---- stage 2: delivery tables -------------------------------------------------

def sample_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sorted sample failed (no category folder with content)."""
    return pipeline(spark, tables_dir).health


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer order with report and bundle names."""
    return pipeline(spark, tables_dir).summary


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered strict UTF-8 lines of every delivered text file."""
    return text_source.scan_lines(Tables(spark, tables_dir).file_contents)


def fasta_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered sequence length per matched sample."""
    return pipeline(spark, tables_dir).lengths


def detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines of every order."""
    p = pipeline(spark, tables_dir)
    return delivery.detail_report(p.order_rows, p.summary, p.lengths)


def bundle_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered members of every order's delivery ZIP."""
    return pipeline(spark, tables_dir).bundle.drop("mtime")


def bundle_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose ZIP would hold two members with one name."""
    return delivery.bundle_name_conflicts(pipeline(spark, tables_dir).bundle)


def order_deliverables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, bytes and samples of every order's bundle."""
    p = pipeline(spark, tables_dir)
    return delivery.order_deliverables(p.summary, p.bundle)


def merge_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged filtered and raw variant tables of every order."""
    return pipeline(spark, tables_dir).variants


def ingest_variants(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed variant calls of every delivered CSV file.

    Also stores the calls and the rejected lines and files below
    ``store_dir`` (default: a new work folder), replacing what was stored for
    the sorted batches before.
    """
    p = pipeline(spark, tables_dir)
    calls, rejects = variants.read_calls(p.tree, p.contents)
    store = store_dir or work_folder(spark, "variants")
    for name, table in (("calls", calls), ("quarantine", rejects)):
        table_sinks.replace_partitions(table, os.path.join(store, name), "batch", touched=manifest.stage1_batches(p.tree))
    return calls


def ingest_sequences(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sequence records of every delivered FASTA file.

    Also stores the records and the rejected records and files below
    ``store_dir`` (default: a new work folder), replacing what was stored for
    the sorted batches before.
    """
    p = pipeline(spark, tables_dir)
    store = store_dir or work_folder(spark, "sequences")
    for name, table in zip(("records", "quarantine"), p.sequences, strict=True):
        table_sinks.replace_partitions(table, os.path.join(store, name), "batch", touched=manifest.stage1_batches(p.tree))
    return p.sequences[0]


def shared_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered sequences that turn up under more than one customer order."""
    p = pipeline(spark, tables_dir)
    return sequences.shared_sequences(p.sequences[0], p.manifest, p.matched)


# ---- tracking -----------------------------------------------------------------

def trace_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each ordered sample stands, from missing to delivered."""
    p = pipeline(spark, tables_dir)
    return tracking.trace_samples(manifest.parse_rows(p.all_rows), p.entries, p.tree, p.health, p.copy_errors)


def stale_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered batches, with what changed after their delivery."""
    return tracking.stale_deliveries(pipeline(spark, tables_dir).tree)


# ---- task log -----------------------------------------------------------------

def ingest_task_log(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed task events parsed from the raw log lines.

    Also appends the events to the events table below ``store_dir`` (default:
    a new work folder) once per ``(log_file, line_no)``, and the unparseable
    lines to a quarantine table.
    """
    p = pipeline(spark, tables_dir)
    store = store_dir or work_folder(spark, "task-events")
    table_sinks.append_once(spark, p.events, ["log_file", "line_no"], os.path.join(store, "events"),
                            tasklog.EVENT_SCHEMA)
    table_sinks.append_once(spark, p.parsed_log[1], ["log_file", "line_no"], os.path.join(store, "quarantine"),
                            "log_file STRING, line_no BIGINT, text STRING, reason STRING")
    return p.events


def task_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logged task, its latest event setting the status."""
    return pipeline(spark, tables_dir).history


def recent_tasks(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The latest split tasks by start time."""
    return tasklog.recent_tasks(pipeline(spark, tables_dir).history, n)


def daily_task_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks, samples and mean duration per day and status."""
    return tasklog.daily_task_stats(pipeline(spark, tables_dir).history)


def rerun_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches split more than once."""
    return tasklog.rerun_batches(Tables(spark, tables_dir).split_attempts)


def reconcile_task_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split attempts reconciled with the logged task history."""
    p = pipeline(spark, tables_dir)
    return tasklog.reconcile_task_log(p.t.split_attempts, p.history)


def record_tasks(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Task log events of every batch outcome, appended to the ledger table once."""
    events = shared(tasklog.record_tasks(pipeline(spark, tables_dir).outcomes))
    table_sinks.append_once(spark, events, ["task_id", "seq"], ledger_dir or work_folder(spark, "ledger"),
                            "task_id STRING, batch STRING, seq INT, event STRING, level STRING, message STRING")
    return events


# ---- readiness ------------------------------------------------------------------

def directory_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible bytes of each uploading batch at each poll."""
    return pipeline(spark, tables_dir).sizes


def batch_readiness(spark: SparkSession, tables_dir: str,
                    interval_seconds: float = readiness.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Whether each uploading batch is settled at each poll."""
    return readiness.batch_readiness(pipeline(spark, tables_dir).sizes, interval_seconds)


def file_readiness(spark: SparkSession, tables_dir: str,
                   interval_seconds: float = readiness.DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Whether each polled file is settled at each poll."""
    return readiness.file_readiness(Tables(spark, tables_dir).size_polls, interval_seconds)


def stalled_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose last poll is still not ready."""
    return readiness.stalled_uploads(pipeline(spark, tables_dir).readiness)


def settle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each upload took to settle under the readiness check."""
    return readiness.settle_times(pipeline(spark, tables_dir).readiness)


# ---- retirement and audits ------------------------------------------------------

def retire_batches(spark: SparkSession, tables_dir: str, mode: str = "archive",
                   listing_dir: str | None = None) -> DataFrame:
    """Inbox and archive listing after retiring every attempted batch.

    The new listing is also written below ``listing_dir`` (default: a new
    work folder), one partition per batch.  A listing stored there before
    keeps the files of all batches that were not retired now.
    """
    p = pipeline(spark, tables_dir)
    listing = shared(retire.retire_batches(p.t.inventory, p.outcomes, mode, p.t.layout))
    stages.store_listing(listing, retire.attempted_batches(p.t.inventory, p.outcomes, p.t.layout),
                         listing_dir or work_folder(spark, "listing"))
    return listing


def prune_archive(spark: SparkSession, tables_dir: str, listing_dir: str | None = None) -> DataFrame:
    """Archived uploads, and which of them are no longer needed.

    A listing without those is written below ``listing_dir`` (default: a new
    work folder), as in ``retire_batches``; no file is deleted.
    """
    p = pipeline(spark, tables_dir)
    archived = p.t.inventory.filter(F.col("root") == p.t.layout.archive)
    routed = routing.route_files(routing.by_sample(routing.locate_samples(archived, p.t.layout)))
    batches = shared(retire.prune_archive(routed, p.t.inventory, p.tree, p.t.layout))
    removable = batches.filter("removable").select("batch")
    stages.store_listing(retire.without_archived(p.t.inventory, removable, p.t.layout), removable,
                         listing_dir or work_folder(spark, "listing"))
    return batches


def audit_split_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted result tree compared with what routing the uploads gives."""
    p = pipeline(spark, tables_dir)
    return retire.audit_split_output(p.routed, p.tree)


def resolve_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's routed files overlaid on the existing sorted output."""
    p = pipeline(spark, tables_dir)
    return retire.resolve_collisions(p.routed, p.tree)


# ---- files out ------------------------------------------------------------------

def write_sheets(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write every plate sheet and order report as an .xlsx workbook; one receipt each.

    ``out_root`` defaults to a new folder below the session's checkpoint folder.
    """
    p = pipeline(spark, tables_dir)
    rows = outputs.sheet_rows(manifest.plate_sheets(p.manifest, p.headers),
                              delivery.detail_report(p.order_rows, p.summary, p.lengths), p.summary)
    return writers.write_sheets(rows, out_root or work_folder(spark, "sheets", mounted=True))


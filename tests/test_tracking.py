"""Sample tracking and stale deliveries on a small listing made up for the test."""

from __future__ import annotations

import datetime as dt

from labsort.operators import manifest, tracking
from labsort.operators.delivery import sample_health
from labsort.sources.tables import DEFAULT_LAYOUT, SCHEMAS

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _tree(spark, entries):
    rows = [(DEFAULT_LAYOUT.result, path, path.split("/")[-1], is_dir, 1, None if hour is None else T0 + dt.timedelta(hours=hour))
            for path, is_dir, hour in entries]
    return manifest.result_tree(spark.createDataFrame(rows + rows[:2], SCHEMAS["inventory"]))


def test_changes_after_a_delivery(spark):
    tree = _tree(spark, [
        ("A", True, 9), ("A-result", True, 5), ("A.xlsx", False, 6), ("A/s/Bam/x.bam", False, 7),
        ("A/s/Bam/same.bam", False, 5), ("A/s/Bam/unknown.bam", False, None), ("A/s/Bam", True, 8),
        ("B", True, 1), ("B-result", False, None), ("B/s/QC/x.png", False, 9), ("C", True, 1), ("C.xlsx", False, 9)])
    rows = {r.batch: (r.manifest_changed, r.changed_files, r.stale) for r in tracking.stale_deliveries(tree).collect()}
    assert rows == {"A": (True, 1, True), "B": (False, 0, False)}


def test_stages_of_ordered_samples(spark):
    tree = _tree(spark, [("A", True, 1), ("A-result", True, 1), ("A/K1-x", True, 1), ("A/K1-x/Bam/f.bam", False, 1),
                         ("A/K2-x", True, 1), ("B", True, 1), ("B/K1-y", True, 1), ("B/K1-y/QC/f.png", False, 1)])
    ordered = [("A", 1, "K1"), ("A", 2, "K2"), ("A", 3, "K3"), ("A", 4, "K4"), ("A", 5, "K1"), ("B", 1, "K1"), ("C", 1, "K9")]
    rows = spark.createDataFrame(ordered, "batch string, row_no int, production_code string").selectExpr("*", "'o' AS order_id")
    uploads = spark.createDataFrame([("A", "K3-b"), ("A", "K3-a"), ("A", None), ("C", "K9")], "batch string, sample string")
    errors = spark.createDataFrame([("A", "K3-a", "disk full")], "batch string, sample string, error string")
    got = {(r.batch, r.row_no): (r.sample, r.stage, r.error)
           for r in tracking.trace_samples(rows, uploads, tree, sample_health(tree), errors).collect()}
    assert got == {("A", 1): ("K1-x", "delivered", None), ("A", 2): ("K2-x", "failed", None),
                   ("A", 3): ("K3-a", "uploaded", "disk full"), ("A", 4): (None, "missing", None),
                   ("A", 5): ("K1-x", "delivered", None), ("B", 1): ("K1-y", "sorted", None), ("C", 1): ("K9", "uploaded", None)}

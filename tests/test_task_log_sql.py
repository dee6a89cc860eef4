"""The task log queries against their reference SQL on made-up edge cases.

The log lines below are made up for the test: continuation lines (also one
with no line above it), a cut-off event line, messages holding `` | ``, a key
without ``=``, repeated lines, and attempts missing on either side.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labsort import jobs
from labsort.reference_sql import all_queries

PREFIX = "[s-1] INFO  x.TASK - [TASK]"
LOG_A = [
    "java.lang.IllegalStateException: no line above",
    f"2026-01-03 21:16:14.315 {PREFIX}[START] taskId=t1 | zipName=B1 | zipSizeBytes=0 | startTime=2026-01-03T21:16:14.315580",
    f"2026-01-03 21:17:06.989 {PREFIX}[COMPLETE] taskId=t1 | zipName=B1 | status=PARTIAL_SUCCESS | "
    "startTime=2026-01-03T21:16:14.315580 | endTime=2026-01-03T21:17:06.100 | durationMs=52673 | sampleTotal=3 | "
    "sampleNormal=1 | sampleEmpty=2 | sampleFailed=1 | outputZipPath=/r/B1 | sampleErrors=s1: a | b; s2: c",
    f"2026-01-03 21:17:07.000 [s-1] ERROR x.TASK - [TASK][FAILED] taskId=t1 | zipName=B1 | "
    "endTime=2026-01-03T21:17:07 | errorMessage=move failed | target busy",
    "java.io.IOException: busy",
    "\tat x.y.z(Z.java:1)",
    f"2026-01-03 21:17:08.000 {PREFIX}[START] zipNa",
    "2026-01-03 21:17:09.000 [s-1] INFO  x.Other - started service",
    f"2026-01-04 08:00:00.000 {PREFIX}[START] taskId=t2 | zipName=B2 | startTime | startTime=2026-01-04T08:00:00",
    f"2026-01-04 08:00:05.000 {PREFIX}[COMPLETE] taskId=t2 | zipName=B2 | status=SUCCESS | "
    "startTime=2026-01-04T08:00:00 | endTime=2026-01-04T08:00:05.5 | durationMs=5500 | sampleTotal=7",
]
LOG_B = [
    f"2026-01-02 10:00:00.000 {PREFIX}[COMPLETE] taskId=t3 | zipName=B3 | status=SUCCESS | "
    "startTime=2026-01-02T09:59:00 | endTime=2026-01-02T10:00:00",
    f"2026-01-02 11:00:00.000 {PREFIX}[START] taskId=t4 | zipName=B4 | startTime=2026-01-02T11:00:00",
]
ATTEMPTS = [
    ("t1", "B1", dt.datetime(2026, 1, 3, 21, 16), dt.datetime(2026, 1, 3, 21, 17), "move failed"),
    ("t2", "B2", dt.datetime(2026, 1, 4, 8, 0), dt.datetime(2026, 1, 4, 8, 0, 5), "lost"),
    ("t9", "B9", dt.datetime(2026, 1, 5, 8, 0), None, None),
]
QUERIES = ["ingest_task_log", "task_history", "recent_tasks", "daily_task_stats", "reconcile_task_log"]


@pytest.fixture(scope="module")
def log_tables() -> str:
    folder = tempfile.mkdtemp(prefix="task-log-")
    rows = [("a/log.0", i + 1, line) for i, line in enumerate(LOG_A)]
    rows += [("b/log.0", i + 1, line) for i, line in enumerate(LOG_B)]
    rows += [rows[2], rows[4]]
    log = pa.table({"log_file": [r[0] for r in rows], "line_no": pa.array([r[1] for r in rows], pa.int64()),
                    "line": [r[2] for r in rows]})
    pq.write_table(log, os.path.join(folder, "task_log.parquet"))
    attempts = pa.table({
        "task_id": [a[0] for a in ATTEMPTS], "batch": [a[1] for a in ATTEMPTS],
        "started_at": pa.array([a[2] for a in ATTEMPTS], pa.timestamp("us")),
        "ended_at": pa.array([a[3] for a in ATTEMPTS], pa.timestamp("us")),
        "error_message": [a[4] for a in ATTEMPTS]})
    pq.write_table(attempts, os.path.join(folder, "split_attempts.parquet"))
    return folder


def test_task_log_edge_values(spark, log_tables):
    ev = {(r.log_file, r.line_no): r for r in jobs.ingest_task_log(spark, log_tables).collect()}
    assert sorted(ev) == [("a/log.0", 2), ("a/log.0", 3), ("a/log.0", 4), ("a/log.0", 9), ("a/log.0", 10),
                          ("b/log.0", 1), ("b/log.0", 2)]
    assert ev[("a/log.0", 3)].sample_errors == "s1: a | b; s2: c"
    assert ev[("a/log.0", 4)].error_message == (
        "move failed | target busy\njava.io.IOException: busy\n\tat x.y.z(Z.java:1)")
    assert ev[("a/log.0", 9)].start_time == dt.datetime(2026, 1, 4, 8, 0)

"""Stage 2 rules on hand-built rows: prefix matching, FASTA length,
variant merging, readiness and task log parsing."""

from __future__ import annotations

import datetime as dt

from labsort.operators import delivery, manifest, readiness, tasklog
from labsort.sources.text import scan_lines

RESULT = "/srv/seqdata/result"
T = dt.datetime(2026, 1, 2, 3, 4, 5)


def test_prefix_match_prefers_smallest_name(spark):
    m = spark.createDataFrame([("B", 1, "P1"), ("B", 2, "P10"), ("B", 3, "Q"), ("C", 4, "P1")],
                              "batch STRING, row_no INT, production_code STRING")
    s = spark.createDataFrame([("B", "P1-a"), ("B", "P10-b"), ("C", "P10-b")], "batch STRING, sample STRING")
    got = {r.row_no: r.sample for r in manifest.match_samples(m, s).collect()}
    assert got == {1: "P1-a", 2: "P10-b", 3: None, 4: "P10-b"}


def test_scan_lines_terminators_and_bad_bytes(spark):
    files = spark.createDataFrame([(RESULT, "a", b"\xef\xbb\xbfx\r\ny\rz\n"), (RESULT, "b", b""),
                                   (RESULT, "c", b"ok\n\xff")], "root STRING, path STRING, content BINARY")
    rows = sorted((r.path, r.line_no, r.line, r.error is not None) for r in scan_lines(files).collect())
    assert rows == [("a", 1, "﻿x", False), ("a", 2, "y", False), ("a", 3, "z", False),
                    ("c", None, None, True)]


def test_fasta_length_counts_upper_case_after_first_line(spark):
    tree_rows = [("B/S/Sequence/a.fasta", "a.fasta", False), ("B/S/Sequence/b.fasta", "b.fasta", False)]
    tree = spark.createDataFrame(tree_rows, "path STRING, name STRING, is_dir BOOLEAN").selectExpr(
        "*", "substring_index(path, '/', 1) AS batch", "split(path, '/') AS parts", "size(split(path, '/')) AS depth")
    matched = spark.createDataFrame([("B", 1, "S", "S")], "batch STRING, row_no INT, production_code STRING, "
                                                          "sample STRING")
    contents = spark.createDataFrame([(RESULT, "B/S/Sequence/a.fasta", b">H1\nACgtN\n>S2\nGG")],
                                     "root STRING, path STRING, content BINARY")
    row = delivery.fasta_lengths(tree, matched, contents).collect()[0]
    assert (row.fasta_name, row.length) == ("a.fasta", 6)


def test_merge_variants(spark):
    entries = spark.createDataFrame(
        [("B", "O", 1, "Var/1_filtered.csv", "filtered", "S1", 1, "p1", 0, False),
         ("B", "O", 2, "Var/2_filtered.csv", "filtered", "S2", 2, "p2", 0, False),
         ("B", "O", 3, "Var/3_filtered.csv", "filtered", "S3", 3, "p3", 0, False)],
        "batch STRING, order_key STRING, seq BIGINT, entry_name STRING, kind STRING, sample STRING, row_no INT, "
        "path STRING, size BIGINT, duplicate BOOLEAN")
    contents = spark.createDataFrame([(RESULT, "p1", b""), (RESULT, "p2", b"a,b,\n1, 2,3\n"),
                                      (RESULT, "p3", b'x,y\n"p,q",r\n4')], "root STRING, path STRING, content BINARY")
    rows = sorted((r.row_no, r.cells) for r in delivery.merge_variants(entries, contents).collect())
    assert rows == [(0, ["a", "b"]), (1, ["1", "2"]), (2, ['"p', 'q"']), (3, ["4"])]


def test_orders_share_a_variant_file_and_commas_alone_are_no_cells(spark):
    entries = spark.createDataFrame(
        [("B", order, seq, "Var/x_raw.csv", "raw", "S", 1, path, 0, False)
         for order, seq, path in (("O", 1, "p1"), ("O", 2, "p2"), ("P", 1, "p2"), ("Q", 1, "p2"), ("Q", 2, "gone"), ("R", 1, "p3"))],
        "batch STRING, order_key STRING, seq BIGINT, entry_name STRING, kind STRING, sample STRING, row_no INT, "
        "path STRING, size BIGINT, duplicate BOOLEAN")
    contents = spark.createDataFrame([(RESULT, "p1", b"a,b,c\n,,\n\n"), (RESULT, "p2", b"x, y \n1,2,3\n ,\n"), (RESULT, "p3", b",,\n1,2\n")],
                                     "root STRING, path STRING, content BINARY")
    got = sorted((r.order_key, r.row_no, r.cells) for r in delivery.merge_variants(entries, contents).collect())
    assert got == [("O", 0, ["a", "b", "c"]), ("O", 1, []), ("O", 2, [""]), ("O", 3, ["1", "2", "3"]), ("O", 4, [""]),
                   ("P", 0, ["x", "y"]), ("P", 1, ["1", "2"]), ("P", 2, [""]), ("R", 0, []), ("R", 1, [])]


def test_merge_variants_numbers_long_files_without_gaps(spark):
    # Files longer than one numbering block (4096 lines), in bundle order p2 then p1.
    long_a = "h1,h2\n" + "".join(f"a{i},{i}\n" for i in range(9000))
    long_b = "other\n" + "".join(f"b{i}\n" for i in range(5000))
    entries = spark.createDataFrame(
        [("B", "O", 2, "Var/1_raw.csv", "raw", "S1", 1, "p1", 0, False),
         ("B", "O", 1, "Var/2_raw.csv", "raw", "S2", 2, "p2", 0, False)],
        "batch STRING, order_key STRING, seq BIGINT, entry_name STRING, kind STRING, sample STRING, row_no INT, "
        "path STRING, size BIGINT, duplicate BOOLEAN")
    contents = spark.createDataFrame([(RESULT, "p1", long_b.encode()), (RESULT, "p2", long_a.encode())],
                                     "root STRING, path STRING, content BINARY")
    got = sorted((r.row_no, r.cells) for r in delivery.merge_variants(entries, contents).collect())
    expected = [(0, ["h1", "h2"])]
    expected += [(i + 1, [f"a{i}", str(i)]) for i in range(9000)]
    expected += [(9001 + i, [f"b{i}"]) for i in range(5000)]
    assert got == expected


def test_directory_size_ignores_hidden_names(spark):
    polls = spark.createDataFrame(
        [(T, T, "/in", "B/a.txt", "a.txt", False, 7), (T, T, "/in", "B/.hidden", ".hidden", False, 14),
         (T, T, "/in", "B/Thumbs.db", "Thumbs.db", False, 9), (T, T, "/in", "B/.d/b.txt", "b.txt", False, 3),
         (T, T, "/in", "B/.d/b.txt", "b.txt", False, 3)],
        "observed_at TIMESTAMP, received_at TIMESTAMP, root STRING, path STRING, name STRING, is_dir BOOLEAN, "
        "size BIGINT")
    row = readiness.directory_sizes(polls).collect()[0]
    assert (row.total_bytes, row.files) == (10, 2)


def test_file_readiness(spark):
    s = dt.timedelta(seconds=10)
    rows = [(T, "f0", 0), (T + s, "f0", 0), (T, "f1", 12), (T + s, "f1", 12), (T, "f2", 7), (T + s, "f2", 5),
            (T + s, "f3", None), (T + 2 * s, "f3", None)]
    polls = spark.createDataFrame([(o, o, "/in", p, p, False, z) for o, p, z in rows],
                                  "observed_at TIMESTAMP, received_at TIMESTAMP, root STRING, path STRING, "
                                  "name STRING, is_dir BOOLEAN, size BIGINT")
    ready = {(r.path, r.observed_at): r.ready for r in readiness.file_readiness(polls).collect()}
    assert [p for (p, o), v in ready.items() if v] == ["f1"]


def test_task_log_continuations_and_last_event(spark):
    lines = [
        (1, "2026-01-03 21:16:14.315 [s-1] INFO  x.TASK - [TASK][START] taskId=t1 | zipName=B | zipSizeBytes=0 "
            "| startTime=2026-01-03T21:16:14.315580"),
        (2, "2026-01-03 21:17:06.989 [s-1] INFO  x.TASK - [TASK][COMPLETE] taskId=t1 | zipName=B | status=SUCCESS "
            "| startTime=2026-01-03T21:16:14.315580 | endTime=2026-01-03T21:17:06 | durationMs=52673"),
        (3, "2026-01-03 21:17:07.000 [s-1] ERROR x.TASK - [TASK][FAILED] taskId=t1 | zipName=B | "
            "endTime=2026-01-03T21:17:07 | errorMessage=move failed | target busy"),
        (4, "java.io.IOException: busy"),
        (5, "2026-01-03 21:17:08.000 [s-1] INFO  x.TASK - [TASK][START] zipNa"),
    ]
    df = spark.createDataFrame([("h/log.0", n, l) for n, l in lines] + [("h/log.0", 4, lines[3][1])],
                               "log_file STRING, line_no BIGINT, line STRING")
    events, quarantine = tasklog.ingest_task_log(df)
    ev = {r.line_no: r for r in events.collect()}
    assert sorted(ev) == [1, 2, 3]
    assert ev[3].error_message == "move failed | target busy\njava.io.IOException: busy"
    assert [r.line_no for r in quarantine.collect()] == [5]
    h = tasklog.task_history(events).collect()[0]
    assert (h.status, h.events, h.duration_ms) == ("FAILED", 3, 52673)

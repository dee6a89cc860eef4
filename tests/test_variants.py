"""Variant calls read from made-up CSV files."""

from __future__ import annotations

from labsort.operators import manifest, variants
from tests import made_up_service as service
from tests.made_up_service import ROOTS


def test_calls_and_rejects(spark):
    files = {
        "B/S/Var/a_raw.csv": '﻿POS, Ref ,"alt",depth,FREQ,note,pos\n5,A,"C,""G""", 12 ,0.5,,9\n,,,\n7,T\nx,A\n8,A,C,-1\n9,A,C,1,.5\n10,"A\n'.encode(),
        "B/S/Var/b.CSV": b"note,pos\r\n 1\t,000000000000000001\r\n", "B/S/Var/c.csv": b"\xff", "B/S/Var/d_filtered.csv": b"",
        "B/S/Var/gone.csv": b"", "B/S/QC/e.csv": b"pos\n1\n", "B-result/S/Var/f.csv": b"pos\n1\n"}
    tree = manifest.result_tree(service.table(spark, "inventory", service.listing(ROOTS.result, files)))
    contents = service.table(spark, "file_contents", [(ROOTS.result, p, c) for p, c in files.items() if "gone" not in p])
    calls, rejects = variants.read_calls(tree, contents)
    assert {tuple(row)[2:] for row in calls.collect()} == {
        ("a_raw.csv", "raw", 2, 5, "A", 'C,"G"', 12, 0.5, None), ("a_raw.csv", "raw", 4, 7, "T", None, None, None, None),
        ("b.CSV", None, 2, 1, None, None, None, None, "1")}
    assert {(row["name"], row["line_no"], row["reason"]) for row in rejects.collect()} == {
        ("a_raw.csv", 5, "bad_pos"), ("a_raw.csv", 6, "bad_depth"), ("a_raw.csv", 7, "bad_freq"),
        ("a_raw.csv", 8, "unclosed_quote"), ("c.csv", None, "invalid UTF-8 byte sequence"), ("gone.csv", None, "missing file")}
    # Both read stored lines instead of splitting the files again.
    assert not any("Generate" in table._jdf.queryExecution().optimizedPlan().toString() for table in (calls, rejects))

"""Sequence records read from made-up FASTA files, and circular sequences compared with all their rotations."""

from __future__ import annotations

import random

from labsort.operators import manifest, sequences
from tests import made_up_service as service
from tests.made_up_service import ROOTS


def test_records_and_rejects(spark):
    files = {
        "B/S/Sequence/a.fasta": "\ufeff> one \t\r\nAC gT\rnn\n>\n\n>bad\nAC-GT\n>two > three\nSW".encode(),
        "B/S/Sequence/b.FASTA": b"\n \n>x\nGGCA\n", "B/S/Sequence/c.fasta": b"loose\n>y\nA", "B/S/Sequence/d.fasta": b"\xff",
        "B/S/Sequence/e.fasta": b"", "B/S/Sequence/gone.fasta": b"", "B/S/QC/f.fasta": b">f\nA", "B-result/S/Sequence/g.fasta": b">g\nA"}
    tree = manifest.result_tree(service.table(spark, "inventory", service.listing(ROOTS.result, files)))
    contents = service.table(spark, "file_contents", [(ROOTS.result, p, c) for p, c in files.items() if "gone" not in p])
    records, rejects = sequences.read_records(tree, contents)
    assert {tuple(row)[2:] for row in records.collect()} == {
        ("a.fasta", 1, "one", "ACgTnn", 6, 0.5), ("a.fasta", 2, "", "", 0, None), ("a.fasta", 4, "two > three", "SW", 2, None),
        ("b.FASTA", 1, "x", "GGCA", 4, 0.75), ("c.fasta", 1, "y", "A", 1, 0.0)}
    assert {(row["name"], row["record_no"], row["reason"]) for row in rejects.collect()} == {
        ("a.fasta", 3, "not a base"), ("c.fasta", 0, "text before the first record"),
        ("d.fasta", None, "invalid UTF-8 byte sequence"), ("gone.fasta", None, "missing file")}
    # Both read stored records instead of splitting the files again.
    assert not any("Generate" in table._jdf.queryExecution().optimizedPlan().toString() for table in (records, rejects))


def test_smallest_rotation():
    r = random.Random(2)
    for _ in range(3000):
        text = "".join(r.choices("AC" if r.random() < 0.5 else "ACGT", k=r.randint(1, 12))) * r.randint(1, 3)
        assert sequences.smallest_rotation(text) == min(text[i:] + text[:i] for i in range(len(text)))


def test_sequences_under_several_orders(spark):
    rows = [("s1", 1, "AACGGTR"), ("s2", 1, "ggtraac"), ("s3", 1, "YACCGTT"), ("s4", 1, "AACGGRT"), ("s1", 2, "AACGGTR"),
            ("s5", 1, "AACGGTR"), ("s1", 3, "AAA"), ("s6", 1, "AAA"), ("s2", 2, "")]
    records = spark.createDataFrame([("B", s, "f", n, text, len(text)) for s, n, text in rows],
                                    "batch string, sample string, name string, record_no long, sequence string, length long")
    orders = [("s1", "O1"), ("s2", "O2"), ("s2", "O3"), ("s3", "O1"), ("s4", "O4"), ("s5", None), ("s6", "O1"), (None, "O9")]
    placed = [("B", i, sample, order) for i, (sample, order) in enumerate(orders)]
    table = spark.createDataFrame(placed, "batch string, row_no int, sample string, order_id string")
    found = sequences.shared_sequences(records, table.drop("sample"), table.drop("order_id")).collect()
    assert {(r["sample"], r["record_no"], r["order_id"], r["orders"]) for r in found} == {
        ("s1", 1, "O1", 3), ("s1", 2, "O1", 3), ("s2", 1, "O2", 3), ("s2", 1, "O3", 3), ("s3", 1, "O1", 3)}
    assert len({r["match_id"] for r in found}) == 1

"""Recovering failed splits from the archive, and pruning it, on a made-up service."""

from __future__ import annotations
from labsort.plans import recovery
from tests import made_up_service as service
from tests.made_up_service import ROOTS, at

ARCHIVED = {"F1/results/a/x.bam": b"x", "F1/results/b/": b"", "F2/results/a/x.bam": b"new", "F2/results/b/y.bam": b"y",
            "F3/results/a/x.bam": b"x", "F4/results/a/x.bam": b"x", "F6/readme": b"r", "F7/results/a/x.bam": b"x"}
WAITING = {"F4/results/a/x.bam": b"x"}
SORTED = {"F2/a/Bam/old.bam": b"old", "F2/a/Bam/x.bam": b"half", "F2-result/": b""}
ATTEMPTS = [("t1", "F1", at(0), at(1), "disk full"), ("t2", "F2", at(0), at(1), None), ("t3", "F3", at(0), at(1), "disk full"),
            ("t3b", "F3", at(2), at(3), None), ("t4", "F4", at(0), at(1), "disk full"), ("t5", "F5", at(0), at(1), "disk full"),
            ("t6", "F6", at(0), at(1), "disk full"), ("t7", "F7", at(0), None, "disk full")]
ERRORS = [("t2", "F2", "a", "I/O"), ("t2", "F2", "A", "I/O"), ("t3", "F3", "a", "I/O")]


def test_lost_samples_are_sorted_once_more(spark, tmp_path):
    mount = str(tmp_path / "mount")
    service.write_files(mount, ROOTS.archive, {p: c for p, c in ARCHIVED.items() if p != "F1/results/a/x.bam"})
    service.write_files(mount, ROOTS.result, SORTED)
    inventory = service.table(spark, "inventory", service.listing(ROOTS.archive, ARCHIVED) + service.listing(ROOTS.inbox, WAITING)
                              + service.listing(ROOTS.result, SORTED))

    def run(run_id: str) -> set[tuple]:
        return {tuple(r) for r in recovery.recover_failures(
            spark, inventory, service.table(spark, "split_attempts", ATTEMPTS), service.table(spark, "copy_errors", ERRORS),
            mount + ROOTS.result, run_id, str(tmp_path / "retries"), mount=mount).collect()}

    lost = {("F5", "t5", "batch", 0, 0, 0, "no_source", False), ("F6", "t6", "batch", 0, 0, 0, "no_source", False)}
    first = {("F1", "t1", "batch", 2, 1, 0, "partial", False), ("F2", "t2", "samples", 1, 0, 1, "recovered", True)}
    assert run("r1") == lost | first == run("r1")
    assert {p: c for p, c in service.tree(mount + ROOTS.result).items() if c is not None} == {
        "F2/a/Bam/old.bam": b"old", "F2/a/Bam/x.bam": b"new"}
    service.write_files(mount, ROOTS.archive, ARCHIVED)
    assert {r[0]: r[2:] for r in run("r2") - lost} == {"F1": ("samples", 1, 0, 1, "recovered", False)}

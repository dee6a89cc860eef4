"""Splitting uploads as they arrive gives what one split over all tables gives."""

from __future__ import annotations

import datetime as dt

import pytest

from labsort.plans import stages
from tests import made_up_service as service
from tests.made_up_service import ROOTS

HOUR, NOW = dt.timedelta(hours=1), dt.timedelta(0)
FIRST = {"UP1/results/S1/a.bam": b"bam", "UP1/results/S1/a.ab1": b"trace", "UP1/results/S2/": b""}
OTHER = {"UP2/results/T1/b_raw.csv": b"x", "UP2/results/T1/notes.txt": b"n"}


def test_a_batch_whose_folder_cannot_be_created_fails_as_a_whole(spark, tmp_path):
    mount = str(tmp_path)
    service.write_files(mount, ROOTS.inbox, FIRST | OTHER)
    service.write_files(mount, ROOTS.result, {"UP1": b"a file in the way"})
    inventory = service.table(spark, "inventory", service.listing(ROOTS.inbox, FIRST | OTHER))
    rows = stages.split_batches(spark, inventory, service.table(spark, "size_polls", []), mount + ROOTS.result, run_id="r",
                                mount=mount, ledger_dir=f"{mount}/ledger", history_dir=f"{mount}/history",
                                listing_dir=f"{mount}/listing").collect()
    assert {(r["batch"], r["classification"], r["error"] is None) for r in rows} == {("UP1", "EMPTY", False), ("UP2", "NORMAL", True)}
    events = {(r["batch"], r["event"], r["level"]) for r in spark.read.parquet(f"{mount}/ledger").collect()}
    assert events == {("UP1", "START", "INFO"), ("UP1", "FAILED", "ERROR"), ("UP2", "START", "INFO"), ("UP2", "COMPLETE", "INFO")}
    history = {r["batch"]: (r["status"], r["sample_total"]) for r in spark.read.parquet(f"{mount}/history").collect()}
    assert history == {"UP1": ("FAILED", 0), "UP2": ("SUCCESS", 1)}
    listed = spark.read.parquet(f"{mount}/listing").where("NOT cleared").select("root").distinct().collect()
    assert [r["root"] for r in listed] == [ROOTS.archive]

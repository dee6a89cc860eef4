"""Session helpers: cache scopes and work folders."""

from __future__ import annotations

import time

import pytest

from labsort.session import released, reused, shared, work_folder


def test_released_drops_caches_made_inside_it(spark):
    with released():
        inner = reused(spark.range(5).selectExpr("id * 2 AS x"))
        assert inner.count() == 5 and inner.is_cached
        with released():
            nested = reused(spark.range(3))
            nested.count()
        assert not nested.is_cached and inner.is_cached
    assert not inner.is_cached
    outer = reused(spark.range(4))
    assert outer.count() == 4 and outer.is_cached
    outer.unpersist()


def test_work_folders_are_new_each_time(spark):
    first, second = work_folder(spark, "t"), work_folder(spark, "t")
    assert first != second


def test_mounted_work_folder_refuses_other_file_systems(spark, monkeypatch):
    import labsort.session as session

    monkeypatch.setattr(session, "checkpoint_root", lambda _: "hdfs://cluster/checkpoints")
    assert session.work_folder(spark, "tables").startswith("hdfs://cluster/checkpoints/tables-")
    with pytest.raises(ValueError):
        session.work_folder(spark, "sheets", mounted=True)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffle_files()
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    assert shared(counts).count() == 7
    # The last count makes a small shuffle of its own, so only those of the stored query are looked for.
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert spark.conf.get(setting) == "false"
    now = shuffle_files() - before
    shared(counts)
    for _ in range(50):
        if not shuffle_files() - before - now:
            break
        time.sleep(0.2)
    assert not shuffle_files() - before - now

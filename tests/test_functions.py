"""Text rules of the service as column expressions."""

from __future__ import annotations

import datetime as dt

from labsort.functions import text


def one(spark, expr: str, schema: str, rows: list[tuple]):
    return [r[0] for r in spark.createDataFrame(rows, schema).selectExpr(expr).collect()]


def test_extension(spark):
    names = [("a.bam.BAI",), (".bam",), ("x",), ("..bam",), ("a.",), ("K1.final_consensus.fasta",)]
    assert one(spark, text.extension_sql("name"), "name STRING", names) == ["bai", "", "", "bam", "", "fasta"]


def test_java_trim_keeps_no_break_spaces(spark):
    values = [(" a\t",), ("\x00b\n",), (" c ",), ("　d",), ("",)]
    assert one(spark, text.java_trim_sql("v"), "v STRING", values) == ["a", "b", " c ", "　d", ""]


def test_blank(spark):
    values = [(None,), ("",), ("　",), (" \t\n",), (" ",), ("\x1c",), ("K1",)]
    assert one(spark, text.is_blank_sql("v"), "v STRING", values) == [True, True, True, True, False, True, False]


def test_number_text(spark):
    values = [(12.0,), (1.5,), (1e-4,), (12345678.9,), (2.2606240000001e16,), (-3.0,), (1e30,), (None,)]
    assert one(spark, text.number_text_sql("n"), "n DOUBLE", values) == [
        "12", "1.5", "1.0E-4", "1.23456789E7", "22606240000001000", "-3", "9223372036854775807", None]


def test_date_text(spark):
    ts = [(dt.datetime(2026, 3, 3, 0, 0, tzinfo=dt.timezone.utc),)]
    assert one(spark, text.date_text_sql("ts"), "ts TIMESTAMP", ts) == ["Tue Mar 03 00:00:00 UTC 2026"]


def test_iso_local_text(spark):
    values = [(dt.datetime(2026, 3, 14, 10, 15, 2, 123456),), (dt.datetime(2026, 3, 14, 10, 15, 2, 123000),),
              (dt.datetime(2026, 3, 14, 10, 15, 2),), (dt.datetime(2026, 3, 14, 10, 15),)]
    assert one(spark, text.iso_local_text_sql("t"), "t TIMESTAMP_NTZ", values) == [
        "2026-03-14T10:15:02.123456", "2026-03-14T10:15:02.123", "2026-03-14T10:15:02", "2026-03-14T10:15"]


def test_bare_comma_cells(spark):
    lines = [("a,b,",), ("1, 2,3",), ('"p,q",r',), ("4",), ("",)]
    assert one(spark, text.bare_comma_cells_sql("line"), "line STRING", lines) == [
        ["a", "b"], ["1", "2", "3"], ['"p', 'q"', "r"], ["4"], [""]]

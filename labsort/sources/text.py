"""Numbered lines of delivered text files.

Files are decoded as strict UTF-8.  LF, CR and CRLF end a line, a final
terminator adds no empty line and a leading byte-order mark stays part of
line 1.  A file with any invalid byte sequence gives one error row instead
of lines, so one bad file never fails the job.

Works on a table of ``(root, path, content)`` rows -- the bytes are already
in Spark, so decoding and splitting are built-in expressions and the lines
are exploded where the bytes live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVALID_UTF8 = "invalid UTF-8 byte sequence"

# Lines of a decoded text: drop one final terminator, then split on any terminator.
LINES_SQL = (r"IF(__text = '', CAST(array() AS ARRAY<STRING>), "
             r"split(regexp_replace(__text, r'(\r\n|\r|\n)\z', ''), r'\r\n|\r|\n', -1))")


def decoded(contents: DataFrame) -> DataFrame:
    """Add ``__text`` (content as text) and ``__valid`` (strict UTF-8 check)."""
    return (contents.withColumn("__text", F.expr("CAST(content AS STRING)"))
            .withColumn("__valid", F.expr("is_valid_utf8(__text)")))


def scan_lines(contents: DataFrame) -> DataFrame:
    """One row per line: root, path, line_no (from 1), line, error (null)."""
    d = decoded(contents.select("root", "path", "content"))
    good = (d.filter("__valid")
            .select("root", "path", F.expr(f"posexplode({LINES_SQL}) AS (__pos, line)"))
            .selectExpr("root", "path", "CAST(__pos + 1 AS BIGINT) AS line_no", "line",
                        "CAST(NULL AS STRING) AS error"))
    bad = d.filter("NOT __valid").selectExpr(
        "root", "path", "CAST(NULL AS BIGINT) AS line_no", "CAST(NULL AS STRING) AS line",
        f"'{INVALID_UTF8}' AS error")
    return good.unionByName(bad)

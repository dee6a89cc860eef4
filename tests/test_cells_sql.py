"""Cell values against their reference SQL on made-up edge cases.

The cells are made up for the test: numbers that print in scientific
notation or beyond the 64-bit range, strings with edge control characters
and no-break spaces, dates, formulas, and typed cells holding null.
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

NUMBERS = [0.0001, 12345678.9, -2.5e-5, 1e22, -1e300, 1.5, 0.001, 9999999.5, 10000000.5, 42.0, -7.0,
           2.2606230000095e16, 1.5e-10, 0.1, None]
CELLS = [
    ("STRING", "\t code 1\n", None, None, None),
    ("STRING", "\u00a0kept\u3000", None, None, None),
    ("STRING", None, None, None, None),
    ("FORMULA", "SUM(A1:A3)", 6.0, None, None),
    ("BOOLEAN", None, None, True, None),
    ("BOOLEAN", None, None, None, None),
    ("DATE", None, None, None, dt.datetime(2026, 3, 3, 0, 0, tzinfo=dt.timezone.utc)),
    ("DATE", None, None, None, dt.datetime(2025, 12, 31, 23, 59, 58, tzinfo=dt.timezone.utc)),
    ("BLANK", None, None, None, None),
    ("ERROR", "#DIV/0!", None, None, None),
] + [("NUMERIC", None, n, None, None) for n in NUMBERS]


@pytest.fixture(scope="module")
def cell_tables() -> str:
    folder = tempfile.mkdtemp(prefix="cells-")
    rows = [("book.xlsx", 0, i, 0, *c) for i, c in enumerate(CELLS)]
    rows.append(rows[0])
    table = pa.table({
        "workbook": [r[0] for r in rows], "sheet_no": pa.array([r[1] for r in rows], pa.int32()),
        "row_no": pa.array([r[2] for r in rows], pa.int32()), "col_no": pa.array([r[3] for r in rows], pa.int32()),
        "cell_type": [r[4] for r in rows], "text": [r[5] for r in rows],
        "number": pa.array([r[6] for r in rows], pa.float64()), "flag": pa.array([r[7] for r in rows], pa.bool_()),
        "ts": pa.array([r[8] for r in rows], pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, "sheet_cells.parquet"))
    return folder


def test_normalize_cells_values(spark, cell_tables):
    got = {r.row_no: r.value for r in jobs.normalize_cells(spark, cell_tables).collect()}
    first = len(CELLS) - len(NUMBERS)
    numbers = [got[first + i] for i in range(len(NUMBERS))]
    assert numbers == ["1.0E-4", "1.23456789E7", "-2.5E-5", "9223372036854775807", "-9223372036854775808",
                       "1.5", "0.001", "9999999.5", "1.00000005E7", "42", "-7", "22606230000095000",
                       "1.5E-10", "0.1", None]
    assert got[0] == "code 1" and got[1] == "\u00a0kept\u3000"
    assert got[6] == "Tue Mar 03 00:00:00 UTC 2026"

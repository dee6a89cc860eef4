"""Loading of the service's input tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` below a folder.  Readers select only the
columns a job needs right after the scan, so Parquet column pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INVENTORY = "inventory"
FILE_CONTENTS = "file_contents"
SHEET_CELLS = "sheet_cells"
SIZE_POLLS = "size_polls"
SPLIT_ATTEMPTS = "split_attempts"
COPY_ERRORS = "copy_errors"
TASK_LOG = "task_log"

SCHEMAS = {
    INVENTORY: "root STRING, path STRING, name STRING, is_dir BOOLEAN, size BIGINT, mtime TIMESTAMP",
    FILE_CONTENTS: "root STRING, path STRING, content BINARY",
    SHEET_CELLS: ("workbook STRING, sheet_no INT, row_no INT, col_no INT, cell_type STRING, "
                  "text STRING, number DOUBLE, flag BOOLEAN, ts TIMESTAMP"),
    SIZE_POLLS: ("observed_at TIMESTAMP, received_at TIMESTAMP, root STRING, path STRING, "
                 "name STRING, is_dir BOOLEAN, size BIGINT, mtime TIMESTAMP"),
    SPLIT_ATTEMPTS: ("task_id STRING, batch STRING, started_at TIMESTAMP_NTZ, "
                     "ended_at TIMESTAMP_NTZ, error_message STRING"),
    COPY_ERRORS: "task_id STRING, batch STRING, sample STRING, error STRING",
    TASK_LOG: "log_file STRING, line_no BIGINT, line STRING",
}


@dataclass(frozen=True)
class Layout:
    """The three roots the inventory lists (values of its ``root`` column)."""

    inbox: str = "/srv/seqdata/inbox"
    result: str = "/srv/seqdata/result"
    archive: str = "/srv/seqdata/archive"


DEFAULT_LAYOUT = Layout()


def one_copy(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with repeated copies once.

    The input tables repeat a row only as an exact copy (rows equal in their
    key are equal in every column), so distinct rows are one row per key.
    ``distinct`` runs as a hash aggregate over the key columns with map-side
    combining; ``dropDuplicates(key)`` would keep ``first()`` buffers over
    strings and fall back to a sort-based aggregate.  Select the needed
    columns first, so the shuffle carries only those.
    """
    return df.distinct()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT):
        self.spark = spark
        self.folder = folder
        self.layout = layout

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

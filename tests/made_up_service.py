"""A small sequencing service made up for the tests: listings, polls, manifests and the files behind them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from labsort.sources.tables import DEFAULT_LAYOUT as ROOTS
from labsort.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 1, 8)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def listing(root: str, files: dict[str, bytes], minutes: float = 0) -> list[tuple]:
    """Inventory rows of the files (a path ending in / is an empty folder) and of all folders above them."""
    rows = {}
    for path, content in files.items():
        parts = path.rstrip("/").split("/")
        for depth in range(1, len(parts) + 1):
            is_dir = depth < len(parts) or path.endswith("/")
            rows["/".join(parts[:depth])] = (is_dir, 4096 if is_dir else len(content))
    return [(root, path, path.split("/")[-1], is_dir, size, at(minutes)) for path, (is_dir, size) in rows.items()]


def write_files(mount: str, root: str, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        target = os.path.join(mount + root, path)
        os.makedirs(target if path.endswith("/") else os.path.dirname(target), exist_ok=True)
        if not path.endswith("/"):
            with open(target, "wb") as file:
                file.write(content)


def polls(batch: str, sizes: list[tuple[float, int]]) -> list[tuple]:
    """One polled file of the batch with its size at some minutes."""
    path = f"{batch}/results/data"
    return [(at(m), at(m), ROOTS.inbox, path, "data", False, size, at(m)) for m, size in sizes]


def cells(workbook: str, rows: dict[int, dict[int, str]]) -> list[tuple]:
    return [(workbook, 0, row, col, "STRING", text, None, None, None)
            for row, columns in rows.items() for col, text in columns.items()]


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def arrive(spark: SparkSession, name: str, rows: list[tuple], folder: str) -> None:
    """Add the rows to the folder that a stream reads, as one file."""
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(folder)


def stream(spark: SparkSession, name: str, folder: str) -> DataFrame:
    os.makedirs(folder, exist_ok=True)
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def tree(folder: str) -> dict[str, bytes | None]:
    """All files with their content and all folders (None) below a folder."""
    found = {}
    for parent, folders, names in os.walk(folder):
        for name in folders:
            found[os.path.relpath(os.path.join(parent, name), folder)] = None
        for name in names:
            with open(os.path.join(parent, name), "rb") as file:
                found[os.path.relpath(file.name, folder)] = file.read()
    return found

"""A streaming source that polls a folder tree, as the inbox of uploads is watched.

    register(spark)
    polls = spark.readStream.format("folder_polls").option("root", "/srv/seqdata/inbox").load()

Every micro-batch is one poll: a ``size_polls`` row for each file and folder
below the root at that time.  Uploads that were retired from the folder are
not listed again.
"""

from __future__ import annotations

import datetime as dt
import os
import stat
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from labsort.sources.tables import SCHEMAS

#: Folders with this many names above them are walked by tasks: <batch>/results/<sample>.
TASK_DEPTH = 3
#: Entries that one task starts from.
TASK_ENTRIES = 500
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _time(micros: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=micros)


def _names(folder: str) -> list[str]:
    """Names in a folder; none if it is a file or has gone."""
    try:
        return sorted(os.listdir(folder))
    except (FileNotFoundError, NotADirectoryError):
        return []


class _Entries(InputPartition):
    """Paths to list, with everything below them if ``deep``."""

    def __init__(self, at: int, paths: list[str], deep: bool):
        self.at, self.paths, self.deep = at, paths, deep


class _PollReader(DataSourceStreamReader):
    def __init__(self, root: str, mount: str):
        self.root, self.folder = root, mount + root

    def initialOffset(self) -> dict:
        return {"at": 0}

    def latestOffset(self) -> dict:
        return {"at": (dt.datetime.now(dt.timezone.utc) - _EPOCH) // dt.timedelta(microseconds=1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """The upper folders as one partition, the sample folders in groups."""
        upper, level = [], [""]
        for _ in range(TASK_DEPTH):
            upper += level
            level = [f"{path}/{name}".lstrip("/") for path in level for name in _names(os.path.join(self.folder, path))]
        groups = [level[i : i + TASK_ENTRIES] for i in range(0, len(level), TASK_ENTRIES)]
        return [_Entries(end["at"], upper[1:], False), *(_Entries(end["at"], paths, True) for paths in groups)]

    def read(self, partition: _Entries) -> Iterator[tuple]:
        found = partition.paths[::-1]
        while found:
            path = found.pop()
            try:
                entry = os.lstat(os.path.join(self.folder, path))
            except FileNotFoundError:
                continue
            is_dir = stat.S_ISDIR(entry.st_mode)
            yield (_time(partition.at), dt.datetime.now(dt.timezone.utc), self.root, path, path.rsplit("/", 1)[-1], is_dir,
                   entry.st_size, _time(entry.st_mtime_ns // 1000))
            if is_dir and partition.deep:
                found += [f"{path}/{name}" for name in _names(os.path.join(self.folder, path))]


class FolderPolls(DataSource):
    """Options: ``root``, the value for the root column, and ``mount``, put before it to reach the folder."""

    @classmethod
    def name(cls) -> str:
        return "folder_polls"

    def schema(self) -> str:
        return SCHEMAS["size_polls"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _PollReader(self.options["root"], self.options.get("mount", ""))


def register(spark: SparkSession) -> None:
    """Make the format ``folder_polls`` known to the session."""
    spark.dataSource.register(FolderPolls)

"""Merge-on-read tables kept by streaming jobs.

A :class:`BatchLog` is a folder of micro-batch outputs, one sub-folder per
batch id, plus optional compacted folders that stand for every batch up to
an id. The current table is a merge over what the log holds. Each merge
used here is idempotent and order-free (a struct minimum per key), so:

* a batch replayed after a failure is skipped when its folder is complete,
  and even a second complete copy would merge away;
* late rows and corrections need no special path: they are just more rows;
* readers never see a half-written batch, because only folders whose Spark
  write committed (``_SUCCESS``) are read.

Nothing is ever deleted or overwritten; a compaction writes a new folder
and later reads start from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skysieve import fs
from skysieve.session import run_stamp

_BATCH = "b"
_COMPACT = "c"
#: Live folders a log may hold before a streaming job compacts it.
DEFAULT_MAX_LIVE = 16


def _batch_name(kind: str, batch_id: int) -> str:
    return f"{kind}{int(batch_id):015d}"


class BatchLog:
    """An append-only log of micro-batch tables under ``root`` with a declared schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def _complete(self) -> list[str]:
        return [name for name in fs.list_subdirs(self.spark, self.root)
                if fs.is_complete(self.spark, f"{self.root}/{name}")]

    def has_batch(self, batch_id: int) -> bool:
        prefix = _batch_name(_BATCH, batch_id) + "-"
        return any(name.startswith(prefix) for name in self._complete())

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id``; a batch already written is skipped."""
        if self.has_batch(batch_id):
            return False
        writer = df.select(*self.schema.fieldNames()).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{_batch_name(_BATCH, batch_id)}-{run_stamp()}")
        return True

    def _live_folders(self) -> list[str]:
        names = self._complete()
        compacted = [n for n in names if n.startswith(_COMPACT)]
        upto = -1
        if compacted:
            newest = max(compacted)
            upto = int(newest[1:16])
            names = [newest] + [n for n in names if n.startswith(_BATCH) and int(n[1:16]) > upto]
        else:
            names = [n for n in names if n.startswith(_BATCH)]
        return [f"{self.root}/{n}" for n in names]

    def read(self) -> DataFrame:
        """Every row the live folders hold (an empty typed table when there are none)."""
        folders = self._live_folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            return _union_all([reader.option("basePath", f).parquet(f) for f in folders])
        return reader.parquet(*folders).select(*self.schema.fieldNames())

    def live_folder_count(self) -> int:
        """How many folders a read of the current table has to open."""
        return len(self._live_folders())

    def compact_when_over(self, merge: Callable[[DataFrame], DataFrame],
                          max_live: int = DEFAULT_MAX_LIVE) -> str | None:
        """Compact once more than ``max_live`` folders are live, so reads stay a few folders wide.

        Call it only from the job that appends to this log, after its append,
        so no batch can land while the compaction reads.
        """
        if self.live_folder_count() <= max_live:
            return None
        return self.compact(merge)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> str | None:
        """Write ``merge(read())`` as one folder standing for every batch so far."""
        names = [n for n in self._complete() if n.startswith(_BATCH)]
        if not names:
            return None
        upto = max(int(n[1:16]) for n in names)
        path = f"{self.root}/{_batch_name(_COMPACT, upto)}-{run_stamp()}"
        writer = merge(self.read()).select(*self.schema.fieldNames()).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


class VersionedTable:
    """A table rewritten whole at each refresh; readers take the newest complete version."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def new_version_path(self) -> str:
        """A new version folder, named by its start time so the latest start wins."""
        return f"{self.root}/v{run_stamp()}"

    def read(self) -> DataFrame:
        for name in reversed(fs.list_subdirs(self.spark, self.root)):
            if fs.is_complete(self.spark, f"{self.root}/{name}"):
                return self.spark.read.schema(self.schema).parquet(f"{self.root}/{name}")
        return self.spark.createDataFrame([], self.schema)

"""A durable record of which batches of a load are in its target, so that a stopped load can go on.

The record is a folder of empty marker files.  A batch is marked as begun before
its rows are appended and as committed afterwards.  Only a batch that was begun
and never committed is in doubt; its rows are compared with what the target's
newest files hold, never with the whole table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.tables import multiset_difference
from reelforge.sources.sinks import LoadError, Target, read_target


class BatchLedger:
    """Batches of one load, kept under ``folder``; one load at a time may write to the target."""

    def __init__(self, spark: SparkSession, folder: str, batch_rows: int):
        self._spark, self._folder = spark, folder.rstrip("/")
        self._jvm = spark._jvm.org.apache.hadoop.fs
        self._fs = self._jvm.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        marks = self._marks()
        sizes = {int(m.group(1)) for name in marks if (m := re.fullmatch(r"rows-per-batch-(\d+)", name))}
        if sizes - {batch_rows}:
            raise LoadError(f"the load at {folder} was begun with {sizes.pop()} rows per batch, not {batch_rows}")
        self._mark(f"rows-per-batch-{batch_rows}")

    def _marks(self) -> dict[str, int]:
        """Names of the marker files and when each was made, by the file system's own clock."""
        folder = self._jvm.Path(self._folder)
        found = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        return {f.getPath().getName(): f.getModificationTime() for f in found}

    def _mark(self, name: str) -> None:
        path = self._jvm.Path(f"{self._folder}/{name}")
        if not self._fs.exists(path):
            self._fs.create(path, False).close()

    def committed(self) -> dict[int, int]:
        """Rows of every committed batch."""
        found = (re.fullmatch(r"batch-(\d+)-committed-(\d+)", name) for name in self._marks())
        return {int(m.group(1)): int(m.group(2)) for m in found if m}

    def next_batch(self) -> int:
        return max(self.committed(), default=-1) + 1

    def missing(self, batch: int, rows: DataFrame, target: Target) -> DataFrame:
        """The rows of a batch that the target lacks: all of them unless an earlier attempt was cut short."""
        begun = self._marks().get(f"batch-{batch}-begun")
        if begun is None:
            return rows
        if target.kind == "jdbc":
            raise LoadError(f"batch {batch} was cut short, and a database table does not tell which rows are new")
        # Files of the attempt are no older than its marker.
        newest = read_target(self._spark, target).where(F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(begun)))
        return multiset_difference(rows, newest.select(*rows.columns), rows.columns)

    def begin(self, batch: int) -> None:
        self._mark(f"batch-{batch}-begun")

    def commit(self, batch: int, rows: int) -> None:
        self._mark(f"batch-{batch}-committed-{rows}")

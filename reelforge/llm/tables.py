"""Reading the text tables, and the shared steps of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.sources.sinks import work_root
from reelforge.sources.tables import table_path

# A word: a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Tables of at most this many rows may be sent whole to every executor.
BROADCAST_ROWS = 20_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there.

    Used where several later steps read a table: they then see one fixed
    result, and a lost executor does not force its whole history to rerun.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``limit`` rows; leave it to a shuffle join otherwise."""
    return F.broadcast(df) if len(df.select(F.lit(1)).take(limit + 1)) <= limit else df


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the test fold: CRC-32 of its id as text, modulo 5, is 0."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 5 == 0, F.lit(False))

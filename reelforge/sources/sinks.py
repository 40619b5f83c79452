"""Table sinks: replace, create, batched append, and an audit of what was written.

A :class:`Target` names where a table lives: a Parquet directory, a catalog
table, or a JDBC table.  Every write counts the rows it delivers with an
``Observation`` (collected from the committed tasks, so retried tasks are not
counted twice) and times itself; the results feed a load audit table.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

if TYPE_CHECKING:
    from reelforge.sources.ledger import BatchLedger


# Files of staged batches hold at least this many rows, if the batch has them.
STAGED_FILE_ROWS = 100_000


@dataclass(frozen=True)
class Target:
    """Where a table is written.

    ``kind`` is ``"path"`` (a Parquet directory), ``"table"`` (a catalog
    table) or ``"jdbc"`` (``location`` is the table name, ``options`` holds
    ``url`` and connection properties).  A large database table is read over
    several connections if the options also name Spark's ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``.
    """

    kind: str
    location: str
    options: dict = field(default_factory=dict)

    @staticmethod
    def path(location: str) -> "Target":
        return Target("path", location)

    @staticmethod
    def table(name: str) -> "Target":
        return Target("table", name)

    @staticmethod
    def jdbc(url: str, table: str, **properties) -> "Target":
        return Target("jdbc", table, {"url": url, **properties})


@dataclass(frozen=True)
class WriteResult:
    table_name: str
    write_mode: str
    rows_written: int
    elapsed_seconds: float
    finished_at: datetime


class LoadError(RuntimeError):
    """A load step failed; ``rows_written`` counts rows committed before the failure."""

    def __init__(self, message: str, rows_written: int = 0):
        super().__init__(message)
        self.rows_written = rows_written


# How the audit names Spark's save modes.
MODE_NAMES = {"overwrite": "replace", "errorifexists": "create", "append": "append"}

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("write_mode", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("elapsed_seconds", T.DoubleType()),
    T.StructField("finished_at", T.TimestampType()),
])


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, staging and stream state.

    This is the cluster's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which every executor must reach.  Only
    a local session may lack one; it then uses a folder under its warehouse.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_reelforge_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


_scratch: set[str] = set()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared work folder, one per call."""
    path = f"{work_root(spark)}/reelforge/{name}-{uuid.uuid4().hex}"
    _scratch.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_dir` named in this run; nothing else can be deleted."""
    if path not in _scratch:
        raise ValueError(f"{path} is not a scratch folder of this run")
    _scratch.remove(path)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def read_target(spark: SparkSession, target: Target) -> DataFrame:
    if target.kind == "path":
        return spark.read.parquet(target.location)
    if target.kind == "table":
        return spark.table(target.location)
    if target.kind == "jdbc":
        opts = dict(target.options)
        url = opts.pop("url")
        return spark.read.jdbc(url, target.location, properties=opts)
    raise ValueError(f"unknown target kind {target.kind!r}")


def target_exists(spark: SparkSession, target: Target) -> bool:
    if target.kind == "table":
        return spark.catalog.tableExists(target.location)
    try:
        read_target(spark, target).schema
        return True
    except Exception:
        return False


def _write(df: DataFrame, target: Target, mode: str, batch_rows: int | None = None) -> None:
    if target.kind == "path":
        w = df.write.mode(mode)
        if batch_rows:
            w = w.option("maxRecordsPerFile", batch_rows)
        w.parquet(target.location)
    elif target.kind == "table":
        df.write.mode(mode).saveAsTable(target.location)
    elif target.kind == "jdbc":
        opts = dict(target.options)
        url = opts.pop("url")
        w = df.write.mode(mode)
        if batch_rows:
            w = w.option("batchsize", batch_rows)
        w.jdbc(url, target.location, properties=opts)
    else:
        raise ValueError(f"unknown target kind {target.kind!r}")


def write_counted(df: DataFrame, target: Target, mode: str, table_name: str, batch_rows: int | None = None) -> WriteResult:
    """Write ``df`` and return how many rows the write delivered and how long it took."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    started = time.monotonic()
    _write(observed, target, mode, batch_rows)
    elapsed = time.monotonic() - started
    rows = int(obs.get.get("rows", 0))
    return WriteResult(table_name, MODE_NAMES.get(mode, mode), rows, elapsed, datetime.now(timezone.utc))


def replace_table(df: DataFrame, target: Target, table_name: str | None = None) -> WriteResult:
    """Replace the target's whole content with ``df``, which may read the target.

    A catalog table gets a new version: the rows are written to a folder of
    their own, and only then is the table pointed at it.  Its name always leads
    to a whole version, the old one if the write fails.  Folders of old versions
    stay, since readers may have begun on them.  If the columns change, Spark
    has to make the table anew, and it is gone for a moment.

    For other targets the new rows are computed into the shared work folder
    first, so a job that fails while computing leaves the old content.
    """
    spark, name = df.sparkSession, table_name or target.location
    if target.kind == "table":
        return _switch_version(df, target.location, name)
    if not target_exists(spark, target):
        return write_counted(df, target, "overwrite", name)
    staging = scratch_dir(spark, "replace-staging")
    try:
        df.write.parquet(staging)
        return write_counted(spark.read.schema(df.schema).parquet(staging), target, "overwrite", name)
    finally:
        drop_scratch(spark, staging)


def _switch_version(df: DataFrame, table: str, name: str) -> WriteResult:
    spark = df.sparkSession
    database, _, short = table.rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")
    version = f"{root}/{short}_versions/{uuid.uuid4().hex}"
    _scratch.add(version)
    try:
        written = write_counted(df, Target.path(version), "errorifexists", name)
    except Exception:
        drop_scratch(spark, version)
        raise
    _scratch.remove(version)
    path = version.replace("'", "\\'")
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    elif [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in df.schema]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        _write(spark.read.parquet(version), Target.table(table), "overwrite")
    return replace(written, write_mode="replace")


def create_table(df: DataFrame, target: Target, table_name: str | None = None) -> WriteResult:
    """Create the target from ``df``; fail, writing nothing, if it already exists."""
    if target_exists(df.sparkSession, target):
        raise LoadError(f"table {table_name or target.location} already exists; refusing to overwrite it")
    return write_counted(df, target, "errorifexists", table_name or target.location)


def file_order_positions(spark: SparkSession, path: str, position: str = "position") -> DataFrame:
    """Rows of a Parquet table with their 0-based position in arrival (file) order.

    Arrival order is file path order, then row order inside the file.  Each
    file's offset comes from a small table of per-file row counts, so the
    numbering needs no shuffle of the rows themselves.
    """
    raw = spark.read.parquet(path)
    cols = raw.columns
    scan = raw.select(*cols, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    per_file = scan.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_file.select(
        "__file",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    return scan.join(F.broadcast(offsets), "__file").select(
        *cols, (F.col("__offset") + F.col("__row")).cast("long").alias(position)
    )


def _own_folder(df: DataFrame, target: Target) -> Target | None:
    """The folder of a plain Parquet catalog table whose columns are exactly those of ``df``, else None."""
    spark = df.sparkSession
    if target.kind != "table":
        return None
    fields = [(f.name, f.dataType) for f in spark.table(target.location).schema]
    if fields != [(f.name, f.dataType) for f in df.schema] or any(c.isPartition or c.isBucket for c in spark.catalog.listColumns(target.location)):
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {target.location}").collect()[len(fields):]
    about = {r["col_name"]: r["data_type"] for r in about}
    if about.get("Type") not in ("MANAGED", "EXTERNAL") or (about.get("Provider") or "").lower() != "parquet" or not about.get("Location"):
        return None
    return Target.path(about["Location"])


def append_in_batches(
    df: DataFrame,
    target: Target,
    position: str,
    batch_rows: int = 1_000_000,
    table_name: str | None = None,
    ledger: BatchLedger | None = None,
) -> WriteResult:
    """Append ``df`` to the target in arrival-order batches of ``batch_rows`` rows.

    ``position`` numbers the rows 0, 1, 2, ... in arrival order.  The rows are
    staged once in the shared work folder, split by batch, and each batch is
    then appended as its own committed write, reading only its own slice, which
    lies in enough files for all cores.  An append to a catalog table by its name
    lists all files that the table has, so after the first batch a plain Parquet
    table gets its rows through its folder; it is refreshed at the end.
    The first failing batch stops the load: earlier batches stay in the
    target and the raised :class:`LoadError` reports how many rows they hold.
    Nothing already in the target is checked or removed.

    With a ``ledger``, a load that was stopped goes on at its next batch and no
    row is appended twice; the same rows must be given in the same order.  The
    result counts the rows appended by this call.

    Each batch is one staging folder and one write job, so ``batch_rows``
    should keep the number of batches in the thousands at most (for example
    10^9 rows per batch for trillions of rows).
    """
    spark = df.sparkSession
    name = table_name or target.location
    staging = scratch_dir(spark, "append-staging")
    started = time.monotonic()
    appended = 0
    first = ledger.next_batch() if ledger else 0
    file_rows = max(STAGED_FILE_ROWS, -(-batch_rows // spark.sparkContext.defaultParallelism))
    place = None
    try:
        staged = df.where(F.col(position) >= first * batch_rows).withColumn("__batch", F.floor(F.col(position) / F.lit(batch_rows)).cast("long"))
        staged.write.option("maxRecordsPerFile", file_rows).partitionBy("__batch").parquet(staging)
        last = spark.read.schema("__batch long").parquet(staging).agg(F.max("__batch")).first()[0]
        for b in range(first, first if last is None else last + 1):
            spark.sparkContext.setJobDescription(f"append batch {b} to {name}")
            # Only the batch's own folder is listed.
            part = spark.read.schema(df.schema).parquet(f"{staging}/__batch={b}").drop(position)
            try:
                if ledger:
                    part = ledger.missing(b, part, target)
                    ledger.begin(b)
                rows = write_counted(part, place or target, "append", name, batch_rows).rows_written
                if ledger:
                    ledger.commit(b, rows)
                appended += rows
                if b == first:
                    place = _own_folder(part, target)
            except Exception as exc:
                raise LoadError(f"appending batch {b} to {name} failed after {appended} rows were appended", appended) from exc
    finally:
        spark.sparkContext.setJobDescription(None)
        if place:
            spark.catalog.refreshTable(target.location)
        drop_scratch(spark, staging)
    elapsed = time.monotonic() - started
    return WriteResult(name, "append", appended, elapsed, datetime.now(timezone.utc))


def append_files_in_batches(
    spark: SparkSession,
    path: str,
    target: Target,
    schema: T.StructType,
    batch_rows: int = 1_000_000,
    table_name: str | None = None,
    ledger: BatchLedger | None = None,
) -> WriteResult:
    """Append a Parquet table to the target in arrival-order batches of ``batch_rows`` rows.

    Arrival order is file path order, then row order inside each file.  Rows
    are read once and staged by batch, as :func:`append_in_batches` does, so
    the work does not depend on how files and batches overlap.
    """
    positioned = file_order_positions(spark, path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "position")
    return append_in_batches(positioned, target, "position", batch_rows, table_name, ledger)


def audit_table(spark: SparkSession, results: list[WriteResult]) -> DataFrame:
    """One audit row per write: table name, mode, rows written, seconds taken, finish time."""
    rows = [
        (r.table_name, r.write_mode, r.rows_written, float(r.elapsed_seconds), r.finished_at) for r in results
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)

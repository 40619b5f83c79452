"""Readers for the raw file formats the film load starts from.

* A JSON array of ragged objects (one scraped record per element).  The array
  is one document, so each file is read by one task; records keep their
  position in the file as ``ordinal``.  JSON Lines input splits across tasks
  and takes its ordinal from the file and row position.
* A headed CSV export, read with a declared schema.  Free-text exports need
  ``multi_line``, which makes each file one task; the ratings file does not,
  so it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_array_records(spark: SparkSession, path: str, files_ordinal_stride: int = 1 << 40) -> DataFrame:
    """``(ordinal, record)`` rows from files each holding one JSON array of objects.

    ``record`` is the object's JSON text, unchanged in key spelling and value
    types.  The ordinal is the element's position in its file; with several
    files, each file's ordinals are offset by its rank in path order times
    ``files_ordinal_stride``.  A file that is not a JSON array fails the job.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("value"), F.col("_metadata.file_path").alias("__file")
    )
    failure = F.raise_error(F.concat(F.col("__file"), F.lit(" does not hold a JSON array")))
    array = F.coalesce(F.from_json(F.col("value"), T.ArrayType(T.StringType())), failure)
    elements = docs.select("__file", F.posexplode(array).alias("pos", "record"))
    # One row per file: ranking them needs no shuffle of the records.
    files = docs.select("__file").distinct()
    ranks = files.select("__file", (F.row_number().over(Window.orderBy("__file")) - 1).alias("__rank"))
    return elements.join(F.broadcast(ranks), "__file").select(
        (F.col("__rank") * F.lit(files_ordinal_stride) + F.col("pos")).cast("long").alias("ordinal"),
        F.col("record"),
    )


def read_json_lines_records(spark: SparkSession, path: str) -> DataFrame:
    """``(ordinal, record)`` rows from JSON Lines files; splits across tasks.

    The ordinal is the line's 0-based position across the files in path
    order (see :func:`arrival_positions`); blank lines are skipped but keep
    their place in the numbering.
    """
    lines = arrival_positions(spark.read.text(path), "ordinal")
    return lines.filter(F.trim(F.col("value")) != "").select("ordinal", F.col("value").alias("record"))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = False,
    na_values: Sequence[str] = (),
) -> DataFrame:
    """Headed CSV with a declared schema; ``na_values`` texts become null."""
    df = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )
    if na_values:
        df = df.select(
            *[
                F.when(F.col(f.name).isin(list(na_values)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df


def arrival_positions(df: DataFrame, position: str = "position") -> DataFrame:
    """Add each row's 0-based position in arrival order to a file-based DataFrame (CSV, JSON, ...).

    Arrival order is file path, then byte offset of the input split, then
    line order inside the split.  Rows of one split are read in order into
    one partition, so ``monotonically_increasing_id`` is contiguous within a
    split; a small table of per-split row counts (one row per split, so
    bounded by the file listing) gives each split its offset.  No row is
    shuffled.  ``df`` must come straight from a file scan.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    splits = tagged.groupBy("__file", "__start").agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    offsets = splits.select(
        "__file",
        "__start",
        "__first",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__file", "__start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), ["__file", "__start"])
        .withColumn(position, (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("long"))
        .drop("__file", "__start", "__mid", "__first", "__offset")
    )

"""Continuous ingestion and aggregation of ratings with Structured Streaming.

Ratings files land in a folder (or a single file is replayed); each job reads
them as a file stream with the declared schema and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off:

* ``ingest`` appends raw rows to a Parquet target through the file sink,
  whose commit log makes every row land exactly once across restarts.
* ``running_counts`` / ``running_totals`` keep per-key aggregates in the
  state store and emit changed keys each micro-batch to a change log; a
  replayed batch overwrites its own change-log folder, so nothing is counted
  twice.  The current value per key is the latest change.
* ``daily_volume`` counts ratings per UTC day under a watermark, into a change
  log like the others: open days are reported as they grow, and a day closes
  once the watermark passes its end; rows for closed days are left out by design.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelforge.functions.casts import epoch_seconds_to_timestamp
from reelforge.sources.tables import RATINGS_SCHEMA

CHANGE_BATCH = "change_batch"


def exact_path_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``, so a single file can feed a file stream.

    File streams watch folders; a glob that matches one file (or one folder)
    lets the same job replay a finished file or follow a landing folder.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def ratings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw ratings from Parquet files under ``path`` (a file or a folder) as a stream."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_path_glob(path))


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest(stream: DataFrame, target_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append raw rows to a Parquet target exactly once, resuming from ``checkpoint``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", target_path
    )
    return _start(writer, available_now)


def _change_log_writer(path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(CHANGE_BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/{CHANGE_BATCH}={batch_id}"
        )

    return write_batch


def _aggregate_to_change_log(
    aggregated: DataFrame, change_log: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_change_log_writer(change_log))
    )
    return _start(writer, available_now)


def latest_values(spark: SparkSession, change_log: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key: the row from the latest micro-batch that changed it."""
    log = spark.read.parquet(change_log)
    values = [c for c in log.columns if c not in keys and c != CHANGE_BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(CHANGE_BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def running_counts(stream: DataFrame, change_log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per (film, score): ratings with a known rater, kept up to date as ratings arrive."""
    counts = stream.groupBy("movieId", "rating").agg(F.count("userId").alias("rating_count"))
    return _aggregate_to_change_log(counts, change_log, checkpoint, available_now)


def running_totals(stream: DataFrame, change_log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per film: number of ratings and mean score, kept up to date as ratings arrive."""
    totals = stream.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    return _aggregate_to_change_log(totals, change_log, checkpoint, available_now)


def latest_opinions(ratings: DataFrame) -> DataFrame:
    """Each rater's latest rating of each film (``userId``, ``movieId``, ``rating``, ``rated_at``).

    A rating without a usable time is older than all others; of equal times the
    highest rating counts.  The choice depends neither on order nor on
    repetition, so parts may be reduced first and again later.
    """
    rank = F.struct(F.col("rated_at").isNotNull().alias("timed"), "rated_at", "rating")
    known = ratings.where("userId IS NOT NULL AND movieId IS NOT NULL")
    return known.groupBy("userId", "movieId").agg(F.max(rank).alias("v")).select("userId", "movieId", "v.rating", "v.rated_at")


def collect_opinions(stream: DataFrame, change_log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the latest opinions among each micro-batch's ratings to a change log.

    No state is kept: :func:`current_opinions` settles which opinion is the latest
    of all.  A micro-batch that is replayed overwrites its own part of the log.
    """
    timed = stream.withColumn("rated_at", epoch_seconds_to_timestamp(F.col("timestamp")))
    write = _change_log_writer(change_log)
    writer = timed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, number: write(latest_opinions(batch), number))
    return _start(writer, available_now)


def current_opinions(spark: SparkSession, change_log: str) -> DataFrame:
    """Each rater's current rating of each film, from the change log."""
    return latest_opinions(spark.read.parquet(change_log))


def rated_at(stream: DataFrame) -> Column:
    """Rating time as an instant (event-time columns must be TIMESTAMP); null when out of range."""
    in_range = epoch_seconds_to_timestamp(F.col("timestamp")).isNotNull()
    return F.when(in_range, F.timestamp_seconds(F.col("timestamp")))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def daily_volume(
    stream: DataFrame, change_log: str, checkpoint: str, lateness: str = "2 days", available_now: bool = True
) -> StreamingQuery:
    """Ratings, raters (estimated) and mean score per UTC day, kept up to date until the day closes.

    A day closes when the watermark (latest rating time seen minus
    ``lateness``) passes its end; ratings arriving after that are dropped.
    """
    timed = stream.withColumn("rated_at", rated_at(stream)).filter(F.col("rated_at").isNotNull())
    per_day = (
        timed.withWatermark("rated_at", lateness)
        .groupBy(F.window("rated_at", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.approx_count_distinct("userId").alias("raters_estimate"),
            F.avg("rating").alias("mean_rating"),
        )
        .select(utc_day(F.col("w.start")).alias("day"), "ratings", "raters_estimate", "mean_rating")
    )
    return _aggregate_to_change_log(per_day, change_log, checkpoint, available_now)


def compact_change_log(spark: SparkSession, change_log: str, keys: Sequence[str], snapshot: str) -> int:
    """Write the current value per key to ``snapshot`` (a fresh folder) and return its row count.

    The change log grows by one folder per micro-batch; a snapshot holds one
    row per key, computed with one partially aggregated pass over the log.
    The log itself is left in place for the stream to keep appending.
    """
    current = latest_values(spark, change_log, keys)
    current.write.mode("errorifexists").parquet(snapshot)
    return spark.read.parquet(snapshot).count()

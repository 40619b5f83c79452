"""Streaming film-catalogue jobs: each consumes ``user_ratings`` as a stream
to the end (through any number of restarts) and returns the resulting table.

Work folders (targets, change logs, checkpoints) live under the cluster's
shared checkpoint directory; passing the same ``work_dir`` again resumes from
the recorded progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelforge.sources import sinks
from reelforge.sources.tables import RATINGS, table_path
from reelforge.streaming import ratings as S


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or sinks.scratch_dir(spark, name)


def stream_ratings_to_target(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest ratings into the ratings target exactly once; return the target's content."""
    work = _work(spark, "stream-ingest", work_dir)
    stream = S.ratings_stream(spark, table_path(tables_dir, RATINGS))
    S.ingest(stream, f"{work}/target", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/target")


def stream_rating_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-film, per-score rating counts maintained from the stream; returns the current counts."""
    work = _work(spark, "stream-counts", work_dir)
    stream = S.ratings_stream(spark, table_path(tables_dir, RATINGS))
    S.running_counts(stream, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    return S.latest_values(spark, f"{work}/changes", ["movieId", "rating"])


def stream_film_rating_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-film rating count and mean score maintained from the stream; returns the current totals."""
    work = _work(spark, "stream-totals", work_dir)
    stream = S.ratings_stream(spark, table_path(tables_dir, RATINGS))
    S.running_totals(stream, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    return S.latest_values(spark, f"{work}/changes", ["movieId"])


def stream_daily_rating_volume(spark: SparkSession, tables_dir: str, work_dir: str | None = None, lateness: str = "2 days") -> DataFrame:
    """Ratings per UTC day of rating time, days still open at the end of the input included."""
    work = _work(spark, "stream-daily", work_dir)
    stream = S.ratings_stream(spark, table_path(tables_dir, RATINGS))
    S.daily_volume(stream, f"{work}/changes", f"{work}/checkpoint", lateness).awaitTermination()
    return S.latest_values(spark, f"{work}/changes", ["day"])


def stream_current_ratings(spark: SparkSession, tables_dir: str, work_dir: str | None = None, table: str = "current_ratings") -> DataFrame:
    """Each rater's current rating of each film, kept in a named table; returns the table's content.

    The table gets a new version once the stream has taken in all there is.
    """
    work = _work(spark, "stream-current", work_dir)
    stream = S.ratings_stream(spark, table_path(tables_dir, RATINGS))
    S.collect_opinions(stream, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    target = sinks.Target.table(table)
    sinks.replace_table(S.current_opinions(spark, f"{work}/changes"), target)
    return sinks.read_target(spark, target)

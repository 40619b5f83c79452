"""Streaming jobs consume ratings through stops and restarts without loss or double counting."""

import os

import pytest

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelforge.plans import ratings as R
from reelforge.streaming import ratings as S
from reelforge.sources.tables import user_ratings
from tests.compare import multiset

COLS = ["userId", "movieId", "rating", "timestamp"]


def split_source(sf_dir, landing, parts):
    """Copy the ratings file into ``parts`` files so a stream sees several arrivals."""
    table = pq.read_table(f"{sf_dir}/user_ratings.parquet")
    os.makedirs(landing, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{landing}/part-{i:03d}.parquet")


def test_ingest_is_exactly_once_across_restarts(spark, sf0001, workdir):
    landing = os.path.join(workdir, "landing")
    split_source(sf0001, landing, 4)
    target, ck = os.path.join(workdir, "target"), os.path.join(workdir, "ck")
    q = S.ingest(S.ratings_stream(spark, landing, max_files_per_trigger=1), target, ck, available_now=False)
    q.processAllAvailable()
    q.stop()
    S.ingest(S.ratings_stream(spark, landing, max_files_per_trigger=1), target, ck).awaitTermination()
    S.ingest(S.ratings_stream(spark, landing, max_files_per_trigger=1), target, ck).awaitTermination()
    got = multiset(spark.read.parquet(target).select(*COLS).collect())
    assert got == multiset(user_ratings(spark, sf0001).collect())


def test_running_counts_match_batch_counts_after_restart(spark, sf0001, workdir):
    landing = os.path.join(workdir, "landing")
    split_source(sf0001, landing, 3)
    log, ck = os.path.join(workdir, "log"), os.path.join(workdir, "ck")
    S.running_counts(S.ratings_stream(spark, landing, 1), log, ck, available_now=True).awaitTermination()
    # A restart over the same input must not count anything twice.
    S.running_counts(S.ratings_stream(spark, landing, 1), log, ck, available_now=True).awaitTermination()
    got = S.latest_values(spark, log, ["movieId", "rating"])
    assert multiset(got.collect()) == multiset(R.rating_counts_long(spark, sf0001).collect())


def test_running_totals_match_batch_totals(spark, sf0001, workdir):
    landing = os.path.join(workdir, "landing")
    split_source(sf0001, landing, 3)
    log, ck = os.path.join(workdir, "log"), os.path.join(workdir, "ck")
    S.running_totals(S.ratings_stream(spark, landing, 1), log, ck).awaitTermination()
    got = S.latest_values(spark, log, ["movieId"])
    expected = user_ratings(spark, sf0001).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    assert multiset(got.collect()) == multiset(expected.collect())


@pytest.mark.parametrize("lateness, complete", [("2 days", False), ("20000 days", True)])
def test_daily_volume_reports_every_day_and_loses_only_late_rows(spark, sf0001, workdir, lateness, complete):
    landing = os.path.join(workdir, "landing")
    split_source(sf0001, landing, 3)
    log, ck = os.path.join(workdir, "daily"), os.path.join(workdir, "ck")
    S.daily_volume(S.ratings_stream(spark, landing, 1), log, ck, lateness=lateness).awaitTermination()
    out = S.latest_values(spark, log, ["day"])
    timed = R.with_rated_at(user_ratings(spark, sf0001)).filter(F.col("rated_at").isNotNull())
    exact = {r["day"]: r["n"] for r in timed.groupBy(F.to_date("rated_at").alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    found = {r["day"]: r["ratings"] for r in out.collect()}
    assert max(found) == max(exact)  # the last day is still open
    assert all(0 < n <= exact[day] for day, n in found.items())
    assert sum(found.values()) > 0.9 * sum(exact.values())
    assert not complete or found == exact


def test_compacted_change_log_holds_the_current_counts(spark, sf0001, workdir):
    landing = os.path.join(workdir, "landing")
    split_source(sf0001, landing, 2)
    log, ck, snap = os.path.join(workdir, "log"), os.path.join(workdir, "ck"), os.path.join(workdir, "snapshot")
    S.running_counts(S.ratings_stream(spark, landing, 1), log, ck).awaitTermination()
    n = S.compact_change_log(spark, log, ["movieId", "rating"], snap)
    expected = R.rating_counts_long(spark, sf0001)
    assert n == expected.count()
    assert multiset(spark.read.parquet(snap).collect()) == multiset(expected.collect())

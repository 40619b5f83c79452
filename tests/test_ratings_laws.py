"""Approximate and learned rating jobs meet their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from reelforge.plans import metadata, ratings
from reelforge.sources.tables import film_metadata, user_ratings
from tests.conftest import tables_root


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    path = os.path.join(tables_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_raters_within_ten_percent(spark, tables_dir):
    exact = user_ratings(spark, tables_dir).groupBy("movieId").agg(F.count_distinct("userId").alias("exact"))
    est = ratings.approx_distinct_raters(spark, tables_dir)
    joined = exact.join(est, "movieId", "full_outer").collect()
    for r in joined:
        assert r["raters_estimate"] is not None
        assert abs(r["raters_estimate"] - r["exact"]) <= 0.1 * r["exact"]


def test_median_within_rank_error(spark, tables_dir):
    r = user_ratings(spark, tables_dir)
    est = ratings.approx_median_rating(spark, tables_dir)
    checked = r.join(est, "movieId").groupBy("movieId", "n", "median_estimate").agg(
        F.count_if(F.col("rating") <= F.col("median_estimate")).alias("le"),
        F.count_if(F.col("rating") >= F.col("median_estimate")).alias("ge"),
        F.count_if(F.col("rating") == F.col("median_estimate")).alias("own"),
        F.count(F.lit(1)).alias("rows"),
    )
    for row in checked.collect():
        assert row["rows"] == row["n"] and row["own"] > 0
        assert row["le"] >= (0.5 - 0.01) * row["n"] and row["ge"] >= (0.5 - 0.01) * row["n"]


def test_top_films_within_bounds(spark, tables_dir):
    counts = {r["movieId"]: r["c"] for r in user_ratings(spark, tables_dir).groupBy("movieId").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    got = {r["movieId"]: r["count_estimate"] for r in ratings.approx_top_films(spark, tables_dir).collect()}
    assert len(got) <= 100
    for m, c in got.items():
        assert abs(c - counts[m]) <= 0.001 * n
        assert counts[m] >= kth - 0.002 * n
    for m, c in counts.items():
        if c > kth + 0.002 * n:
            assert m in got


def test_metadata_quantiles_within_rank_error(spark, tables_dir):
    raw = film_metadata(spark, tables_dir)
    for r in metadata.approx_metadata_quantiles(spark, tables_dir).collect():
        values = sorted(x[0] for x in raw.select(r["column_name"]).collect() if x[0] is not None)
        assert len(values) == r["n"]
        for p, est in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            target = p * (r["n"] - 1)
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * r["n"] + 1


def test_prediction_beats_the_mean(spark, tables_dir):
    r = user_ratings(spark, tables_dir).filter(F.col("userId").isNotNull())
    train = r.filter(F.col("timestamp") < ratings.PREDICTION_CUTOFF)
    mean = train.agg(F.avg("rating")).collect()[0][0]
    out = ratings.predict_ratings(spark, tables_dir)
    stats = out.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("constant"),
        F.min("prediction").alias("lo"),
        F.max("prediction").alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert stats["n"] > 0
    assert stats["model"] <= 0.95 * stats["constant"]
    assert 0.5 <= stats["lo"] and stats["hi"] <= 5.0


def test_prediction_covers_every_eligible_test_row(spark, tables_dir):
    r = user_ratings(spark, tables_dir).filter(F.col("userId").isNotNull())
    train = r.filter(F.col("timestamp") < ratings.PREDICTION_CUTOFF)
    test = r.filter(F.col("timestamp") >= ratings.PREDICTION_CUTOFF)
    eligible = test.join(train.select("userId").distinct(), "userId", "left_semi").join(
        train.select("movieId").distinct(), "movieId", "left_semi"
    )
    assert ratings.predict_ratings(spark, tables_dir).count() == eligible.count()


def test_movies_with_rating_counts_cells_equal_the_long_counts(spark, tables_dir):
    wide = ratings.movies_with_rating_counts(spark, tables_dir)
    count_cols = [c for c in wide.columns if c.startswith("rating_")]
    assert count_cols == sorted(count_cols, key=lambda c: float(c.split("_", 1)[1]))
    long = ratings.rating_counts_long(spark, tables_dir)
    counts = {(r["movieId"], f"rating_{r['rating']}"): r["rating_count"] for r in long.collect()}
    rows = wide.collect()
    assert any(row[c] for row in rows for c in count_cols)
    for row in rows:
        assert [row[c] for c in count_cols] == [counts.get((row["kaggle_id"], c), 0) for c in count_cols]


def test_late_arrivals_match_a_running_maximum(spark, sf0001):
    import pyarrow.parquet as pq

    from reelforge.sources.tables import RATINGS, table_path

    rows = pq.read_table(table_path(sf0001, RATINGS)).to_pylist()
    allowance = 2 * 86400
    expected, latest = [], None
    for pos, r in enumerate(rows):
        t = r["timestamp"] if r["timestamp"] <= ratings.LAST_SECOND else None
        if t is not None and latest is not None and t < latest - allowance:
            expected.append((pos, latest - t))
        if t is not None:
            latest = t if latest is None else max(latest, t)
    got = sorted((r["position"], r["seconds_late"]) for r in ratings.late_rating_arrivals(spark, sf0001).collect())
    assert got == expected


def test_millisecond_timestamps(spark, sf0001):
    out = ratings.millisecond_timestamps(spark, sf0001).collect()
    assert len(out) == user_ratings(spark, sf0001).where(F.col("timestamp") > ratings.LAST_SECOND).count() > 0
    assert all(r["timestamp"] > ratings.LAST_SECOND and r["rated_at_if_ms"] is not None for r in out)

"""Jobs over the user ratings file (``user_ratings``) and the ratings target.

The ratings are the large input: every job here starts with a partially
aggregated group-by (per film, per score, per month ...) so the shuffle
carries one row per key per task, and a film holding a tenth of all ratings
costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.functions.casts import epoch_seconds_to_timestamp
from reelforge.operators import approx, predict, profile, reconcile, tables
from reelforge.plans.metadata import kept_metadata
from reelforge.plans.movies import build_movies
from reelforge.sources.sinks import file_order_positions, work_root
from reelforge.sources.tables import RATINGS, film_metadata, loaded_ratings, table_path, user_ratings

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")
RATING_PREFIX = "rating_"
# Ratings before this time (2025-01-01 00:00:00 UTC, epoch seconds) train the
# prediction model; later ones test it.
PREDICTION_CUTOFF = 1735689600


def with_rated_at(df: DataFrame) -> DataFrame:
    return df.withColumn("rated_at", epoch_seconds_to_timestamp(F.col("timestamp")))


def rating_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating with its epoch-seconds time as a UTC timestamp (far-future values null)."""
    r = user_ratings(spark, tables_dir)
    return r.select("userId", "movieId", "rating", epoch_seconds_to_timestamp(F.col("timestamp")).alias("rated_at"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings with a known rater per (film, score); pairs rated only anonymously give 0."""
    return tables.group_count(ratings, ["movieId", "rating"], "userId", "rating_count")


def rating_counts_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of ratings with a known rater per film and score."""
    return rating_counts(user_ratings(spark, tables_dir))


def movies_with_ratings(movies: DataFrame, ratings: DataFrame, values=None) -> DataFrame:
    """Movies with one zero-filled count column per observed rating score.

    The ratings are scanned once: per (film, score) counts are aggregated
    (partially, before the shuffle) and checkpointed to the shared work
    folder; the observed scores and the pivot both read that small table, so
    the join sees one row per rated film.  Unrated movies keep all-zero counts.
    """
    work_root(ratings.sparkSession)
    long = rating_counts(ratings).checkpoint(eager=True)
    if values is None:
        values = tables.pivot_values(long, "rating")
    # The per-film table is checkpointed too (it is small): the join with
    # movies then shuffles both sides afresh, so a film id repeated across
    # many movies rows can still be split by adaptive execution.
    counts = long.groupBy("movieId").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("rating") == F.lit(v), F.col("rating_count"))), F.lit(0)).alias(f"{RATING_PREFIX}{v}")
            for v in values
        ]
    ).checkpoint(eager=True)
    count_cols = [c for c in counts.columns if c != "movieId"]
    joined = reconcile.left_join_lookup(movies, counts, "kaggle_id", "movieId")
    return tables.fill_nulls(joined, count_cols, 0)


def movies_with_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies table with per-score rating counts, zero where a movie has none."""
    return movies_with_ratings(build_movies(spark, tables_dir), user_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated film ids that no metadata row describes, with their ratings and raters.

    Ratings are reduced to one row per film before they meet the metadata
    ids.  The match is written as an outer join plus a null test rather than
    an anti join, so the optimizer does not move it below the aggregation,
    where every rating of a very popular film would meet the ids in one task.
    """
    r = user_ratings(spark, tables_dir)
    per_film = r.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("userId").alias("raters"))
    return without_metadata(spark, tables_dir, per_film)


def without_metadata(spark: SparkSession, tables_dir: str, per_film: DataFrame) -> DataFrame:
    """Rows of a one-row-per-film table whose movieId equals no metadata id text."""
    ids = film_metadata(spark, tables_dir).select(F.col("id").alias("__id")).distinct()
    matched = per_film.join(ids, per_film["movieId"].cast("string") == ids["__id"], "left")
    return matched.filter(F.col("__id").isNull()).drop("__id")


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built movies that no rating names (ratings without a rater count)."""
    movies = build_movies(spark, tables_dir)
    # Written first: a side that keeps the partitioning of its aggregation
    # would stop adaptive execution from splitting a film id that many movies share.
    work_root(spark)
    rated = user_ratings(spark, tables_dir).select("movieId").distinct().checkpoint()
    return movies.join(rated, movies["kaggle_id"] == rated["movieId"], "left_anti").select("imdb_id", "kaggle_id", "title")


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows occurring more than once, with how often."""
    r = user_ratings(spark, tables_dir)
    return r.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def reconcile_ratings(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per film: rows in the source, rows in the target, and how many are missing."""
    s = source.groupBy("movieId").agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy("movieId").agg(F.count(F.lit(1)).alias("target_rows"))
    j = s.join(t, "movieId", "full_outer")
    return j.select(
        "movieId",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    ).withColumn("missing_rows", F.col("source_rows") - F.col("target_rows"))


def assert_reconciled(report: DataFrame) -> None:
    """Fail when any film's target row count differs from its source row count."""
    bad = report.filter(F.col("missing_rows") != 0).limit(5).collect()
    if bad:
        raise AssertionError(f"ratings target differs from source, e.g. {[r.asDict() for r in bad]}")


def reconcile_loaded_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, raw rating rows against rows in the ratings target.

    :func:`assert_reconciled` turns the report into a pass/fail check
    (``python -m reelforge verify-ratings``).
    """
    return reconcile_ratings(user_ratings(spark, tables_dir), loaded_ratings(spark, tables_dir))


def rating_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value and their share of all rows."""
    r = user_ratings(spark, tables_dir)
    per_score = r.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    total = r.agg(F.count(F.lit(1)).alias("__total"))
    return per_score.crossJoin(F.broadcast(total)).select(
        "rating", "rows", (F.col("rows") / F.col("__total")).alias("share")
    )


def describe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of all rating values."""
    return profile.describe_numeric(user_ratings(spark, tables_dir), ["rating"]).drop("column_name")


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of rating values with counts, empty bins included."""
    return profile.histogram(user_ratings(spark, tables_dir), "rating", 10)


def film_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated film: ratings, distinct raters, mean score, first and last rating time."""
    r = with_rated_at(user_ratings(spark, tables_dir))
    return r.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userId").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def monthly_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean score per UTC calendar month of rating time."""
    r = with_rated_at(user_ratings(spark, tables_dir)).filter(F.col("rated_at").isNotNull())
    return r.groupBy(F.trunc(F.to_date("rated_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userId").alias("raters"),
        F.avg("rating").alias("mean_rating"),
    )


def top_rated_films(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most-rated films with their metadata title where one exists."""
    top = approx.top_counts(user_ratings(spark, tables_dir), "movieId", k, "ratings")
    titles = kept_metadata(spark, tables_dir).groupBy("id").agg(F.min("title").alias("title"))
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("ratings"), F.asc("movieId"))))
    return ranked.join(titles, ranked["movieId"].cast("string") == titles["id"], "left").select(
        "rank_no", "movieId", "ratings", "title"
    )


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, a HyperLogLog estimate of its distinct raters."""
    return approx.approx_distinct_per_group(user_ratings(spark, tables_dir), "movieId", "userId", "raters_estimate")


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, its exact rating count and a median estimate within 0.1% rank error."""
    return approx.approx_quantile_per_group(user_ratings(spark, tables_dir), "movieId", "rating", 0.5, "median_estimate")


def approx_top_films(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most-rated films with approximate counts, from a sketch of bounded size."""
    return approx.approx_top_counts(user_ratings(spark, tables_dir), "movieId", k, "count_estimate")


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict later ratings from film and user biases learned on ratings before the cutoff.

    Test rows are the later ratings whose film and user both have a learned
    bias: joining them to the (checkpointed) bias tables both selects them and
    supplies the biases, and keeps each join a plain shuffle join that
    adaptive execution can split for a very popular film or a bulk rater.
    """
    r = user_ratings(spark, tables_dir).filter(F.col("userId").isNotNull())
    train = r.filter(F.col("timestamp") < PREDICTION_CUTOFF)
    test = r.filter(~(F.col("timestamp") < PREDICTION_CUTOFF))
    model = predict.fit_bias_model(train)
    return model.predict(test, known_only=True).select("userId", "movieId", "timestamp", "rating", "prediction")


# Epoch seconds of 9999-12-31 23:59:59 UTC and 2100-01-01 00:00:00 UTC.
LAST_SECOND = 253402300799
YEAR_2100 = 4102444800


def millisecond_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose time only makes sense in milliseconds: beyond the year 9999 as seconds, before 2100 as milliseconds.

    These rows have no rating time (``rated_at`` is null), so time-based
    reports and streams leave them out.
    """
    r = user_ratings(spark, tables_dir)
    ms = F.col("timestamp")
    return r.filter((ms > LAST_SECOND) & (ms < F.lit(YEAR_2100) * 1000)).select(
        "userId", "movieId", "rating", "timestamp", epoch_seconds_to_timestamp(F.floor(ms / 1000)).alias("rated_at_if_ms")
    )


def late_arrivals(ratings_in_order: DataFrame, allowance_seconds: int, chunk_rows: int = 1_000_000) -> DataFrame:
    """Rows whose rating time is more than ``allowance_seconds`` behind the latest time seen before them.

    ``ratings_in_order`` carries a 0-based arrival ``position``.  Positions are
    cut into contiguous chunks of ``chunk_rows`` rows; the latest time of every earlier chunk
    comes from a small table of chunk maxima, and the latest time earlier in
    the same chunk from a window over that chunk alone, so no window spans
    the whole input.  Rows without a rating time are never late.
    """
    timed = ratings_in_order.withColumn("__t", F.unix_seconds(F.col("rated_at").cast("timestamp")))
    chunked = timed.withColumn("__chunk", F.floor(F.col("position") / chunk_rows).cast("long"))
    chunk_max = chunked.groupBy("__chunk").agg(F.max("__t").alias("__m"))
    before_chunk = chunk_max.select(
        "__chunk",
        F.max("__m").over(Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("__prev"),
    )
    in_chunk = F.max("__t").over(Window.partitionBy("__chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, -1))
    seen = chunked.withColumn("__in", in_chunk).join(F.broadcast(before_chunk), "__chunk")
    latest = F.greatest(F.col("__prev"), F.col("__in"))
    out = seen.withColumn("latest_seen", latest).filter(F.col("__t") < F.col("latest_seen") - allowance_seconds)
    return out.select(
        "position", "userId", "movieId", "rating", "timestamp", "rated_at",
        epoch_seconds_to_timestamp(F.col("latest_seen")).alias("latest_seen_at"),
        (F.col("latest_seen") - F.col("__t")).alias("seconds_late"),
    )


def late_rating_arrivals(spark: SparkSession, tables_dir: str, allowance_seconds: int = 2 * 86400) -> DataFrame:
    """Ratings that arrive more than two days behind the latest rating time already seen in arrival order.

    A daily stream count with the same allowance loses only those of them whose
    whole day has closed; this report shows how much arrives late at all.
    """
    ordered = file_order_positions(spark, table_path(tables_dir, RATINGS))
    ordered = ordered.withColumn("rated_at", epoch_seconds_to_timestamp(F.col("timestamp")))
    return late_arrivals(ordered, allowance_seconds)

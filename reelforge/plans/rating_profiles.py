"""Small profiles of the ratings that can be stored per load and merged later.

A profile holds a row count, a sketch of the distinct raters and a sketch of the
rating values, a few kilobytes in all.  Profiles of any loads merge into that
of all their ratings, so a report over everything so far rereads no rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.plans.ratings import with_rated_at
from reelforge.sources import sinks
from reelforge.sources.tables import user_ratings

# Distinct counts are off by about 0.6%, quantile ranks by about 0.2% of the rows.
RATERS_LOG_K = 14
VALUES_K = 1600


def month_profiles(ratings: DataFrame) -> DataFrame:
    """One profile per UTC month of rating time; ratings without a time are left out."""
    timed = with_rated_at(ratings).where("rated_at IS NOT NULL")
    return timed.groupBy(F.trunc(F.col("rated_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"), F.hll_sketch_agg("userId", F.lit(RATERS_LOG_K)).alias("raters"),
        F.kll_sketch_agg_double("rating", F.lit(VALUES_K)).alias("scores"))


def profile_to_date(profiles: DataFrame) -> DataFrame:
    """Per month: ratings, distinct raters (estimated) and median rating of it and all months before.

    ``profiles`` may hold several profiles of a month, one per load.  One row a
    month is left when the months are put in order.
    """
    merged = profiles.groupBy("month").agg(
        F.sum("ratings").alias("ratings"), F.hll_union_agg("raters").alias("raters"), F.kll_merge_agg_double("scores").alias("scores"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select(
        "month", F.sum("ratings").over(so_far).alias("ratings_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("raters").over(so_far)).alias("raters_to_date"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("scores").over(so_far), F.lit(0.5)).alias("median_to_date"))


def rating_profile_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ratings and raters there have been up to each month, and their median, merged from stored monthly profiles."""
    stored = sinks.Target.path(sinks.scratch_dir(spark, "month-profiles"))
    sinks.create_table(month_profiles(user_ratings(spark, tables_dir)), stored, "month_profiles")
    return profile_to_date(sinks.read_target(spark, stored))

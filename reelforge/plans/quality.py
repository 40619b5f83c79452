"""Data-quality and stage-count reports across the three film inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions import json_values as J
from reelforge.functions import normalize as N
from reelforge.plans import metadata as M
from reelforge.plans import wiki as W
from reelforge.plans.movies import id_overlap
from reelforge.plans.ratings import without_metadata
from reelforge.plans.wiki import clean_wiki_movies
from reelforge.plans.wiki_fields import DIRECTOR_KEYS, LINK_KEY, SERIES_KEY
from reelforge.sources.tables import film_metadata, user_ratings


def _checks(table: str, counts: DataFrame, names: list[str]) -> DataFrame:
    """Unstack one aggregate row of named failing counts and their ``__total`` into report rows."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(n).alias("check_name"),
                    F.col(n).cast("long").alias("failing_rows"),
                    F.col("__total").alias("total_rows"),
                )
                for n in names
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


def wiki_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped-record checks: missing link or director, series, repeated ids, values that do not parse."""
    parsed = W.parsed_records(spark, tables_dir)
    f = W.FIELDS
    flagged = parsed.select(
        "fields",
        W.sql(f"NOT {J.has_key(f, LINK_KEY)}").alias("no_imdb_link"),
        W.sql(f"NOT {J.any_key(f, DIRECTOR_KEYS)}").alias("no_director"),
        W.sql(J.has_key(f, SERIES_KEY)).alias("series"),
        W.sql(W.is_film(f)).alias("film"),
        W.sql(W.imdb_id_of(f)).alias("imdb_id"),
    )
    texts = W.field_texts(flagged, keep=("no_imdb_link", "no_director", "series", "film", "imdb_id"))
    parsed_values = texts.select(
        "no_imdb_link", "no_director", "series", "film", "imdb_id", *[f"{k}_present" for k in W.PARSED_FIELDS],
        N.parse_money(N.prepare_box_office(F.col("box_office_text"))).alias("box_office"),
        N.parse_money(N.prepare_budget(F.col("budget_text"))).alias("budget"),
        N.parse_date(F.col("release_date_text")).alias("release_date"),
        N.parse_duration_minutes(F.col("running_time_text")).alias("running_time"),
    )
    per_record = parsed_values.agg(
        F.count(F.lit(1)).alias("__total"),
        F.count_if("no_imdb_link").alias("no_imdb_link"),
        F.count_if("no_director").alias("no_director"),
        F.count_if("series").alias("series"),
        F.count_if("film").alias("__films"),
        # Films kept by keep-first deduplication: one per distinct id, plus one for all null ids.
        F.count_distinct(F.when(F.col("film"), F.col("imdb_id"))).alias("__ids"),
        F.coalesce(F.max(F.when(F.col("film") & F.col("imdb_id").isNull(), 1)), F.lit(0)).alias("__null_id"),
        F.count_if(F.col("box_office_present") & F.col("box_office").isNull()).alias("unparsed_box_office"),
        F.count_if(F.col("budget_present") & F.col("budget").isNull()).alias("unparsed_budget"),
        F.count_if(F.col("release_date_present") & F.col("release_date").isNull()).alias("unparsed_release_date"),
        F.count_if(F.col("running_time_present") & (F.col("running_time") == 0)).alias("zero_running_time"),
    )
    counts = per_record.withColumn("duplicate_imdb_id", F.col("__films") - F.col("__ids") - F.col("__null_id"))
    names = ["no_imdb_link", "no_director", "series", "duplicate_imdb_id", "unparsed_box_office", "unparsed_budget",
             "unparsed_release_date", "zero_running_time"]
    return _checks("wiki_film_records", counts, names)


def metadata_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata checks: adult flag, unreadable id, malformed film-database id, repeated ids."""
    raw = film_metadata(spark, tables_dir)
    reasons = M.metadata_failure_reasons()
    per_row = raw.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.array_contains(reasons, n)).alias(n) for n in ("adult_true", "adult_invalid", "bad_id", "bad_imdb_id")],
    )
    repeated = raw.groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("repeated_id")
    )
    counts = per_row.crossJoin(repeated)
    names = ["adult_true", "adult_invalid", "bad_id", "bad_imdb_id", "repeated_id"]
    return _checks("film_metadata", counts, names)


def ratings_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating checks from one scan: rows are reduced to distinct rows with copy counts first."""
    r = user_ratings(spark, tables_dir)
    distinct_rows = r.groupBy("userId", "movieId", "rating", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    per_row = distinct_rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("__total"),
        F.coalesce(F.sum(F.when(F.col("userId").isNull(), F.col("n"))), F.lit(0)).alias("null_user"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row"),
    )
    per_film = distinct_rows.groupBy("movieId").agg(F.sum("n").alias("n"))
    unknown = without_metadata(spark, tables_dir, per_film).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_movie"))
    counts = per_row.crossJoin(unknown)
    return _checks("user_ratings", counts, ["null_user", "repeated_row", "unknown_movie"])


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-row counts of every check the film load relies on, per input table."""
    return wiki_checks(spark, tables_dir).unionByName(metadata_checks(spark, tables_dir)).unionByName(
        ratings_checks(spark, tables_dir)
    )


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after each stage of the film load, from raw inputs to the movies table.

    Each input is read once: record stages come from one pass over the parsed
    records, metadata stages from one scan, and the joined count from per-id
    row counts of both cleaned sides (every pair is one movies row).
    """
    parsed = W.parsed_records(spark, tables_dir).select(
        W.sql(W.is_film()).alias("film"), W.sql(W.imdb_id_of()).alias("imdb_id")
    )
    wiki = parsed.agg(
        F.count(F.lit(1)).alias("wiki_raw"),
        F.count_if("film").alias("wiki_films"),
        (F.count_distinct(F.when(F.col("film"), F.col("imdb_id")))
         + F.coalesce(F.max(F.when(F.col("film") & F.col("imdb_id").isNull(), 1)), F.lit(0))).alias("wiki_deduplicated"),
    )
    meta = film_metadata(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("metadata_raw"), F.count_if(F.col("adult") == "False").alias("metadata_kept")
    )
    overlap = id_overlap(
        clean_wiki_movies(spark, tables_dir).select("imdb_id"),
        M.clean_metadata(film_metadata(spark, tables_dir)).select("imdb_id"),
    )
    joined = overlap.agg(F.coalesce(F.sum(F.col("w") * F.col("m")), F.lit(0)).alias("joined"))
    rated = user_ratings(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("ratings_raw"), F.count("userId").alias("ratings_counted")
    )
    wide = wiki.crossJoin(meta).crossJoin(joined.withColumn("movies", F.col("joined"))).crossJoin(rated)
    names = ["wiki_raw", "wiki_films", "wiki_deduplicated", "metadata_raw", "metadata_kept", "joined", "movies",
             "ratings_raw", "ratings_counted"]
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("long").alias("rows")) for n in names]))
    return wide.select(rows.alias("r")).select("r.*")

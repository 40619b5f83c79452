"""Bringing the movies table up to date without rebuilding it whole.

A refresh leaves a fingerprint of every film's inputs beside the movies table.
The next one compares fingerprints, rebuilds only the films whose inputs
changed, and reports the rows that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators import tables
from reelforge.plans import wiki as W
from reelforge.plans.metadata import check_metadata_types, kept_metadata
from reelforge.plans.movies import build_movies
from reelforge.sources import sinks


def input_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film id that both sources hold: a hash of the scraped record that counts, and of all its metadata rows.

    Only ids and hashes are shuffled.
    """
    films = W.film_records(spark, tables_dir).select(W.sql(W.imdb_id_of()).alias("imdb_id"), "ordinal", F.xxhash64("record").alias("print"))
    films = films.where("imdb_id IS NOT NULL").groupBy("imdb_id").agg(F.min_by("print", "ordinal").alias("record_print"))
    metadata = kept_metadata(spark, tables_dir).where("imdb_id IS NOT NULL")
    metadata = metadata.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("metadata_rows"), F.sum(F.xxhash64(*metadata.columns).cast("decimal(38,0)")).alias("metadata_print"))
    return films.join(metadata, "imdb_id")


def refresh_changed(spark: SparkSession, tables_dir: str, movies: sinks.Target, fingerprints: sinks.Target) -> DataFrame:
    """Turn the movies table into what ``build_movies`` gives for the present inputs; return the changed rows.

    ``change`` is ``removed`` or ``added``; a film that was altered gives its old
    and its new row.  Rows are compared whole, repeats counted.  Without
    fingerprints of an earlier refresh every film counts as changed.  Inputs that
    ``build_movies`` refuses fail the refresh and leave the table as it was.  If
    a refresh stops between its two writes, the next one finds the same films
    again and changes nothing.
    """
    check_metadata_types(spark, tables_dir)
    sinks.work_root(spark)
    now = input_fingerprints(spark, tables_dir).checkpoint()
    current = sinks.read_target(spark, movies)
    if sinks.target_exists(spark, fingerprints):
        before = sinks.read_target(spark, fingerprints)
        same = now.join(before, now.columns, "left_semi").select("imdb_id")
        known = now.select("imdb_id").unionByName(before.select("imdb_id")).distinct()
        changed = known.join(same, "imdb_id", "left_anti").checkpoint()
    else:
        changed = now.select("imdb_id").unionByName(current.select("imdb_id")).distinct().checkpoint()
    if changed.isEmpty():
        return current.limit(0).select(F.lit("").alias("change"), "*")
    old = current.join(changed, "imdb_id", "left_semi").select(*current.columns).checkpoint()
    new = build_movies(spark, tables_dir, changed).checkpoint()
    removed, added = (tables.multiset_difference(a, b, current.columns) for a, b in ((old, new), (new, old)))
    changes = removed.select(F.lit("removed").alias("change"), "*").unionByName(added.select(F.lit("added").alias("change"), "*")).checkpoint()
    if not changes.isEmpty():
        kept = current.join(changed, "imdb_id", "left_anti").select(*current.columns)
        sinks.replace_table(kept.unionByName(new), movies, "movies")
    sinks.replace_table(now, fingerprints, "movie_inputs")
    return changes

"""Pairing scraped films with metadata rows where the film-database id fails.

A missing or mistyped id loses a film in the join on ids.  Its title and year
often still name one metadata row; the candidates found that way can be
reviewed and the ids repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions import casts as C
from reelforge.functions import json_values as J
from reelforge.operators import similarity
from reelforge.plans import wiki as W
from reelforge.plans.metadata import kept_metadata
from reelforge.sources.sinks import work_root

# Any run of white space, no-break spaces included.
SPACES = r"(?U)\s+"


def title_key(title: Column) -> Column:
    """A title in lower case with single spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(title), SPACES, " ")), F.lit(""))


def without_partner(rows: DataFrame, others: DataFrame, imdb_id: str = "imdb_id") -> DataFrame:
    """Rows whose id is null or held by no row of ``others``."""
    # Written first: a side that keeps the partitioning of its aggregation
    # would stop adaptive execution from splitting an id that many rows share.
    ids = others.select(F.col(imdb_id).alias("__id")).where("__id IS NOT NULL").distinct().checkpoint()
    return rows.join(ids, rows[imdb_id] == ids["__id"], "left_anti")


def titled_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film records with their id, title (if it is a string), year (if it is a whole number) and title key."""
    title, year = J.value_of(W.FIELDS, "title"), J.value_of(W.FIELDS, "year")
    films = W.film_records(spark, tables_dir).select(
        "ordinal", W.sql(W.imdb_id_of()).alias("imdb_id"),
        W.sql(f"CASE WHEN {J.is_string(title)} THEN {J.as_string(title)} END").alias("wiki_title"),
        W.sql(f"CASE WHEN {J.value_type(year)} = 'number' THEN try_variant_get({year}, '$', 'double') END").alias("__year"),
    )
    whole = F.when(F.col("__year") == F.floor("__year"), F.col("__year").try_cast("int"))
    return films.select("ordinal", "imdb_id", "wiki_title", whole.alias("year"), title_key(F.col("wiki_title")).alias("__key"))


def titled_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept metadata rows with their ids, title, year of release and title key."""
    return kept_metadata(spark, tables_dir).select(
        "id", "imdb_id", F.col("title").alias("metadata_title"), F.year(C.convert(F.col("release_date"), "date")).alias("year"),
        title_key(F.col("title")).alias("__key"))


def link_films_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and metadata rows that no id pairs, paired by equal title and year.

    Letter case and white space of titles do not matter.  ``candidates`` is the
    number of different metadata ids that the film's title and year lead to: 1
    is a likely match, more need a look.
    """
    work_root(spark)
    films, metadata = titled_films(spark, tables_dir), titled_metadata(spark, tables_dir)
    comparable = F.col("__key").isNotNull() & F.col("year").isNotNull()
    loose = without_partner(metadata.where(comparable), films).drop("imdb_id").checkpoint()
    ids = loose.groupBy("__key", "year").agg(F.count_distinct("id").alias("candidates"))
    loose = loose.join(ids, ["__key", "year"]).checkpoint()
    return without_partner(films.where(comparable), metadata).join(loose, ["__key", "year"]).select(
        "ordinal", "wiki_title", "id", "metadata_title", "year", "candidates")


def link_films_by_similar_title(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Films and metadata rows that no id pairs, paired by similar titles and years at most 1 apart.

    Titles are compared as in :func:`link_films_by_title`; the similarity is
    the share of runs of three characters that both have.  Equal titles are left out.
    """
    work_root(spark)
    films, metadata = titled_films(spark, tables_dir), titled_metadata(spark, tables_dir)
    comparable = F.col("__key").isNotNull() & F.col("year").isNotNull()
    loose_films = without_partner(films.where(comparable), metadata).select(
        "ordinal", "wiki_title", F.col("year").alias("wiki_year"), F.col("__key").alias("film_key")).checkpoint()
    loose_rows = without_partner(metadata.where(comparable), films).select(
        "id", "metadata_title", F.col("year").alias("metadata_year"), F.col("__key").alias("row_key")).checkpoint()
    # Each title is compared once a year, however many rows share it.
    pairs = similarity.similar_texts(
        loose_films.select(F.col("film_key").alias("text"), F.col("wiki_year").alias("place")).distinct(),
        loose_rows.select(F.col("row_key").alias("text"), F.col("metadata_year").alias("place")).distinct(), threshold, reach=1)
    pairs = pairs.where("left_text != right_text").select(
        F.col("left_text").alias("film_key"), F.col("left_place").alias("wiki_year"),
        F.col("right_text").alias("row_key"), F.col("right_place").alias("metadata_year"), "similarity").checkpoint()
    return loose_films.join(pairs, ["film_key", "wiki_year"]).join(loose_rows, ["row_key", "metadata_year"]).select(
        "ordinal", "wiki_title", "id", "metadata_title", "wiki_year", "metadata_year", "similarity")

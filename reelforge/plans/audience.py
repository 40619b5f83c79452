"""What audiences like: ratings per genre, and films to recommend to every rater."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.functions import json_values as J
from reelforge.operators import predict, tables
from reelforge.plans.movies import build_movies, joined_pairs
from reelforge.plans.ratings import PREDICTION_CUTOFF
from reelforge.sources.tables import user_ratings

# A bracketed list of entries such as {'id': 18, 'name': 'Drama'}.  Possessive
# quantifiers keep the match linear in the length of the text.
_TEXT = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_MEMBER = rf"{_TEXT}\s*+:\s*+(?:{_TEXT}|-?[0-9]++(?:\.[0-9]++)?+)"
_ENTRY = rf"\{{\s*+{_MEMBER}(?:\s*+,\s*+{_MEMBER})*+\s*+\}}"
ENTRY_LIST = rf"(?s)^\s*+\[\s*+(?:{_ENTRY}(?:\s*+,\s*+{_ENTRY})*+)?+\s*+\]\s*+\z"
# \xhh after an even number of backslashes; JSON writes it \u00hh.
HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9A-Fa-f]{2})"


def entry_names(text: Column) -> Column:
    """The different names in a bracketed list of entries; none if the text is not wholly such a list."""
    entries = F.from_json(
        F.regexp_replace(text, HEX_ESCAPE, r"$1\\u00$2"), "array<struct<name:string>>",
        {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "allowUnquotedControlChars": "true"})
    names = F.array_compact(F.array_distinct(entries["name"]))
    return F.when(text.rlike(ENTRY_LIST), names)


def ratings_per_genre(film_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, ratings and mean rating per genre from distinct (``movieId``, ``genre``) rows.

    Ratings are reduced to one row per film before they meet the genres.
    """
    per_film = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("rated"))
    return film_genres.join(per_film, "movieId", "left").groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"))


def genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many films each genre has, and how often and how well audiences rate them.

    A film with several genres counts fully in each; repeated movies rows change nothing.
    """
    movies = joined_pairs(spark, tables_dir, ["imdb_id"]).where(F.col("id").isNotNull())
    film_genres = movies.select(F.col("id").alias("movieId"), F.explode(entry_names(F.col("genres"))).alias("genre")).distinct()
    return ratings_per_genre(film_genres, user_ratings(spark, tables_dir))


def recommend(train: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films each rater has not rated that are predicted to please most.

    All raters share one ranking of the films, by film bias; a rater's own
    bias moves all of their scores alike.  So nobody meets every film: the
    places of a rater's own films in the ranking leave gaps, and the first
    ``k`` places in the gaps are the answer.  Raters who leave fewer films
    unrated get those.
    """
    model = predict.fit_bias_model(train)
    best_first = model.film_bias.withColumn("best_first", F.struct((-F.col("b_film")).alias("bias"), "movieId"))
    ranking = tables.with_positions(best_first, "best_first", "place").select("movieId", "place", "b_film").checkpoint()
    end = ranking.count()
    rated = predict.with_bias(train.select("userId", "movieId").distinct(), ranking, "movieId", "inner").select(
        "userId", "place", F.lit(None).cast("double").alias("b_user"))
    # One more row per rater closes the gap behind their last film.
    rated = rated.unionByName(model.user_bias.select("userId", F.lit(end).cast("long").alias("place"), "b_user"))
    by_place = Window.partitionBy("userId").orderBy("place")
    gaps = rated.select(
        "userId", F.max("b_user").over(Window.partitionBy("userId")).alias("b_user"), "place",
        F.lag("place", 1, -1).over(by_place).alias("last"), F.row_number().over(by_place).alias("nth"))
    gaps = gaps.withColumn("before", F.col("last") + 2 - F.col("nth"))  # unrated films ahead of this gap
    gaps = gaps.withColumn("take", F.least(F.col("place") - F.col("last") - 1, F.lit(k) - F.col("before"))).where("take > 0")
    chosen = gaps.select("userId", "b_user", "before", F.posexplode(F.sequence(F.col("last") + 1, F.col("last") + F.col("take"))).alias("i", "place"))
    liking = F.lit(model.mean) + F.col("b_film") + F.col("b_user")
    return predict.with_bias(chosen, ranking, "place", "inner").select(
        "userId", (F.col("before") + F.col("i") + 1).cast("int").alias("rank_no"), "movieId",
        F.least(F.greatest(liking, F.lit(model.low)), F.lit(model.high)).alias("score"))


def recommend_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated films for every rater, best first, learned from the ratings before the prediction cutoff."""
    ratings = user_ratings(spark, tables_dir)
    return recommend(ratings.where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & (F.col("timestamp") < PREDICTION_CUTOFF)))


# Movies columns that name people.
ROLES = ("director", "writers", "producers", "starring", "composers", "cinematography", "editors")


def people_named(text: str) -> Column:
    """The people a credit names: the elements of a JSON array of strings, else the parts between commas; trimmed, none empty."""
    # In brackets, text behind the array would show as a second element.
    whole = f"try_variant_get(try_parse_json(concat('[', {text}, ']')), '$', 'array<variant>')"
    only = f"(CASE WHEN size({whole}) = 1 THEN get({whole}, 0) END)"
    names = f"CASE WHEN {J.is_string_list(only)} THEN try_variant_get({only}, '$', 'array<string>') ELSE split({text}, ',') END"
    trimmed = F.transform(J.column(names), lambda name: F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))
    return F.array_distinct(F.filter(trimmed, lambda name: name != ""))


def track_record(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, years and ratings of everyone credited, per role.

    Ratings are reduced to one row per film before they meet the credits, so
    neither a popular film nor a busy person weighs on one task.
    """
    credits = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), people_named(role).alias("people")) for role in ROLES])).alias("c")
    named = movies.where("kaggle_id IS NOT NULL").select("kaggle_id", "release_date", credits).select(
        F.explode("c.people").alias("person"), "c.role", "kaggle_id", "release_date")
    films = named.groupBy("person", "role", "kaggle_id").agg(F.min("release_date").alias("first"), F.max("release_date").alias("last"))
    per_film = ratings.groupBy(F.col("movieId").alias("kaggle_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("rated"))
    return films.join(per_film, "kaggle_id", "left").groupBy("person", "role").agg(
        F.count(F.lit(1)).alias("films"), F.min("first").alias("first_release"), F.max("last").alias("last_release"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"))


def people_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone credited in the movies: how many films they made in each role, over which years, and how audiences rate them."""
    return track_record(build_movies(spark, tables_dir).select("kaggle_id", "release_date", *ROLES), user_ratings(spark, tables_dir))

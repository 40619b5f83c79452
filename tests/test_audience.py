"""Ratings per genre and recommendations, against plain Python over the same rows."""

import ast
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelforge.plans import audience, movies
from reelforge.plans.ratings import PREDICTION_CUTOFF
from reelforge.sources.tables import user_ratings


def names_of(text):
    """Names in a list of entries; the data holds only plain Python literals."""
    try:
        entries = ast.literal_eval((text or "").strip())
    except (SyntaxError, ValueError):
        return set()
    if not isinstance(entries, list) or not all(isinstance(e, dict) for e in entries):
        return set()
    return {e["name"] for e in entries if "name" in e}


# Made up for the test.
LISTS = [
    "[{'id': 18, 'name': 'Drama'}, {'id': 35, 'name': 'Comedy'}]", "[]", " [ { 'id' :1 , 'name':\"Children's\" } ] ",
    r"[{'id': 1, 'name': 'Children\'s \\ \xe9t\xe9 \\x41 ü'}]", "[{'name': 'A, {b}: [c]', 'id': 2}]", '[{"id": 3, "name": "Say \\"hi\\""}]',
]
NO_LISTS = [None, "", "Drama", "[{'id': 18, 'name': 'Drama'}] more", "[{'id': 18, 'name': 'Drama'}", "[{'id': 18 'name': 'Drama'}]", "{'name': 'Drama'}"]


def test_names_in_entry_lists(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(LISTS + NO_LISTS)], "i int, t string")
    got = {r["i"]: set(r["n"] or []) for r in df.select("i", audience.entry_names(F.col("t")).alias("n")).collect()}
    assert got == {i: names_of(t) for i, t in enumerate(LISTS)} | {i: set() for i in range(len(LISTS), len(LISTS + NO_LISTS))}


def test_genre_ratings(spark, sf001):
    genres = defaultdict(set)
    for r in movies.build_movies(spark, sf001).select("kaggle_id", "genres").collect():
        for name in names_of(r["genres"]) if r["kaggle_id"] is not None else ():
            genres[name].add(r["kaggle_id"])
    scores = defaultdict(list)
    for r in user_ratings(spark, sf001).select("movieId", "rating").collect():
        scores[r["movieId"]].append(r["rating"])
    out = audience.genre_ratings(spark, sf001).collect()
    assert len(out) == len(genres) > 3
    for r in out:
        rated = [s for film in genres[r["genre"]] for s in scores[film]]
        assert (r["films"], r["ratings"]) == (len(genres[r["genre"]]), len(rated))
        assert r["mean_rating"] == (pytest.approx(sum(rated) / len(rated)) if rated else None)


def test_recommendations_fill_the_gaps_of_the_ranking(spark):
    draw = random.Random(5)
    rows = [(u, f, float(draw.choice([1, 3, 5])), 0) for u in range(30) for f in draw.sample(range(25), draw.choice([1, 5, 18, 25]))]
    rows += rows[:20]  # repeated ratings
    out = audience.recommend(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")).collect()
    seen, films = defaultdict(set), {r[1] for r in rows}
    for u, f, *_ in rows:
        seen[u].add(f)
    lists = defaultdict(list)
    for r in sorted(out, key=lambda r: r["rank_no"]):
        lists[r["userId"]].append(r)
    for u in seen:
        got = lists[u]
        assert [r["rank_no"] for r in got] == list(range(1, min(10, len(films - seen[u])) + 1))
        assert len({r["movieId"] for r in got} - seen[u]) == len(got)
        assert all(a["score"] >= b["score"] for a, b in zip(got, got[1:]))


def test_recommended_films_are_liked_later(spark, sf001):
    ratings = user_ratings(spark, sf001).where("userId IS NOT NULL")
    later = ratings.where(~F.coalesce(F.col("timestamp") < PREDICTION_CUTOFF, F.lit(False)))
    liked = audience.recommend_films(spark, sf001).join(later.groupBy("movieId").agg(F.avg("rating").alias("m")), "movieId")
    assert liked.agg(F.avg("m")).first()[0] >= later.agg(F.avg("rating")).first()[0] + 0.2


def test_release_date_pairs(spark, sf001):
    joined = Counter((r[0], r[1]) for r in movies.join_wiki_metadata(spark, sf001).select("release_date_wiki", "release_date_kaggle").collect())
    assert {(r[0], r[1]): r[2] for r in movies.paired_release_dates(spark, sf001).collect()} == joined


def test_no_ratings(spark):
    empty = spark.createDataFrame([], "userId long, movieId long, rating double, timestamp long")
    assert audience.recommend(empty).collect() == []

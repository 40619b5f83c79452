"""Reports on films, people and ratings against plain-Python versions."""

import json
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelforge.operators import reconcile, tables
from reelforge.plans import audience, movies, rating_profiles, ratings, wiki
from reelforge.sources.tables import user_ratings
from tests.compare import diff, multiset
from tests.conftest import tables_root


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    folder = os.path.join(tables_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def plain_grid(pairs, bins):
    """Cells of (x, y) pairs: each value's bin comes from how many values are smaller."""
    axes = []
    for values in zip(*pairs):
        rank = {v: sum(w < v for w in values) for v in set(values)}
        cell = {v: 1 + bins * r // len(values) for v, r in rank.items()}
        own = defaultdict(list)
        for v, b in cell.items():
            own[b].append(v)
        axes.append({v: (b, min(own[b]), max(own[b])) for v, b in cell.items()})
    cells = Counter((axes[0][x], axes[1][y]) for x, y in pairs)
    return {(x[0], y[0], *x[1:], *y[1:], n) for (x, y), n in cells.items()}


def test_source_value_grid(spark, tables_dir):
    joined = movies.join_wiki_metadata(spark, tables_dir).collect()
    found = defaultdict(set)
    for r in movies.source_value_grid(spark, tables_dir).collect():
        found[r["field"]].add(tuple(r)[1:])
    for field, x, y in movies.NUMERIC_PAIRS:
        assert found[field] == plain_grid([(float(r[x] or 0), float(r[y] or 0)) for r in joined], 20)


def test_grid_of_no_rows_and_of_one_value(spark):
    rows = spark.createDataFrame([(None, 1)] * 7, "a double, b int")
    pairs = [("f", "a", "b")]
    assert [tuple(r) for r in reconcile.paired_value_grid(rows, pairs, 5).collect()] == [("f", 1, 1, 0.0, 0.0, 1.0, 1.0, 7)]
    assert reconcile.paired_value_grid(rows.limit(0), pairs, 5).collect() == []


def test_unknown_text_formats(spark, tables_dir):
    lost = [(r["field"], r["value_text"]) for r in wiki.unmatched_money_values(spark, tables_dir).collect()]
    lost += [("release_date", r["value_text"]) for r in wiki.unmatched_release_dates(spark, tables_dir).collect()]
    lost += [("running_time", r["value_text"]) for r in wiki.unmatched_running_times(spark, tables_dir).collect()]
    expected = defaultdict(list)
    for field, text in lost:
        expected[field, re.sub(r"\s+", " ", re.sub("[0-9]+", "9", text.lower())).strip()].append(text)
    found = {(r["field"], r["format"]): (r["texts"], r["example"]) for r in wiki.unknown_text_formats(spark, tables_dir).collect()}
    assert found == {k: (len(texts), min(texts)) for k, texts in expected.items()}


def names(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        parsed = None
    parts = parsed if isinstance(parsed, list) and all(isinstance(x, str) for x in parsed) else text.split(",")
    return {p.strip() for p in parts} - {""}


def test_people_track_record(spark, tables_dir):
    per_film = defaultdict(list)
    for r in user_ratings(spark, tables_dir).collect():
        per_film[r["movieId"]].append(r["rating"])
    credits = defaultdict(set)
    for m in movies.build_movies(spark, tables_dir).collect():
        for role in audience.ROLES:
            for person in names(m[role]) if m[role] and m["kaggle_id"] is not None else ():
                credits[person, role].add((m["kaggle_id"], m["release_date"]))
    expected = []
    for (person, role), rows in credits.items():
        films, dates = {film for film, _ in rows}, [d for _, d in rows if d]
        scores = [x for film in films for x in per_film[film]]
        expected.append((person, role, len(films), min(dates, default=None), max(dates, default=None), len(scores), sum(scores) / len(scores) if scores else None))
    expected, found = multiset(expected), multiset(audience.people_track_record(spark, tables_dir).collect())
    assert expected == found, diff(expected, found)


def test_people_named(spark):
    texts = ['["Ann, A.", " Bo "]', '["Ann"], Cy', "Ann , Bo,,Ann", '["Ann", 3]', "[]", " , ", None, '{"a": 1}']
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(audience.people_named("text")).collect()
    assert [r[0] and sorted(r[0]) for r in found] == [["Ann, A.", "Bo"], ["Cy", '["Ann"]'], ["Ann", "Bo"], ["3]", '["Ann"'], [], [], None, ['{"a": 1}']]


def test_profiles_merge_within_their_error(spark, tables_dir):
    rated = [r for r in ratings.rating_timestamps(spark, tables_dir).collect() if r["rated_at"]]
    rated.sort(key=lambda r: r["rated_at"])
    found = {r["month"]: r for r in rating_profiles.rating_profile_to_date(spark, tables_dir).collect()}
    assert set(found) == {r["rated_at"].date().replace(day=1) for r in rated}
    for month in sorted(found)[:: max(1, len(found) // 12)]:
        so_far = [r for r in rated if r["rated_at"].date().replace(day=1) <= month]
        row, raters = found[month], len({r["userId"] for r in so_far} - {None})
        assert row["ratings_to_date"] == len(so_far)
        assert abs(row["raters_to_date"] - raters) <= 0.05 * raters
        scores = [r["rating"] for r in so_far]
        assert row["median_to_date"] in scores
        assert min(sum(s <= row["median_to_date"] for s in scores), sum(s >= row["median_to_date"] for s in scores)) >= 0.49 * len(scores)


def test_profiles_of_several_loads_are_those_of_all(spark, sf0001):
    whole = user_ratings(spark, sf0001)
    parts = [rating_profiles.month_profiles(whole.where(f"userId % 3 = {k}")) for k in range(3)]
    merged = rating_profiles.profile_to_date(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    at_once = rating_profiles.profile_to_date(rating_profiles.month_profiles(whole.where("userId IS NOT NULL")))
    exact = ["month", "ratings_to_date", "raters_to_date"]
    assert multiset(merged.select(exact).collect()) == multiset(at_once.select(exact).collect())


def test_sample_depends_on_content_only(spark):
    rows = spark.range(300).select((F.col("id") % 200).alias("a"), F.lit(None).cast("string").alias("b"))
    drawn = multiset(tables.sample_rows(rows, 20, seed=3).collect())
    assert sum(drawn.values()) == 20 and not drawn - multiset(rows.collect())
    for parts in (1, 7):
        assert multiset(tables.sample_rows(rows.repartition(parts), 20, seed=3).collect()) == drawn
    assert multiset(tables.sample_rows(rows, 20, seed=4).collect()) != drawn
    assert tables.sample_rows(rows, 1000).count() == 300


def test_repeated_rows_keep_their_chances(spark):
    """Half of the rows are alike, so about half of those drawn are."""
    rows = spark.range(2000).select(F.when(F.col("id") < 1000, -1).otherwise(F.col("id")).alias("a"))
    alike = tables.sample_rows(rows, 400).where("a = -1").count()
    assert 150 < alike < 250

"""The data-quality report against a brute-force count of every check."""

import os
import re
from collections import Counter

import pytest

from reelforge.plans import quality
from tests import brute_force as B
from tests.compare import diff, multiset
from tests.conftest import tables_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_data_quality_report(spark, scale):
    tables_dir = os.path.join(tables_root(), scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    recs = B.records(tables_dir)
    n = len(recs)
    films = [rec for _, _, rec in recs if B.is_film(rec)]
    expected = []

    def add(table, name, failing, total):
        expected.append((table, name, failing, total))

    add("wiki_film_records", "no_imdb_link", sum("imdb_link" not in r for _, _, r in recs), n)
    add("wiki_film_records", "no_director", sum("Director" not in r and "Directed by" not in r for _, _, r in recs), n)
    add("wiki_film_records", "series", sum("No. of episodes" in r for _, _, r in recs), n)
    add("wiki_film_records", "duplicate_imdb_id", len(films) - len(B.dedup(tables_dir)), n)
    counts = Counter()
    for _, rec in ((o, r) for o, _, r in recs):
        box, bud = rec.get("Box office"), rec.get("Budget")
        rel = B.first_present(rec, B.MERGED["release_date_text"])
        run = B.first_present(rec, B.MERGED["running_time_text"])
        if box is not None and B.money(B.prep_box(B.joined(box))) is None:
            counts["unparsed_box_office"] += 1
        if bud is not None and B.money(B.prep_budget(B.joined(bud))) is None:
            counts["unparsed_budget"] += 1
        if rel is not B.ABSENT and rel is not None and B.date(B.joined(rel)) is None:
            counts["unparsed_release_date"] += 1
        if run is not B.ABSENT and run is not None and B.minutes(B.joined(run)) == 0:
            counts["zero_running_time"] += 1
    for name in ("unparsed_box_office", "unparsed_budget", "unparsed_release_date", "zero_running_time"):
        add("wiki_film_records", name, counts[name], n)

    meta = B.read_rows(tables_dir, "film_metadata")
    m = len(meta)
    add("film_metadata", "adult_true", sum(r["adult"] == "True" for r in meta), m)
    add("film_metadata", "adult_invalid", sum(r["adult"] not in ("True", "False") for r in meta), m)
    add("film_metadata", "bad_id", sum(B.convert(r["id"], "bigint") is None for r in meta), m)
    add("film_metadata", "bad_imdb_id", sum(not (r["imdb_id"] and re.fullmatch(r"tt[0-9]{7}", r["imdb_id"])) for r in meta), m)
    ids = Counter(r["id"] for r in meta)
    add("film_metadata", "repeated_id", sum(c for c in ids.values() if c >= 2), m)

    rat = B.read_rows(tables_dir, "user_ratings")
    k = len(rat)
    add("user_ratings", "null_user", sum(r["userId"] is None for r in rat), k)
    copies = Counter((r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in rat)
    add("user_ratings", "repeated_row", sum(c - 1 for c in copies.values()), k)
    known = {r["id"] for r in meta}
    add("user_ratings", "unknown_movie", sum(str(r["movieId"]) not in known for r in rat), k)

    got = multiset(quality.data_quality_report(spark, tables_dir).collect())
    assert got == multiset(expected), diff(multiset(expected), got)

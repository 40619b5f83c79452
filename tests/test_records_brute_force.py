"""Record, metadata and reconciliation jobs against the brute-force versions."""

import json
import os
import re

import pytest

from reelforge.plans import metadata, movies, wiki
from tests import brute_force as B
from tests.compare import diff, multiset
from tests.conftest import tables_root

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def tables_dir(request):
    path = os.path.join(tables_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def check(df, expected_rows):
    expected, actual = multiset(expected_rows), multiset(df.collect())
    assert expected == actual, diff(expected, actual)


def test_filter_film_records(spark, tables_dir):
    expected = [(o, r) for o, r, rec in B.records(tables_dir) if B.is_film(rec)]
    check(wiki.filter_film_records(spark, tables_dir), expected)


def test_quarantine_wiki_records(spark, tables_dir):
    expected = []
    for o, r, rec in B.records(tables_dir):
        reasons = [n for n, bad in (("no_imdb_link", "imdb_link" not in rec),
                                    ("no_director", "Director" not in rec and "Directed by" not in rec),
                                    ("series", "No. of episodes" in rec)) if bad]
        if reasons:
            expected.append((o, r, reasons))
    check(wiki.quarantine_wiki_records(spark, tables_dir), expected)


def test_extract_imdb_ids(spark, tables_dir):
    check(wiki.extract_imdb_ids(spark, tables_dir), [(o, B.imdb_id(rec)) for o, _, rec in B.records(tables_dir)])


def test_dedup_keep_first(spark, tables_dir):
    check(wiki.dedup_wiki_keep_first(spark, tables_dir), [(o, k, r) for o, k, r, _ in B.dedup(tables_dir)])


def test_dedup_does_not_depend_on_partitioning(spark, tables_dir):
    a = wiki.dedup_wiki_keep_first(spark, tables_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = wiki.dedup_wiki_keep_first(spark, tables_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert multiset(a) == multiset(b)


def test_fold_alt_titles(spark, tables_dir):
    expected = [(o, a, B.compact(rec[a])) for o, _, rec in B.records(tables_dir) for a in B.ALT if a in rec]
    check(wiki.fold_alt_titles(spark, tables_dir), expected)


def test_merge_wiki_synonyms(spark, tables_dir):
    expected = [(o, *[B.field_text(B.first_present(rec, keys)) for keys in B.MERGED.values()])
                for o, _, rec in B.records(tables_dir)]
    df = wiki.merge_wiki_synonyms(spark, tables_dir)
    assert df.columns == ["ordinal", *B.MERGED]
    check(df, expected)


def test_read_wiki_record_fields(spark, tables_dir):
    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        return {str: "string", list: "array", dict: "object"}.get(type(v), "number")

    expected = [(o, k, kind(v), B.compact(v)) for o, _, rec in B.records(tables_dir) for k, v in rec.items()]
    check(wiki.read_wiki_record_fields(spark, tables_dir), expected)


def test_join_list_values_and_non_strings(spark, tables_dir):
    keys = ["Box office", "Budget", "Release date", "Running time"]
    rows = [(o, k, rec[k]) for o, _, rec in B.records(tables_dir) for k in keys if k in rec and rec[k] is not None]
    check(wiki.join_list_values(spark, tables_dir), [(o, k, B.joined(v)) for o, k, v in rows])
    non_str = [(o, k, "array" if isinstance(v, list) else "number", B.compact(v)) for o, k, v in rows if not isinstance(v, str)]
    check(wiki.wiki_non_string_values(spark, tables_dir), non_str)


def parsed_inputs(tables_dir):
    for o, _, rec in B.records(tables_dir):
        yield o, {
            "box_office": rec.get("Box office"),
            "budget": rec.get("Budget"),
            "release_date": B.first_present(rec, B.MERGED["release_date_text"]),
            "running_time": B.first_present(rec, B.MERGED["running_time_text"]),
        }


@pytest.mark.parametrize("field,job,fn", [
    ("box_office", wiki.parse_box_office, lambda t: B.money(B.prep_box(t))),
    ("budget", wiki.parse_budget, lambda t: B.money(B.prep_budget(t))),
    ("release_date", wiki.parse_release_dates, B.date),
    ("running_time", wiki.parse_running_times, B.minutes),
])
def test_parse_fields(spark, tables_dir, field, job, fn):
    expected = [(o, fn(B.joined(v[field]))) for o, v in parsed_inputs(tables_dir)
                if v[field] is not None and v[field] is not B.ABSENT]
    check(job(spark, tables_dir), expected)


def test_unmatched_values(spark, tables_dir):
    money_rows, date_rows, time_rows = [], [], []
    for o, v in parsed_inputs(tables_dir):
        for key, field, prep in (("Box office", "box_office", B.prep_box), ("Budget", "budget", B.prep_budget)):
            t = B.joined(v[field]) if v[field] is not B.ABSENT else None
            if t is not None and not re.search(f"{B.FORM_A}|{B.FORM_B}", prep(t), flags=re.I):
                money_rows.append((o, key, prep(t)))
        t = B.joined(v["release_date"]) if v["release_date"] is not B.ABSENT else None
        if t is not None and not re.search(f"{B.D1}|{B.D2}|{B.D3}|{B.D4}", t):
            date_rows.append((o, t))
        t = B.joined(v["running_time"]) if v["running_time"] is not B.ABSENT else None
        if t is not None and not re.search(B.DURATION, t):
            time_rows.append((o, t))
    check(wiki.unmatched_money_values(spark, tables_dir), money_rows)
    check(wiki.unmatched_release_dates(spark, tables_dir), date_rows)
    check(wiki.unmatched_running_times(spark, tables_dir), time_rows)


def test_clean_wiki_movies(spark, tables_dir):
    df = wiki.clean_wiki_movies(spark, tables_dir)
    assert df.columns == list(wiki.CLEAN_COLUMNS)
    check(df, B.clean_wiki(tables_dir))


def test_wiki_language_counts(spark, tables_dir):
    from collections import Counter

    counts = Counter(B.field_text(rec.get("Language", B.ABSENT)) for _, _, _, rec in B.dedup(tables_dir))
    counts.pop(None, None)
    check(wiki.wiki_language_counts(spark, tables_dir), list(counts.items()))


def test_wiki_key_profile(spark, tables_dir):
    from collections import defaultdict

    agg = defaultdict(lambda: [0, 0, 0])
    for _, _, rec in B.records(tables_dir):
        for k, v in rec.items():
            agg[k][0] += 1
            agg[k][1] += v is not None
            agg[k][2] += isinstance(v, list)
    check(wiki.wiki_key_profile(spark, tables_dir), [(k, *v) for k, v in agg.items()])


def test_clean_film_metadata(spark, tables_dir):
    df = metadata.clean_film_metadata(spark, tables_dir)
    check(df, [tuple(r[c] for c in df.columns) for r in B.clean_metadata(tables_dir)])


def test_build_movies(spark, tables_dir):
    check(movies.build_movies(spark, tables_dir), B.build_movies(tables_dir))


def test_slice_wiki_records(spark, tables_dir):
    rows = sorted((o, r) for o, r, _ in B.records(tables_dir))
    n = len(rows)
    expected = []
    for pos, (o, r) in enumerate(rows):
        if pos < 5:
            expected.append(("head", pos, o, r))
        if pos >= n - 5:
            expected.append(("tail", pos, o, r))
        if 3600 <= pos < 3605:
            expected.append(("middle", pos, o, r))
    check(wiki.slice_wiki_records(spark, tables_dir), expected)


def test_drop_sparse_wiki_columns(spark, tables_dir):
    from collections import Counter

    films = B.dedup(tables_dir)
    n = len(films)
    non_null, present = Counter(), set()
    targets = {"director": "Director", "writers": "Writer(s)", "producers": "Producer(s)", "composers": "Composer(s)",
               "editors": "Editor(s)", "distributor": "Distributor", "country": "Country",
               "running_time_text": "Running time", "release_date_text": "Release date",
               "production_company": "Production company(s)"}
    for _, k, _, rec in films:
        rest = {key: v for key, v in rec.items() if key not in B.ALT}
        if any(a in rec for a in B.ALT):
            rest["alt_titles"] = {}
        for name, keys in B.MERGED.items():
            v = B.first_present(rec, keys)
            for key in keys:
                rest.pop(key, None)
            if v is not B.ABSENT:
                rest[targets[name]] = v
        for key, v in rest.items():
            present.add(key)
            non_null[key] += v is not None
        non_null["imdb_id"] += k is not None
    present.add("imdb_id")
    expected = [(key, non_null[key], (n - non_null[key]) < 0.9 * n) for key in present]
    check(wiki.drop_sparse_wiki_columns(spark, tables_dir), expected)


def test_records_that_are_not_objects_fail_naming_the_ordinal(spark):
    from reelforge.operators.records import parse_records

    # A record that is not an object, made up for the test.
    df = spark.createDataFrame([(7, "[1, 2]"), (8, '{"a": 1}')], "ordinal long, record string")
    with pytest.raises(Exception, match="ordinal 7"):
        parse_records(df).collect()


def test_duplicate_keys_keep_the_last_value(spark):
    from reelforge.functions import json_values as J
    from reelforge.operators.records import parse_records

    # A record with a repeated key, made up for the test.
    df = spark.createDataFrame([(1, '{"a": "x", "a": "y"}')], "ordinal long, record string")
    out = parse_records(df).select(J.column(J.field_text(J.value_of("fields", "a")))).collect()
    assert out[0][0] == "y"
    assert json.loads('{"a": "x", "a": "y"}')["a"] == "y"


def test_wiki_pattern_coverage(spark, tables_dir):
    flags = re.I
    pats = {
        "box_office": [("money_a", B.FORM_A), ("money_b", B.FORM_B)],
        "budget": [("money_a", B.FORM_A), ("money_b", B.FORM_B)],
        "release_date": [("date_1", B.D1), ("date_2", B.D2), ("date_3", B.D3), ("date_4", B.D4)],
        "running_time": [("minutes_only", r"^\d*\s*minutes$"), ("leading_m", r"^\d*\s*m"), ("duration", B.DURATION)],
    }
    texts = {k: [] for k in pats}
    for _, v in parsed_inputs(tables_dir):
        for k in pats:
            if v[k] is not B.ABSENT and v[k] is not None and B.joined(v[k]) is not None:
                texts[k].append(B.joined(v[k]))
    expected = [(k, name, len(texts[k]), sum(bool(re.search(p, t, flags)) for t in texts[k]))
                for k, ps in pats.items() for name, p in ps]
    check(wiki.wiki_pattern_coverage(spark, tables_dir), expected)


def brute_pairs(tables_dir):
    cols = ["ordinal", "imdb_id", "url", "title", "imdb_link", "director", "writers", "producers", "starring",
            "composers", "cinematography", "editors", "production_company", "distributor", "country", "language",
            "based_on", "alt_titles", "box_office", "budget", "release_date", "running_time"]
    wiki_rows = [dict(zip(cols, r)) for r in B.clean_wiki(tables_dir)]
    meta = B.clean_metadata(tables_dir)
    return [(w, m) for w in wiki_rows for m in meta if w["imdb_id"] is not None and w["imdb_id"] == m["imdb_id"]]


def test_join_and_reports(spark, tables_dir):
    import datetime as dt

    from reelforge.plans import movies as M

    pairs = brute_pairs(tables_dir)
    joined = [(m["imdb_id"], w["ordinal"], m["id"], w["title"], m["title"], w["running_time"], m["runtime"],
               w["budget"], None if m["budget"] is None else float(m["budget"]), w["box_office"], m["revenue"],
               w["release_date"], m["release_date"]) for w, m in pairs]
    check(M.join_wiki_metadata(spark, tables_dir), joined)
    check(M.title_mismatches(spark, tables_dir), [(j[0], j[1], j[2], j[3], j[4]) for j in joined if j[3] is None or j[4] is None or j[3] != j[4]])
    check(M.missing_metadata_titles(spark, tables_dir), [(j[0], j[1], j[2], j[3]) for j in joined if j[4] in (None, "")])
    conflict = [j for j in joined if j[11] is not None and j[12] is not None and j[11] > dt.date(1996, 1, 1) and j[12] < dt.date(1965, 1, 1)]
    check(M.release_date_conflicts(spark, tables_dir), [(j[0], j[1], j[2], j[11], j[12]) for j in conflict])

    def fill(meta_value, wiki_value):
        return wiki_value if meta_value == 0 else meta_value

    check(M.fill_zero_from_wiki(spark, tables_dir),
          [(j[0], j[1], j[2], fill(j[6], j[5]), fill(j[8], j[7]), fill(j[10], j[9])) for j in joined])
    check(M.box_office_below_billion(spark, tables_dir),
          [(j[0], j[1], j[2], j[9], j[10] if j[10] is not None else 0.0) for j in joined if j[9] is not None and j[9] < 1e9])
    from collections import Counter

    pairs_count = Counter()
    for j in joined:
        for field, x, y in (("runtime", j[5], j[6]), ("budget", j[7], j[8]), ("revenue", j[9], j[10])):
            pairs_count[(field, 0.0 if x is None else x, 0.0 if y is None else y)] += 1
    check(M.paired_source_values(spark, tables_dir), [(*k, v) for k, v in pairs_count.items()])
    summary = []
    for field, a, b in (("title", 3, 4), ("runtime", 5, 6), ("budget", 7, 8), ("revenue", 9, 10), ("release_date", 11, 12)):
        both = sum(j[a] is None and j[b] is None for j in joined)
        one = sum((j[a] is None) != (j[b] is None) for j in joined)
        eq = sum(j[a] is not None and j[b] is not None and j[a] == j[b] for j in joined)
        summary.append((field, both, one, eq, len(joined) - both - one - eq))
    check(M.source_disagreement_summary(spark, tables_dir), summary)
    kept = [row for row, j in zip(B.build_movies(tables_dir), joined) if j not in conflict]
    assert len(B.build_movies(tables_dir)) == len(joined)
    check(M.build_movies_without_conflicts(spark, tables_dir), kept)


def test_widen_wiki_records(spark, tables_dir):
    recs = B.records(tables_dir)
    keys = sorted({k for _, _, rec in recs for k in rec})
    df = wiki.widen_wiki_records(spark, tables_dir)
    assert df.columns[0] == "ordinal" and len(df.columns) == len(keys) + 1
    lowered = [k.lower() for k in keys]
    assert len(set(lowered)) < len(keys) or df.columns[1:] == keys
    expected = [(o, *[B.field_text(rec.get(k, B.ABSENT)) for k in keys]) for o, _, rec in recs]
    check(df, expected)


def test_movies_column_profile_and_constants(spark, tables_dir):
    from reelforge.plans import movies as M

    rows = B.build_movies(tables_dir)
    df = M.build_movies(spark, tables_dir)
    types = {f.name: f.dataType.simpleString().upper() for f in df.schema.fields}
    expected = []
    constants = []
    for i, name in enumerate(df.columns):
        values = [r[i] for r in rows]
        nulls = sum(v is None for v in values)
        expected.append((name, types[name], nulls, len(values) - nulls))
        if values and len(set(values)) == 1:
            v = values[0]
            constants.append((name, None if v is None else (v.isoformat() if hasattr(v, "isoformat") else str(v))))
    check(M.movies_column_profile(spark, tables_dir), expected)
    check(M.constant_movie_columns(spark, tables_dir), constants)


def test_unrated_movies(spark, tables_dir):
    from reelforge.plans import ratings as R

    rated = {r["movieId"] for r in B.read_rows(tables_dir, "user_ratings")}
    expected = [(r[0], r[1], r[2]) for r in B.build_movies(tables_dir) if r[1] not in rated]
    check(R.unrated_movies(spark, tables_dir), expected)


def test_sample_metadata_rows_laws(spark, tables_dir):
    from collections import Counter

    rows = Counter(tuple(r.values()) for r in B.read_rows(tables_dir, "film_metadata"))
    a = [tuple(r) for r in metadata.sample_metadata_rows(spark, tables_dir).collect()]
    b = [tuple(r) for r in metadata.sample_metadata_rows(spark, tables_dir).collect()]
    assert len(a) == min(5, sum(rows.values()))
    assert all(Counter(a)[r] <= rows[r] for r in set(a))
    assert Counter(a) == Counter(b)

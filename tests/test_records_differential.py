"""Record jobs against the brute-force versions on randomly generated records.

Every record here is made up for the test: random mixes of link, director,
synonym, alternative-title and value keys, with JSON nulls, lists, numbers,
repeated film ids and eight-digit ids.
"""

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelforge.plans import wiki
from tests import brute_force as B
from tests.compare import diff, multiset
from tests.test_parsing_differential import random_texts

SYNONYM_KEYS = [k for keys in B.MERGED.values() for k in keys]
PLAIN = ["url", "title", "Starring", "Cinematography", "Language", "Based on", "year", "Label"]
VALUE_KEYS = ["Box office", "Budget"]


def random_value(rng, texts):
    roll = rng.random()
    if roll < 0.08:
        return None
    if roll < 0.14:
        return rng.randint(0, 3000)
    if roll < 0.40:
        return [rng.choice(texts) for _ in range(rng.randint(0, 3))]
    if roll < 0.42:
        return {"note": rng.choice(texts)}
    if roll < 0.44:
        return ["x", 1]
    return rng.choice(texts)


def random_record(rng, texts, ids):
    rec = {}
    keys = rng.sample(SYNONYM_KEYS, rng.randint(0, 8)) + rng.sample(B.ALT, rng.randint(0, 2)) \
        + rng.sample(PLAIN, rng.randint(0, 5)) + rng.sample(VALUE_KEYS, rng.randint(0, 2))
    if rng.random() < 0.9:
        keys.append("imdb_link")
    if rng.random() < 0.85:
        keys.append(rng.choice(["Director", "Directed by"]))
    if rng.random() < 0.05:
        keys.append("No. of episodes")
    for k in keys:
        rec[k] = random_value(rng, texts)
    if "imdb_link" in rec and rng.random() < 0.85:
        digits = rng.choice(ids) if rng.random() < 0.9 else str(rng.randint(10**7, 10**8 - 1))
        rec["imdb_link"] = f"https://db.example.net/title/tt{digits}/"
    return rec


@pytest.fixture(scope="module")
def random_tables(tmp_path_factory):
    rng = random.Random(11)
    texts = random_texts(5, 400) + ["July 14, 1995", "1 hour 42 minutes", "$12.5 million[4]", "Anne Émile", "[\"a\"]"]
    ids = [f"{rng.randint(0, 9999999):07d}" for _ in range(60)]
    rows = []
    for i in range(400):
        rows.append({"ordinal": i * 3 + rng.randint(0, 2), "record": json.dumps(random_record(rng, texts, ids), ensure_ascii=rng.random() < 0.5)})
    folder = str(tmp_path_factory.mktemp("random_records"))
    pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([("ordinal", pa.int64()), ("record", pa.string())])),
                   os.path.join(folder, "wiki_film_records.parquet"))
    return folder


def check(df, expected_rows):
    expected, actual = multiset(expected_rows), multiset(df.collect())
    assert expected == actual, diff(expected, actual)


def test_random_filter_dedup_and_ids(spark, random_tables):
    recs = B.records(random_tables)
    check(wiki.filter_film_records(spark, random_tables), [(o, r) for o, r, rec in recs if B.is_film(rec)])
    check(wiki.extract_imdb_ids(spark, random_tables), [(o, B.imdb_id(rec)) for o, _, rec in recs])
    check(wiki.dedup_wiki_keep_first(spark, random_tables), [(o, k, r) for o, k, r, _ in B.dedup(random_tables)])


def test_random_merge_and_clean(spark, random_tables):
    recs = B.records(random_tables)
    merged = [(o, *[B.field_text(B.first_present(rec, keys)) for keys in B.MERGED.values()]) for o, _, rec in recs]
    check(wiki.merge_wiki_synonyms(spark, random_tables), merged)
    check(wiki.clean_wiki_movies(spark, random_tables), B.clean_wiki(random_tables))


def test_random_fields_and_lists(spark, random_tables):
    recs = B.records(random_tables)

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        return {str: "string", list: "array", dict: "object"}.get(type(v), "number")

    check(wiki.read_wiki_record_fields(spark, random_tables),
          [(o, k, kind(v), B.compact(v)) for o, _, rec in recs for k, v in rec.items()])
    keys = ["Box office", "Budget", "Release date", "Running time"]
    rows = [(o, k, rec[k]) for o, _, rec in recs for k in keys if k in rec and rec[k] is not None]
    check(wiki.join_list_values(spark, random_tables), [(o, k, B.joined(v)) for o, k, v in rows])
    check(wiki.fold_alt_titles(spark, random_tables), [(o, a, B.compact(rec[a])) for o, _, rec in recs for a in B.ALT if a in rec])

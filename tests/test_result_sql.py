"""Each job with a DuckDB statement of its result must match it exactly (as a multiset)."""

import os

import pytest

from reelforge.plans import linking, load, metadata, movies, quality, ratings, result_sql, streams, wiki
from tests.compare import diff, duckdb_rows, multiset
from tests.conftest import tables_root

TABLES = ["wiki_film_records", "film_metadata", "user_ratings", "loaded_ratings"]
JOBS = {}
for module in (wiki, metadata, movies, linking, ratings, load, quality, streams):
    for attr in dir(module):
        JOBS.setdefault(attr, getattr(module, attr))

SQL = result_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_its_sql_statement(spark, name, scale):
    tables_dir = os.path.join(tables_root(), scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    df = JOBS[name](spark, tables_dir)
    names, expected_rows = duckdb_rows(SQL[name], tables_dir, TABLES)
    assert df.columns == names
    expected, actual = multiset(expected_rows), multiset(df.collect())
    assert expected == actual, diff(expected, actual)

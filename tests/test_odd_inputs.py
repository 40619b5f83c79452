"""Inputs at the edges of what the film load accepts; all rows are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelforge.functions import casts
from reelforge.operators import records, tables
from reelforge.plans import movies, quality, ratings, wiki
from reelforge.sources import sinks
from reelforge.sources.tables import METADATA_SCHEMA, RATINGS_SCHEMA, WIKI_RECORDS_SCHEMA


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def metadata_row(**values):
    base = {"adult": "False", "id": "1", "imdb_id": "tt0000001", "budget": "0", "popularity": "1.5", "release_date": "2001-02-03", "title": "A", "video": "False"}
    return tuple((base | values).get(f.name) for f in METADATA_SCHEMA.fields)


def test_positions_are_ranks_beyond_the_range_sample(spark):
    n = 150_000
    df = spark.range(n).select((F.col("id") * 7919 % n * 3).alias("ordinal"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    positioned = tables.with_positions(df, "ordinal")
    assert positioned.where(F.col("position") * 3 != F.col("ordinal")).count() == 0
    assert positioned.select("position", "payload").distinct().count() == n


def test_more_keys_and_scores_than_any_fixed_limit(spark):
    scores = spark.range(1500).select(F.lit(1).alias("film"), F.col("id").alias("score"), F.lit(1).alias("user"))
    assert len(tables.pivot_counts(scores, "film", "score", "user").columns) == 1501
    wide = spark.createDataFrame([(0, "{" + ",".join(f'"k{i}":1' for i in range(10_500)) + "}")], WIKI_RECORDS_SCHEMA)
    assert len(records.distinct_keys(records.parse_records(wide))) == 10_500


@pytest.mark.parametrize("text", ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '[{"a":1}]', "7", '{"a":1', '{"a":1}]', None])
def test_text_that_is_not_one_object_is_rejected(spark, text):
    with pytest.raises(Exception, match="ordinal 4 is not a JSON object"):
        records.parse_records(spark.createDataFrame([(4, text)], WIKI_RECORDS_SCHEMA)).collect()


def test_records_are_parsed_once(spark, sf0001):
    plan = wiki.filter_film_records(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 2  # once, named twice in the call's text


def test_own_alt_titles_key_gives_way(spark):
    folder = tempfile.mkdtemp(prefix="reelforge-test-")
    record = '{"imdb_link":"https://x/tt0000001/","Director":"D","alt_titles":"own","Also known as":"B"}'
    write(spark, folder, "wiki_film_records", [(0, record)], WIKI_RECORDS_SCHEMA)
    assert [r["column_name"] for r in wiki.drop_sparse_wiki_columns(spark, folder).collect()].count("alt_titles") == 1


def test_line_breaks_are_no_part_of_numbers_and_dates(spark):
    row = spark.createDataFrame([("1\n", "1995-07-14\n", "1.5\n", " 7 ")], "i string, d string, x string, ok string").select(
        casts.convert(F.col("i"), "bigint"), casts.convert(F.col("d"), "date"), casts.convert(F.col("x"), "double"), casts.convert(F.col("ok"), "bigint")).first()
    assert tuple(row) == (None, None, None, 7)


def test_bad_metadata_fails_even_where_its_row_pairs_with_nothing(spark):
    folder = tempfile.mkdtemp(prefix="reelforge-test-")
    write(spark, folder, "wiki_film_records", [(0, '{"imdb_link":"https://x/tt0000001/","Director":"D"}')], WIKI_RECORDS_SCHEMA)
    write(spark, folder, "film_metadata", [metadata_row(), metadata_row(id="2", imdb_id="0", budget="oops")], METADATA_SCHEMA)
    with pytest.raises(ValueError, match="budget"):
        movies.build_movies(spark, folder)


def test_empty_tables_count_zero_rows(spark):
    folder = tempfile.mkdtemp(prefix="reelforge-test-")
    write(spark, folder, "wiki_film_records", [], WIKI_RECORDS_SCHEMA)
    write(spark, folder, "film_metadata", [], METADATA_SCHEMA)
    write(spark, folder, "user_ratings", [], RATINGS_SCHEMA)
    assert {r["rows"] for r in quality.stage_row_counts(spark, folder).collect()} == {0}
    assert all(v is not None for r in quality.data_quality_report(spark, folder).collect() for v in r)
    assert ratings.predict_ratings(spark, folder).collect() == []


def test_batched_append_from_a_folder_with_a_space(spark):
    folder = tempfile.mkdtemp(prefix="reelforge test ")
    spark.range(0, 2500, 1, 1).select(F.col("id").alias("userId"), F.lit(1).alias("movieId"), F.lit(4.0).alias("rating"), F.col("id").alias("timestamp")).write.parquet(f"{folder}/in")
    before = set(sinks._scratch)
    result = sinks.append_files_in_batches(spark, f"{folder}/in", sinks.Target.path(f"{folder}/out"), RATINGS_SCHEMA, batch_rows=400)
    assert result.rows_written == 2500 == spark.read.parquet(f"{folder}/out").select("userId").distinct().count()
    assert sinks._scratch == before
    work = sinks.work_root(spark).removeprefix("file:") + "/reelforge"
    assert not os.path.isdir(work) or not [d for d in os.listdir(work) if d.startswith("append-staging")]

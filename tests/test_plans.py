"""Plan checks: jobs stay inside the JVM and aggregate before they shuffle."""

import pytest

from reelforge.plans import metadata, movies, quality, ratings, wiki

JOBS = [
    wiki.clean_wiki_movies, wiki.dedup_wiki_keep_first, wiki.read_wiki_record_fields, wiki.wiki_key_profile,
    wiki.parse_box_office, wiki.parse_release_dates, wiki.parse_running_times, wiki.merge_wiki_synonyms,
    wiki.drop_sparse_wiki_columns, metadata.clean_film_metadata, metadata.cast_metadata_or_null,
    movies.build_movies, movies.source_disagreement_summary, ratings.rating_counts_long, ratings.film_rating_summary,
    ratings.orphan_ratings, ratings.top_rated_films, ratings.approx_median_rating, ratings.monthly_rating_volume,
    quality.data_quality_report,
]
PYTHON_NODES = ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_rating_aggregates_are_partial_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(ratings.rating_counts_long(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = [line.strip() for line in text.splitlines()]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("partial_count" in line for line in lines[exchange + 1:])


def test_ratings_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(ratings.rating_counts_long(spark, sf0001))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "timestamp" not in scan.split("ReadSchema:")[1]


def test_keep_first_limits_each_group_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(wiki.dedup_wiki_keep_first(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_metadata_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(metadata.clean_film_metadata(spark, sf0001))
    assert "PushedFilters: [IsNotNull(adult), EqualTo(adult,False)]" in text


SKEW_SETTINGS = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def final_plan_with_small_skew_thresholds(spark, df):
    old = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_film_is_split_in_the_prediction_joins(spark, sf001):
    from reelforge.plans import ratings as R

    assert "skew=true" in final_plan_with_small_skew_thresholds(spark, R.predict_ratings(spark, sf001))


def test_ratings_are_not_sorted_to_meet_the_biases(spark, sf0001):
    plan = final_plan_with_small_skew_thresholds(spark, ratings.predict_ratings(spark, sf0001))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_recommendations_do_not_sort_ratings_by_film(spark, sf0001):
    from reelforge.plans import audience

    plan = final_plan_with_small_skew_thresholds(spark, audience.recommend_films(spark, sf0001))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_of_a_film_are_near_each_other_before_sketches_are_made(spark, sf0001):
    assert "rangepartitioning(movieId" in plan_text(ratings.approx_distinct_raters(spark, sf0001))


def test_missing_ratings_are_found_without_a_join(spark, sf0001):
    from reelforge.operators.tables import multiset_difference
    from reelforge.sources.tables import loaded_ratings, user_ratings

    text = plan_text(multiset_difference(user_ratings(spark, sf0001), loaded_ratings(spark, sf0001), ratings.RATING_COLUMNS))
    assert "Join" not in text and "HashAggregate" in text


def test_repeated_metadata_id_can_be_split_in_the_film_join(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from reelforge.sources.tables import METADATA_COLUMNS, METADATA_DOUBLES

    # Made-up tables: one film id repeated in a third of the metadata rows.
    records = [{"ordinal": i, "record": f'{{"imdb_link": "https://db.example.net/title/tt{i:07d}/", "Director": "d", "title": "t{i}"}}'} for i in range(300)]
    pq.write_table(pa.Table.from_pylist(records), str(tmp_path / "wiki_film_records.parquet"))
    meta = []
    for j in range(3000):
        film = 7 if j % 3 == 0 else j % 300
        row = {c: None for c in METADATA_COLUMNS}
        row.update(adult="False", id=str(j), imdb_id=f"tt{film:07d}", budget="0", popularity="1.0", release_date="2000-01-01",
                   title=f"m{j}-" + "".join(chr(97 + (j * k * 7919) % 26) for k in range(60)), video="False", revenue=0.0, runtime=90.0, vote_average=5.0, vote_count=1.0)
        meta.append(row)
    schema = pa.schema([(c, pa.float64() if c in METADATA_DOUBLES else pa.string()) for c in METADATA_COLUMNS])
    # Several files, so the metadata side has several map tasks whose outputs can be split.
    (tmp_path / "film_metadata.parquet").mkdir()
    for part in range(6):
        chunk = meta[part * 500:(part + 1) * 500]
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), str(tmp_path / "film_metadata.parquet" / f"part-{part}.parquet"))
    df = movies.join_wiki_metadata(spark, str(tmp_path))
    assert "skew=true" in final_plan_with_small_skew_thresholds(spark, df)
    assert df.count() == 3000

"""Load jobs: replace, create, batched append, resume and reload of the ratings target."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from reelforge.operators import tables
from reelforge.plans import load, movies
from reelforge.sources import sinks
from reelforge.sources.tables import loaded_ratings, user_ratings
from tests.compare import multiset

COLS = ["userId", "movieId", "rating", "timestamp"]


def rows(df):
    return multiset(df.select(*COLS).collect())


def test_append_keeps_existing_rows_and_adds_every_source_row(spark, sf001):
    out = load.append_ratings_to_target(spark, sf001)
    expected = rows(loaded_ratings(spark, sf001)) + rows(user_ratings(spark, sf001))
    assert rows(out) == expected


def test_batched_append_writes_batches_in_arrival_order(spark, sf0001, workdir):
    target = sinks.Target.path(os.path.join(workdir, "ratings"))
    result = load.append_ratings(spark, sf0001, target, batch_rows=5000)
    src = user_ratings(spark, sf0001)
    assert result.rows_written == src.count()
    assert rows(sinks.read_target(spark, target)) == rows(src)


def test_staged_batches_of_any_frame(spark, sf0001, workdir):
    target = sinks.Target.path(os.path.join(workdir, "ratings"))
    positioned = load.ratings_in_arrival_order(spark, sf0001)
    result = sinks.append_in_batches(positioned, target, "position", batch_rows=4000)
    assert result.rows_written == positioned.count()
    assert rows(sinks.read_target(spark, target)) == rows(user_ratings(spark, sf0001))


def test_batches_span_files(spark, sf0001, workdir):
    import pyarrow.parquet as pq

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{sf0001}/user_ratings.parquet")
    step = 3001
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), f"{landing}/part-{i // step:03d}.parquet")
    target = sinks.Target.path(os.path.join(workdir, "ratings"))
    from reelforge.sources.tables import RATINGS_SCHEMA

    result = sinks.append_files_in_batches(spark, landing, target, RATINGS_SCHEMA, batch_rows=5000)
    assert result.rows_written == table.num_rows
    assert rows(sinks.read_target(spark, target)) == rows(user_ratings(spark, sf0001))


def test_failing_batch_stops_the_load_and_keeps_earlier_batches(spark, sf0001, workdir, monkeypatch):
    target = sinks.Target.path(os.path.join(workdir, "ratings"))
    real_write = sinks.write_counted
    calls = []

    def fail_on_second_batch(df, tgt, mode, name, batch_rows=None):
        calls.append(name)
        if len(calls) == 2:
            raise OSError("target went away")  # made up for the test
        return real_write(df, tgt, mode, name, batch_rows)

    monkeypatch.setattr(sinks, "write_counted", fail_on_second_batch)
    with pytest.raises(sinks.LoadError) as err:
        load.append_ratings(spark, sf0001, target, batch_rows=5000)
    assert len(calls) == 2
    assert err.value.rows_written == 5000
    monkeypatch.undo()
    kept = sinks.read_target(spark, target)
    first_batch = load.ratings_in_arrival_order(spark, sf0001).filter(F.col("position") < 5000)
    assert rows(kept) == rows(first_batch)


def test_resume_appends_exactly_the_missing_rows_and_then_nothing(spark, sf001, workdir):
    target = sinks.Target.path(os.path.join(workdir, "ratings"))
    sinks.replace_table(loaded_ratings(spark, sf001), target)
    source = user_ratings(spark, sf001)
    appended, written = load.resume(spark, source, target)
    assert written.rows_written == appended.count()
    assert rows(sinks.read_target(spark, target)) == rows(source)
    again, written_again = load.resume(spark, source, target)
    assert written_again.rows_written == 0 and again.count() == 0


def test_resume_query_returns_source_minus_loaded(spark, sf001):
    out = load.resume_ratings_load(spark, sf001)
    assert rows(out) == rows(user_ratings(spark, sf001)) - rows(loaded_ratings(spark, sf001))


def test_multiset_difference_splits_heavily_repeated_rows(spark):
    left = spark.createDataFrame([(1, "a")] * 25 + [(None, "b")] * 3 + [(2, "c")], "k long, v string")
    right = spark.createDataFrame([(1, "a")] * 4 + [(None, "b")], "k long, v string")
    out = tables.multiset_difference(left, right, ["k", "v"], chunk_rows=7)
    assert multiset(out.collect()) == multiset([(1, "a")] * 21 + [(None, "b")] * 2 + [(2, "c")])


def test_reload_overwrites(spark, sf001):
    out = load.reload_ratings_overwrite(spark, sf001)
    assert rows(out) == rows(user_ratings(spark, sf001))


def test_refresh_twice_gives_the_same_movies(spark, sf001, workdir):
    target = sinks.Target.path(os.path.join(workdir, "movies"))
    load.refresh(spark, sf001, target)
    first = multiset(sinks.read_target(spark, target).collect())
    load.refresh(spark, sf001, target)
    assert multiset(sinks.read_target(spark, target).collect()) == first
    assert first == multiset(movies.build_movies(spark, sf001).collect())


def test_create_refuses_an_existing_table(spark, sf0001, workdir):
    target = sinks.Target.path(os.path.join(workdir, "movies"))
    built = movies.build_movies(spark, sf0001)
    sinks.create_table(built, target)
    before = sinks.read_target(spark, target).count()
    with pytest.raises(sinks.LoadError):
        sinks.create_table(built, target)
    assert sinks.read_target(spark, target).count() == before


def test_run_etl_twice_doubles_ratings_and_keeps_movies(spark, sf0001, workdir):
    targets = load.Targets.under(workdir)
    first = load.run_etl(spark, sf0001, targets)
    movies_rows = multiset(sinks.read_target(spark, targets.movies).collect())
    second = load.run_etl(spark, sf0001, targets)
    n = user_ratings(spark, sf0001).count()
    assert [r.rows_written for r in first] == [r.rows_written for r in second]
    assert first[2].rows_written == n
    assert sinks.read_target(spark, targets.ratings).count() == 2 * n
    assert multiset(sinks.read_target(spark, targets.movies).collect()) == movies_rows


def test_run_movie_etl_reports_each_table(spark, sf0001):
    out = {r["table_name"]: r for r in load.run_movie_etl(spark, sf0001).collect()}
    assert out["movies"]["write_mode"] == "replace"
    assert out["movies"]["rows_written"] == movies.build_movies(spark, sf0001).count()
    assert out["ratings"]["write_mode"] == "append"
    assert out["ratings"]["rows_written"] == user_ratings(spark, sf0001).count()


def test_failing_stage_is_named(spark, workdir):
    with pytest.raises(load.StageError, match="read inputs"):
        load.run_etl(spark, os.path.join(workdir, "missing"), load.Targets.under(workdir))


def test_load_audit_rows(spark, sf0001):
    audit = load.load_audit(spark, sf0001).collect()
    films = movies.build_movies(spark, sf0001).count()
    assert {r["table_name"]: r["rows_written"] for r in audit} == {
        "movies": films, "movies_with_ratings": films, "ratings": user_ratings(spark, sf0001).count()}
    assert {r["table_name"] for r in audit} == {"movies", "movies_with_ratings", "ratings"}
    assert all(r["elapsed_seconds"] >= 0 and r["finished_at"] is not None for r in audit)


def test_file_order_positions_are_contiguous(spark, sf0001):
    from reelforge.sources.tables import RATINGS, table_path

    pos = sinks.file_order_positions(spark, table_path(sf0001, RATINGS))
    n = pos.count()
    stats = pos.agg(F.min("position"), F.max("position"), F.count_distinct("position")).collect()[0]
    assert tuple(stats) == (0, n - 1, n)


def test_append_ratings_csv(spark, sf0001, workdir):
    import csv

    import pyarrow.parquet as pq

    rows = pq.read_table(f"{sf0001}/user_ratings.parquet").to_pylist()
    path = os.path.join(workdir, "ratings.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(COLS)
        for r in rows:
            w.writerow(["" if r[c] is None else r[c] for c in COLS])
    target = sinks.Target.path(os.path.join(workdir, "ratings"))
    result = load.append_ratings_csv(spark, path, target, batch_rows=4000)
    assert result.rows_written == len(rows)
    assert rows_of(sinks.read_target(spark, target)) == multiset([tuple(r[c] for c in COLS) for r in rows])


def rows_of(df):
    return multiset(df.select(*COLS).collect())


def test_failed_replace_keeps_the_old_table(spark, workdir):
    target = sinks.Target.path(os.path.join(workdir, "table"))
    sinks.replace_table(spark.range(5), target)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up for the test"):
        sinks.replace_table(broken, target)
    assert sinks.read_target(spark, target).count() == 5
    sinks.replace_table(sinks.read_target(spark, target).where("id < 2"), target)  # may read what it replaces
    assert sinks.read_target(spark, target).count() == 2


def test_later_batches_do_not_list_the_whole_table(spark, monkeypatch):
    """An append by name lists all files of a table, so only the first batch goes by name."""
    table, places, real_write = f"batches_{uuid.uuid4().hex}", [], sinks.write_counted

    def noted(df, to, *rest):
        places.append(to.kind)
        return real_write(df, to, *rest)

    monkeypatch.setattr(sinks, "write_counted", noted)
    numbers = spark.range(50).select((F.col("id") % 7).alias("value"), F.col("id").alias("position"))
    try:
        for times in (1, 2):
            assert sinks.append_in_batches(numbers, sinks.Target.table(table), "position", 20).rows_written == 50
            assert sorted(r["value"] for r in spark.table(table).collect()) == sorted([i % 7 for i in range(50)] * times)
        assert places == ["table", "path", "path"] * 2
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_staged_batches_use_all_cores(spark, workdir, monkeypatch):
    monkeypatch.setattr(sinks, "STAGED_FILE_ROWS", 1)
    tasks, real_write = [], sinks.write_counted

    def noted(df, *rest):
        tasks.append(df.rdd.getNumPartitions())
        return real_write(df, *rest)

    monkeypatch.setattr(sinks, "write_counted", noted)
    numbers = spark.range(0, 2000, 1, 1).select(F.col("id").alias("value"), F.col("id").alias("position"))
    sinks.append_in_batches(numbers, sinks.Target.path(f"{workdir}/numbers"), "position", 1000)
    assert tasks == [spark.sparkContext.defaultParallelism] * 2

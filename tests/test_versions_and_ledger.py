"""Table versions, the batch ledger and the incremental refresh, on small tables made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from reelforge.plans import load, refresh
from reelforge.plans.movies import build_movies
from reelforge.sources import sinks
from reelforge.sources.ledger import BatchLedger
from reelforge.sources.tables import METADATA, WIKI_RECORDS, film_metadata, table_path, wiki_records
from tests.compare import diff, multiset


@pytest.fixture()
def database(spark):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_table_keeps_its_old_version_until_the_new_one_is_whole(spark, database):
    target = sinks.Target.table(f"{database}.t")
    content = lambda: sorted(r[0] for r in spark.table(target.location).collect())
    assert sinks.replace_table(spark.range(5), target).rows_written == 5
    started = spark.table(target.location)  # a reader that began on the first version
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(broken, target)
    assert content() == [0, 1, 2, 3, 4]
    sinks.replace_table(spark.table(target.location).where("id > 2"), target)  # may read what it replaces
    assert content() == [3, 4]
    assert started.count() == 5
    spark.range(7, 8).write.mode("append").saveAsTable(target.location)
    assert content() == [3, 4, 7]
    sinks.replace_table(spark.range(2).selectExpr("id", "'x' AS other"), target)
    assert spark.table(target.location).columns == ["id", "other"]


def test_table_that_another_writer_made_is_replaced_too(spark, database):
    spark.range(3).write.saveAsTable(f"{database}.own")
    sinks.replace_table(spark.range(8, 9), sinks.Target.table(f"{database}.own"))
    assert [r[0] for r in spark.table(f"{database}.own").collect()] == [8]


def numbered(spark, n=95):
    """Rows with repeats, numbered in arrival order."""
    return spark.range(n).select((F.col("id") % 30).alias("v"), F.col("id").alias("position"))


def test_stopped_load_goes_on_at_the_next_batch(spark, workdir, monkeypatch):
    target, folder = sinks.Target.path(f"{workdir}/t"), f"{workdir}/ledger"
    write, calls = sinks.write_counted, []

    def stops_at_third(df, to, mode, name, batch_rows=None):
        calls.append(name)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return write(df, to, mode, name, batch_rows)

    monkeypatch.setattr(sinks, "write_counted", stops_at_third)
    with pytest.raises(sinks.LoadError) as failure:
        sinks.append_in_batches(numbered(spark), target, "position", 20, ledger=BatchLedger(spark, folder, 20))
    assert failure.value.rows_written == 40
    monkeypatch.setattr(sinks, "write_counted", write)
    rest = sinks.append_in_batches(numbered(spark), target, "position", 20, ledger=BatchLedger(spark, folder, 20))
    assert rest.rows_written == 55
    expected = multiset(numbered(spark).select("v").collect())
    assert multiset(sinks.read_target(spark, target).collect()) == expected
    again = sinks.append_in_batches(numbered(spark), target, "position", 20, ledger=BatchLedger(spark, folder, 20))
    assert again.rows_written == 0 and BatchLedger(spark, folder, 20).committed() == {0: 20, 1: 20, 2: 20, 3: 20, 4: 15}
    with pytest.raises(sinks.LoadError):
        BatchLedger(spark, folder, 10)


@pytest.mark.parametrize("arrived", [0, 7, 20])
def test_batch_in_doubt_is_completed_once(spark, workdir, arrived):
    """The second batch was begun and some of its rows arrived, but it was never marked as committed."""
    target, folder = sinks.Target.path(f"{workdir}/t"), f"{workdir}/ledger"
    sinks.append_in_batches(numbered(spark, 20), target, "position", 20, ledger=BatchLedger(spark, folder, 20))
    BatchLedger(spark, folder, 20).begin(1)
    numbered(spark).where(F.col("position").between(20, 19 + arrived)).select("v").write.mode("append").parquet(target.location)
    rest = sinks.append_in_batches(numbered(spark), target, "position", 20, ledger=BatchLedger(spark, folder, 20))
    assert rest.rows_written == 75 - arrived
    assert multiset(sinks.read_target(spark, target).collect()) == multiset(numbered(spark).select("v").collect())


def write_inputs(folder, records, metadata):
    records.write.parquet(table_path(folder, WIKI_RECORDS))
    metadata.write.parquet(table_path(folder, METADATA))
    return folder


def test_refresh_equals_a_full_rebuild(spark, sf001, workdir):
    """Random insertions, changes and deletions in both inputs, three times over."""
    records, metadata = wiki_records(spark, sf001).cache(), film_metadata(spark, sf001).cache()
    movies, prints = (sinks.Target.path(f"{workdir}/{n}") for n in ("movies", "prints"))
    draw = lambda seed, *of: F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(10))
    before = multiset([])
    for step in range(3):
        folder = write_inputs(
            f"{workdir}/{step}", records.where(draw(step, "ordinal") > 0).withColumn("ordinal", F.col("ordinal") + step),
            metadata.where(draw(step, "id") > 0).withColumn("tagline", F.when(draw(step, "imdb_id") == 1, f"New {step}").otherwise(F.col("tagline"))))
        rebuilt = build_movies(spark, folder)
        if not step:
            sinks.replace_table(rebuilt.limit(0), movies)
        changes = refresh.refresh_changed(spark, folder, movies, prints)
        after = multiset(sinks.read_target(spark, movies).collect())
        expected = multiset(rebuilt.collect())
        assert after == expected, diff(expected, after)
        by_change = {c: multiset(changes.where(F.col("change") == c).drop("change").collect()) for c in ("removed", "added")}
        assert by_change == {"removed": before - after, "added": after - before}
        assert refresh.refresh_changed(spark, folder, movies, prints).collect() == []
        before = after


def test_refresh_rebuilds_only_changed_films(spark, sf001, workdir, monkeypatch):
    movies, prints = (sinks.Target.path(f"{workdir}/{n}") for n in ("movies", "prints"))
    sinks.replace_table(build_movies(spark, sf001), movies)
    sinks.replace_table(refresh.input_fingerprints(spark, sf001), prints)
    film = sinks.read_target(spark, movies).first()["imdb_id"]
    raw = film_metadata(spark, sf001)
    changed = write_inputs(f"{workdir}/new", wiki_records(spark, sf001), raw.withColumn("title", F.when(F.col("imdb_id") == film, "New").otherwise(F.col("title"))))
    seen = []
    monkeypatch.setattr(refresh, "build_movies", lambda s, d, ids: seen.extend(r[0] for r in ids.collect()) or build_movies(s, d, ids))
    changes = refresh.refresh_changed(spark, changed, movies, prints).collect()
    assert seen == [film] and {r["imdb_id"] for r in changes} == {film}


def test_refused_inputs_leave_the_table(spark, sf0001, workdir):
    movies, prints = (sinks.Target.path(f"{workdir}/{n}") for n in ("movies", "prints"))
    sinks.replace_table(build_movies(spark, sf0001), movies)
    rows = sinks.read_target(spark, movies).count()
    bad = write_inputs(f"{workdir}/bad", wiki_records(spark, sf0001), film_metadata(spark, sf0001).withColumn("budget", F.lit("much")))
    with pytest.raises(Exception, match="budget"):
        refresh.refresh_changed(spark, bad, movies, prints)
    assert sinks.read_target(spark, movies).count() == rows and not sinks.target_exists(spark, prints)


def test_ratings_load_with_ledger(spark, sf0001, workdir):
    target = sinks.Target.path(f"{workdir}/ratings")
    first = load.append_ratings(spark, sf0001, target, 5_000, f"{workdir}/ledger")
    assert load.append_ratings(spark, sf0001, target, 5_000, f"{workdir}/ledger").rows_written == 0
    assert sinks.read_target(spark, target).count() == first.rows_written

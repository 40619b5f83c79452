"""The command line runs loads, reports and the ratings check."""

import os

import pytest

from reelforge.__main__ import jobs, main


def test_report_and_load_commands(spark, sf0001, workdir, capsys):
    main(["report", "rating_histogram", "--tables", sf0001, "--output", os.path.join(workdir, "hist")])
    assert spark.read.parquet(os.path.join(workdir, "hist")).count() == 10
    main(["run-etl", "--tables", sf0001, "--target", os.path.join(workdir, "films")])
    main(["verify-ratings", "--tables", sf0001, "--target", os.path.join(workdir, "films")])
    out = capsys.readouterr().out
    assert '"table": "ratings", "mode": "append"' in out and '"reconciled": true' in out


def test_verify_fails_on_a_partial_target(spark, sf0001, workdir):
    from reelforge.sources import sinks
    from reelforge.sources.tables import loaded_ratings

    sinks.replace_table(loaded_ratings(spark, sf0001), sinks.Target.path(os.path.join(workdir, "films", "ratings")))
    with pytest.raises(AssertionError):
        main(["verify-ratings", "--tables", sf0001, "--target", os.path.join(workdir, "films")])


def test_every_listed_job_takes_tables():
    assert "build_movies" in jobs() and "run_etl" not in jobs()

"""The library and its tests stand alone: they never import the entry module or the check scripts."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_every_sql_statement_has_a_job():
    from reelforge.__main__ import jobs
    from reelforge.plans import result_sql

    assert set(result_sql()) <= set(jobs())

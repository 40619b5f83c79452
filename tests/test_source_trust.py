import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from reelforge.operators import trust
from reelforge.plans import source_trust
from reelforge.plans.movies import join_wiki_metadata
from tests.conftest import tables_root


def planted(spark, wrong_left, wrong_right, n=4000, seed=5):
    """Made-up running times and dates of two sources with known truth: wrong ones are unknown (0), in seconds, or only exact to the year."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        minutes = float(round(min(max(draw.gauss(105, 18), 62), 179)))
        day = datetime.date(1980, 1, 2) + datetime.timedelta(draw.randrange(14000))
        left, right = minutes, minutes
        left_day, right_day = day, day
        if draw.random() < wrong_left:
            left, left_day = draw.choice([0.0, minutes * 60]), day.replace(month=1, day=1)
        if draw.random() < wrong_right:
            right, right_day = draw.choice([0.0, minutes * 60, minutes / 60]), day.replace(month=1, day=1)
        rows.append((i, minutes, left, right, day, left_day, right_day))
    return spark.createDataFrame(rows, "id int, truth double, a double, b double, day date, a_day date, b_day date")


FIELDS = [("minutes", "a", "b"), ("day", "a_day", "b_day")]


def test_learned_trust_beats_a_fixed_preference(spark):
    for wrong_left, wrong_right in ((0.05, 0.3), (0.3, 0.05), (0.2, 0.2)):
        rows = planted(spark, wrong_left, wrong_right)
        learned = trust.learn_trust(rows, FIELDS)
        for (name, a, b), truth in zip(FIELDS, ("truth", "day")):
            value = F.when(trust.takes_left(rows, a, b, learned[name]), F.col(a)).otherwise(F.col(b))
            settled, left, right, possible = rows.select(
                F.avg((value == F.col(truth)).cast("int")), F.avg((F.col(a) == F.col(truth)).cast("int")), F.avg((F.col(b) == F.col(truth)).cast("int")),
                F.avg(((F.col(a) == F.col(truth)) | (F.col(b) == F.col(truth))).cast("int"))).first()
            assert settled > max(left, right) + 0.03
            assert settled > possible - 0.01
        found = learned["minutes"]
        assert (found.left_right > found.disagree / 2) == (wrong_left < wrong_right) or wrong_left == wrong_right


def test_no_rows_and_no_agreement(spark):
    rows = spark.createDataFrame([(None, 1.0, None, None), (2.0, None, None, None), (float("nan"), -1.0, None, None)], "a double, b double, a_day date, b_day date")
    learned = trust.learn_trust(rows.limit(0), FIELDS)
    assert learned["minutes"].agree == learned["minutes"].disagree == 0
    assert [r[0] for r in rows.select(trust.takes_left(rows, "a", "b", learned["minutes"])).collect()] == [False, True, False]
    assert trust.learn_trust(rows, FIELDS)["minutes"].disagree == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_cover_all_pairs(spark, folder):
    tables_dir = os.path.join(tables_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    pairs = {(r["ordinal"], r["kaggle_id"]): r for r in join_wiki_metadata(spark, tables_dir).collect()}
    report = {r["field"]: r for r in source_trust.learn_source_trust(spark, tables_dir).collect()}
    rows = source_trust.settle_source_values(spark, tables_dir).collect()
    assert {(r["ordinal"], r["kaggle_id"]) for r in rows} == set(pairs)
    for name, wiki, metadata in source_trust.FIELDS:
        stated = [r for r in join_wiki_metadata(spark, tables_dir).where(f"{wiki} IS NOT NULL AND {metadata} IS NOT NULL").collect()]
        assert report[name]["agree"] + report[name]["disagree"] == len(stated)
        for r in rows:
            column = {"wiki": wiki, "metadata": metadata}.get(r[f"{name}_from"])
            assert r[name] is None if column is None else r[name] is not None

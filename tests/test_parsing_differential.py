"""Money, date and running-time parsing against the plain-Python versions on random text.

The strings are generated from a seeded random mix of the characters and
words the patterns care about (digits, separators, dashes, no-break spaces,
month names, unit words, citation markers), so they hit edge cases that
hand-written examples miss.
"""

import random

from pyspark.sql import functions as F

from reelforge.functions import normalize as N
from tests import brute_force as B

PIECES = [
    "$", "$", "US$", "\u2009", "\t", "\u00a0", "£", " ", " ", " ", ",", ".", "-", "–", "—", "[3]", "[12] ", "(", ")",
    "million", "Million", "millon", "billion", "Billion", "bn", "m", "h", "hour", "hours", "hr", "min",
    "minutes", "Minutes", "January", "February", "July", "july", "December", "May",
    "TBA", "a", "re-release", "est.",
]


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 8)):
            if rng.random() < 0.45:
                parts.append(str(rng.choice([rng.randint(0, 9), rng.randint(10, 99), rng.randint(100, 999),
                                             rng.randint(1000, 9999), rng.randint(1900, 2030)])))
            else:
                parts.append(rng.choice(PIECES))
        out.append("".join(parts))
    return out


def close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_money_matches_plain_python(spark):
    texts = random_texts(1, 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        "t",
        N.parse_money(N.prepare_box_office(F.col("t"))).alias("box"),
        N.parse_money(N.prepare_budget(F.col("t"))).alias("budget"),
    ).collect()
    bad = [(r["t"], r["box"], B.money(B.prep_box(r["t"]))) for r in out if not close(r["box"], B.money(B.prep_box(r["t"])))]
    bad += [(r["t"], r["budget"], B.money(B.prep_budget(r["t"]))) for r in out
            if not close(r["budget"], B.money(B.prep_budget(r["t"])))]
    assert not bad, bad[:10]


def test_dates_match_plain_python(spark):
    texts = random_texts(2, 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", N.parse_date(F.col("t")).alias("d")).collect()
    bad = [(r["t"], r["d"], B.date(r["t"])) for r in out if r["d"] != B.date(r["t"])]
    assert not bad, bad[:10]


def test_running_times_match_plain_python(spark):
    texts = random_texts(3, 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", N.parse_duration_minutes(F.col("t")).alias("m")).collect()
    bad = [(r["t"], r["m"], B.minutes(r["t"])) for r in out if not close(r["m"], B.minutes(r["t"]))]
    assert not bad, bad[:10]

"""Learn which of two sources is right where they disagree.

Two sources alone cannot outvote each other, but values on which they agree
show what true values look like.  Every value is reduced to its form (the size
of a number, how exact a date is, the case of a text).  Forms that are common
among agreed values speak for a claim; forms that a source shows mainly where it
loses, such as a 0 for "unknown", speak against it.  Expectation maximisation
alternates between judging the disputed pairs and learning the forms again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType

ROUNDS = 200
SETTLED = 1e-9
# Numbers this close to each other, as a share of the larger one, are one value stated more or less exactly.
TOLERANCE = 0.1


@dataclass
class Trust:
    """What was learned about one field: pair counts, and how much each form speaks for a source's claim (log odds)."""

    agree: int
    disagree: int
    left_right: float  # disputed pairs in which the left source is expected to be right
    prior: float
    left: dict[str, float]
    right: dict[str, float]


def form(value: Column, data_type: DataType) -> Column:
    """The form of a value: at most some hundred different ones per type."""
    if isinstance(data_type, NumericType):
        number = value.cast("double")
        size = F.least(F.greatest(F.floor(2 * F.log2(number)), F.lit(-20)), F.lit(100))
        return F.when(F.isnan(number), "no number").when(number == 0, "zero").when(number < 0, "negative").otherwise(size.cast("string"))
    if isinstance(data_type, DateType):
        exact = F.when(F.dayofmonth(value) > 1, "day").when(F.month(value) > 1, "month").otherwise("year")
        return F.concat_ws(" ", exact, F.least(F.greatest(F.floor(F.year(value) / 10), F.lit(180)), F.lit(210)))
    text = value.cast("string")
    return F.when(F.trim(text) == "", "blank").when(F.lower(text) == F.upper(text), "no letters").when(
        text == F.upper(text), "capitals").when(text == F.lower(text), "small letters").otherwise("mixed")


def agreement(df: DataFrame, left: str, right: str, tolerance: float = TOLERANCE) -> Column:
    """Whether two columns state the same value; null if either states none."""
    a, b = F.col(left), F.col(right)
    if isinstance(df.schema[left].dataType, NumericType):
        return (a == b) | (F.abs(a - b) < tolerance * F.greatest(F.abs(a), F.abs(b)))
    return a == b


def _fit(agreed: Counter, disputed: dict[tuple[str, str], int]) -> Trust:
    forms = {*agreed, *(f for pair in disputed for f in pair)}
    total = sum(disputed.values())
    # Before the first judgement every disputed claim may be the wrong one.
    wins = dict.fromkeys(disputed, 0.5)
    prior = 0.0
    left = right = {}
    for _ in range(ROUNDS):
        true, wrong_left, wrong_right = Counter(agreed), Counter(), Counter()
        for (a, b), n in disputed.items():
            won = wins[a, b] * n
            true[a] += won
            wrong_right[b] += won
            true[b] += n - won
            wrong_left[a] += n - won

        def share(counts: Counter, name: str) -> float:
            return math.log((counts[name] + 1) / (sum(counts.values()) + len(forms)))

        left = {f: share(true, f) - share(wrong_left, f) for f in forms}
        right = {f: share(true, f) - share(wrong_right, f) for f in forms}
        won = sum(wins[pair] * n for pair, n in disputed.items())
        prior = math.log((won + 1) / (total - won + 1))
        judged = {(a, b): 1 / (1 + math.exp(right[b] - left[a] - prior)) for a, b in disputed}
        moved = max((abs(judged[pair] - wins[pair]) for pair in disputed), default=0.0)
        wins = judged
        if moved < SETTLED:
            break
    return Trust(sum(agreed.values()), total, sum(wins[pair] * n for pair, n in disputed.items()), prior, left, right)


def learn_trust(df: DataFrame, fields: Sequence[tuple[str, str, str]], tolerance: float = TOLERANCE) -> dict[str, Trust]:
    """Learn from all rows, per ``(field, left column, right column)``, when to believe which source.

    Rows in which either source states nothing are no evidence.  One pass
    counts pairs of forms; only these counts, whose number does not grow with
    the rows, reach the Spark driver.
    """
    claims = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), form(F.col(a), df.schema[a].dataType).alias("left"),
                 form(F.col(b), df.schema[b].dataType).alias("right"), agreement(df, a, b, tolerance).alias("agree"))
        for name, a, b in fields])).alias("claim")
    counts = df.select(claims).select("claim.*").where("agree IS NOT NULL").groupBy("field", "left", "right", "agree").count().collect()
    learned = {}
    for name, _, _ in fields:
        agreed, disputed = Counter(), {}
        for r in sorted(r for r in counts if r["field"] == name):
            if r["agree"]:
                agreed[r["right"]] += r["count"]
            else:
                disputed[r["left"], r["right"]] = r["count"]
        learned[name] = _fit(agreed, disputed)
    return learned


def left_is_right(df: DataFrame, left: str, right: str, trust: Trust) -> Column:
    """The probability that the left source is right, for rows in which the two disagree."""
    def weight(column: str, weights: dict[str, float]) -> Column:
        known = F.create_map(*[F.lit(x) for pair in sorted(weights.items()) for x in pair]) if weights else F.create_map().cast("map<string,double>")
        return F.coalesce(F.try_element_at(known, form(F.col(column), df.schema[column].dataType)), F.lit(0.0))

    return 1 / (1 + F.exp(weight(right, trust.right) - weight(left, trust.left) - F.lit(trust.prior)))


def takes_left(df: DataFrame, left: str, right: str, trust: Trust, tolerance: float = TOLERANCE) -> Column:
    """Whether to take the left source's value: the right one stands unless it is null or probably wrong."""
    disputed = F.coalesce(~agreement(df, left, right, tolerance), F.lit(False))
    return F.when(disputed, left_is_right(df, left, right, trust) > 0.5).otherwise(F.col(right).isNull() & F.col(left).isNotNull())

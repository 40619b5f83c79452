"""Conversation repair against a plain version that follows the grammar turn by turn.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

from pyspark.sql import functions as F

from reelforge.llm import dialogues

SPACE = " \t\n\v\f\r"
TURNS = "conv_id long, turn long, role string, text string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        left = text.strip(SPACE)
        found.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost and edits, the alphabetically first of the cheapest, over all ways through the grammar."""
    found = faults(rows)

    @lru_cache(None)
    def best(i, state, inserts):
        ways = [(0, "")] if i == len(rows) and state in ("", "a") else []
        if inserts < 3:
            for initial in "ua":
                if (state, initial) in NEXT:
                    cost, edits = best(i, initial, inserts + 1)
                    ways.append((cost + 2, "I" + edits))
        if i < len(rows):
            cost, edits = best(i + 1, state, 0)
            ways.append((cost + 3, "D" + edits))
            if found[i] not in ("blank", "duplicate"):
                own = found[i] == "truncated"
                for initial in "sua":
                    if (state, initial) in NEXT:
                        cost, edits = best(i + 1, initial, 0)
                        if rows[i][0][:1] == initial:
                            ways.append((cost + own, "K" + edits))
                        if initial != "s":
                            ways.append((cost + 2 + own, "R" + edits))
        return min(ways, default=(10**9, ""))

    for i in range(len(rows), 0, -1):  # from the end, so that no call goes deep
        for state in ("", "s", "u", "a"):
            best(i, state, 0)
    return best(0, "", 0)


def repaired(rows, edits):
    out, rest, state = [], iter(rows), ""
    for e in edits:
        new = "assistant" if state == "u" else "user"
        role, text = (new, "") if e == "I" else next(rest)
        if e != "D":
            out.append((new if e == "R" else role, text))
            state = out[-1][0][0]
    return "\n".join(f"{r}:{t}" for r, t in out)


def plain_report(rows):
    """Expected report of one conversation from its (turn, role, text) rows in order."""
    pairs = [(r or "", t or "") for _, r, t in rows]
    found, numbers = faults(pairs), [n for n, _, _ in rows if n is not None]
    cost, edits = cheapest(tuple(pairs))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[found.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, edits, hashlib.sha256(repaired(pairs, edits).encode()).hexdigest())


def assert_reports(spark, rows):
    turns = spark.createDataFrame(rows, TURNS)
    by_conv = defaultdict(list)
    for conv, *turn in rows:
        by_conv[conv].append(tuple(turn))
    actual = {r[0]: tuple(r[1:]) for r in dialogues.repair_report(turns, turns).collect()}
    assert actual.keys() == by_conv.keys()
    for conv, own in by_conv.items():
        assert actual[conv] == plain_report(own), own


def random_turns(draw, conv, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    for turn in range(n):
        role = ("user", "assistant")[turn % 2] if draw.random() < 0.7 else draw.choice(roles)
        yield conv, turn * draw.choice([1, 1, 1, 2]) if turn == n - 1 else turn, role, draw.choice(["Yes.", "", " \n", "no", "Why? ", f"Turn {turn}.", f"cut {turn}", f"Ok {turn}!"])


def test_random_conversations(spark):
    draw = random.Random(5)
    assert_reports(spark, [t for conv in range(300) for t in random_turns(draw, conv, draw.randrange(1, 9))])


def test_conversation_over_many_blocks(spark):
    draw = random.Random(6)
    rows = [t for conv in range(4) for t in random_turns(draw, conv, 300)]
    assert_reports(spark, rows)


def test_repaired_turns_follow_the_edits(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Still there?"), (1, 2, "tool", "Yes."), (1, 3, "user", "")], TURNS)
    audited = dialogues.audits(turns)
    assert (audited.first()["cost"], audited.first()["audit"]) == (7, "KIKRD")
    rows = dialogues.repaired_turns(turns, audited).collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, 0, "user", "Hi."), (1, 1, None, "assistant", ""), (1, 2, 1, "user", "Still there?"), (1, 3, 2, "assistant", "Yes.")]


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (5, None, "assistant", "Hello."), (5, 0, "user", "Hi."),
            (6, 1, "user", "Same."), (6, 1, "user", "Same."), (7, -4, "übung", "\U0001f600"), (8, 2, "system", "Be kind.")]
    assert_reports(spark, rows)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(9,)], "conv_id long")
    empty = dialogues.repair_report(turns.where("false"), ids).collect()
    assert [tuple(r) for r in empty] == [(9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
    extra = turns.withColumns({"key": F.lit(1), "edits": F.lit("x"), "blank": F.lit(True)})
    assert dialogues.repair_report(extra, turns).count() == 5

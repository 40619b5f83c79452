"""All addresses, cards and numbers here are made up for the tests."""

import re

from pyspark.sql import functions as F

from reelforge.llm import personal_data
from tests.llm.odd_rows import no_documents, odd_documents

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), i, m.end()) for i, (k, p) in enumerate(PLAIN_PATTERNS.items()) for m in re.finditer(p, text) if accepted(k, m[0]))


def test_spans_match_a_plain_scan(spark):
    import random

    draw = random.Random(6)
    parts = ["a@b.c", "x_y@", "@", ".", "1.2.3.4", "256", "4111 1111 1111 1111", "+1 (262) 555-3752", "é", "😀", " ", "-", "7", "00255", "4111111111111111", "b.co"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 14))) for _ in range(400)] + ["1" * 3000 + "a" * 3000 + "@" + "b." * 2000 + "c"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data.pattern_spans(F.col("text")).alias("s")).collect()
    for r in found:
        assert [(s["start"], s["kind"], s["end"]) for s in r["s"]] == plain_spans(r["text"]), r["text"]


def test_terms_that_give_an_entity_away(spark):
    rows = [(i, f"number {i}: Waldemar writes from w.k@mail.example as note {i * 7}") for i in range(8)]
    rows += [(100 + i, f"a note that writes as from somewhere else, number {i}") for i in range(60)]
    rows.append((200, "Waldemar was here"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert clean[0] == "number 0: <TERM> writes from <EMAIL> as note 0" or clean[0] == "number 0:  writes from <EMAIL> as note 0"
    assert "Waldemar" not in clean[200]
    assert all(clean[100 + i] == f"a note that writes as from somewhere else, number {i}" for i in range(60))


def test_odd_documents(spark):
    docs = odd_documents(spark)
    clean = personal_data.sanitise(docs)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))  # nothing to find, nothing changed
    assert personal_data.find_personal_data(no_documents(spark)).collect() == []

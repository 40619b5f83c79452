from collections import defaultdict

from reelforge.llm import mixing
from tests.llm.odd_rows import no_documents, odd_documents


def filled(sizes, weights, epochs):
    """Targets by clamping and sharing again, source by source."""
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > epochs * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in free}
        for s in full:
            targets[s] = epochs * sizes[s]
            left -= targets[s]
        free -= full
    return targets


def test_targets_and_taken_words(spark):
    sizes = {"a": 900, "b": 50, "c": 40, "d": 300, "é": 10}
    docs = [(i, " ".join(["w"] * 5), s) for s, n in sizes.items() for i in range(n // 5)]
    docs = [(i, text, source) for i, (_, text, source) in enumerate(docs)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix(table).collect()
    expected = filled(sizes, dict(zip(sorted(sizes), [1, 2, 3, 1, 2])), 3)
    source = {i: s for i, _, s in docs}
    taken = defaultdict(int)
    for r in rows:
        assert abs(r["target"] - expected[source[r["doc_id"]]]) < 1e-6
        assert r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - expected[s]) <= 5 for s in sizes)
    assert sorted(rows) == sorted(mixing.mix(table).collect())
    copies = mixing.mixed_rows(table)
    assert copies.columns == table.columns
    assert copies.count() == sum(r["repeats"] for r in rows)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["size"] == 0 for r in rows if r["doc_id"] in (3, 4, 5))
    assert mixing.mixed_rows(docs).columns == docs.columns
    assert mixing.mix(no_documents(spark)).collect() == []

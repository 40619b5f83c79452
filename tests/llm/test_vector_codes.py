import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from reelforge.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, ints string, code int"


def plain_compress(rows):
    """The codes in plain Python: every part is compared with every entry."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = sorted(kept)[:16]
    books = [[cut(v)[p] for _, v, _ in first] for p in range(8)]
    choose = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(choose(cut(v)[p], book), []).append(cut(v)[p])
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    coded, sums = [], {}
    for i, v, label in kept:
        codes = [choose(part, book) for part, book in zip(cut(v), books)]
        error = sum(distance(part, book[e]) for part, book, e in zip(cut(v), books, codes))
        coded.append((i, "".join(f"{e:02x}" for e in codes), error, label))
        sums[label] = sums.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, sums[label], digest) for i, code, error, label in coded)


def random_vectors(n, seed=1):
    draw = random.Random(seed)
    near = lambda x: float(np.float32(x))
    rows = [(i, [near(draw.gauss(i % 5, 0.3)) for _ in range(24)], draw.choice([1, 2, None]), "x", 0) for i in range(n)]
    odd = [(n, None, 1, None, None), (n + 1, [None] * 24, 1, None, None), (n + 2, [math.nan] + [0.0] * 23, 1, None, None),
           (n + 3, [math.inf] + [0.0] * 23, 1, None, None), (n + 4, [-0.00001] * 24, 9, None, None), rows[3], rows[3]]
    return rows + odd


@pytest.mark.parametrize("n", [200, 7])
def test_codes_equal_plain_version(spark, n):
    rows = random_vectors(n)
    found = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert sorted(map(tuple, found)) == plain_compress(rows)


def test_nearest_entry_is_exact():
    draw = np.random.default_rng(2)
    entries = draw.integers(-50, 50, (64, 3))
    entries[9] = entries[4]  # a tie
    points = np.concatenate([draw.integers(-60, 60, (2000, 3)), entries])
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    chosen, least = vector_codes.nearest(points, entries)
    assert (chosen == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_error_is_distance_to_decoded_vector(spark):
    whole = vector_codes.integer_vectors(spark.createDataFrame(random_vectors(60), VECTORS)).cache()
    books = vector_codes.fit_codebooks(whole, parts=4, entries=5, rounds=2)
    ints = {r["vec_id"]: np.array(r["ints"]) for r in whole.collect()}
    for r in vector_codes.encode(whole, books).collect():
        assert ((ints[r["vec_id"]] - vector_codes.decode(r["code"], books)) ** 2).sum() == r["error"]


def test_no_vectors_and_wrong_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([], VECTORS)).collect() == []
    for odd in ([0.0] * 23, [1e9] * 24):
        with pytest.raises((PySparkException, ValueError)):
            vector_codes.compress(spark.createDataFrame(random_vectors(5) + [(99, odd, 1, None, None)], VECTORS)).collect()

import math
import random
import re
from collections import Counter

import numpy as np

from reelforge.llm import search
from tests.llm.odd_rows import no_documents, odd_documents


def brute_force(texts, query, k):
    bags = {i: Counter(re.findall(r"[^\W_]+", (t or "").lower())) for i, t in texts.items()}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    holders = Counter(w for b in bags.values() for w in b)
    hits = []
    for i, bag in bags.items():
        norm = search.K1 * (1 - search.B + search.B * sum(bag.values()) / mean)
        parts = []
        for w in set(re.findall(r"[^\W_]+", (query or "").lower())) & set(bag):
            idf = math.log(1 + (len(bags) - holders[w] + 0.5) / (holders[w] + 0.5))
            parts.append(idf * bag[w] * (search.K1 + 1) / (bag[w] + norm))
        if parts:
            hits.append((-math.fsum(parts), i))
    return [i for _, i in sorted(hits)[:k]]


def test_results_equal_brute_force_over_many_shards(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = {i: " ".join(draw.choices(words, weights, k=draw.randrange(1, 60))) for i in range(900)}
    texts |= {900 + i: texts[5] for i in range(20)}  # ties
    texts = {i: f"{t} everywhere" for i, t in texts.items()} | {955: "everywhere"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {}
    for r in search.search(docs, docs.where("doc_id % 50 = 5"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["doc_id"])
    assert found == {i: brute_force(texts, t, 7) for i, t in texts.items() if i % 50 == 5}


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = search.search(docs, docs).collect()
    asked = {r["query_id"] for r in rows}
    assert 3 not in asked and 5 not in asked and 6 in asked
    assert search.search(no_documents(spark), docs).collect() == []
    assert search.search(docs, no_documents(spark)).collect() == []


def shard_of(texts):
    """The index row of documents given as lists of term numbers."""
    terms = sorted({t for text in texts for t in text})
    rows = [[i for i, text in enumerate(texts) if t in text] for t in terms]
    return {
        "doc_ids": np.arange(len(texts)), "lengths": np.array([len(t) for t in texts], np.int32), "terms": np.array(terms),
        "sizes": np.array([len(r) for r in rows], np.int32), "rows": np.concatenate(rows).astype(np.int32),
        "counts": np.ones(sum(map(len, rows)), np.int32),
    }


def test_blocks_hold_like_documents():
    # Two languages by turns: no block that lacks a query's frequent words has to be looked at for them.
    texts = [[0, 1, 2] if i % 2 else [3, 4, 5] for i in range(20 * search.BLOCK)]
    shard = search.Shard(shard_of(texts), 3.0, np.ones(6))
    assert ((shard.block_max[:3].sum(axis=0) > 0) ^ (shard.block_max[3:].sum(axis=0) > 0)).all()
    (rows, scores), = shard.search([np.array([0, 1])], 10, np.zeros(1))
    assert sorted(shard.ids[rows]) == [i for i in range(len(texts)) if i % 2] and len(set(scores)) == 1

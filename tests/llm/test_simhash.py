import itertools
import random

import pytest

from reelforge.llm import simhash
from reelforge.llm.components import connected_components
from tests.llm.odd_rows import no_documents, odd_documents


@pytest.fixture()
def many_tasks(spark):
    """Small tables stay spread over several tasks, as large ones are."""
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    yield
    spark.conf.unset(coalesce)


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_masks_cover_every_triple_of_bits():
    masks = [m % (1 << 64) for m in simhash.covering_masks(3)]
    for bits in itertools.combinations(range(0, 64), 3):
        changed = sum(1 << b for b in bits)
        assert any(m & changed == 0 for m in masks)


def test_links_connect_all_near_fingerprints(spark):
    draw = random.Random(3)
    prints = set()
    for _ in range(40):  # groups of near copies around random centres
        centre = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 30])):
            prints.add(centre ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4))) % (1 << 64))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "bits long"), 3)
    found = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    expected = brute_components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3)
    assert {n: found.get(n, n) for n in signed} == expected


def test_large_group_of_near_fingerprints_stays_whole(spark, many_tasks):
    """Fingerprints around one centre are all linked, also where buckets are spread over tasks and joined by broadcast."""
    draw = random.Random(5)
    centre = draw.getrandbits(63)
    prints = {centre} | {centre ^ sum(1 << b for b in draw.sample(range(63), 3)) for _ in range(3000)}
    distinct = spark.createDataFrame([(p,) for p in prints], "bits long")
    found = connected_components(simhash.near_links(distinct, 3), "a", "b").collect()
    assert {r["node"] for r in found} == prints
    assert {r["root"] for r in found} == {min(prints)}


def test_near_copies_are_found_within_a_large_group_of_copies(spark, many_tasks):
    """Texts made up for the test: copies of one text, most of them with one word changed."""
    draw = random.Random(6)
    words = [f"w{draw.randrange(10**6)}" for _ in range(1200)]
    texts = [" ".join(words)] * 50
    for n in range(500):
        at = draw.randrange(len(words))
        texts.append(" ".join([*words[:at], f"changed{n}", *words[at + 1 :]]))
    prints = [simhash.fingerprint(t, 3) % (1 << 64) for t in texts]
    root = brute_components(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(root[p], i)
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: first[root[p]] for i, p in enumerate(prints)}
    assert len(set(prints)) > 100 and sum(r["component_id"] == 0 for r in rows) > 400


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r["root"] for r in connected_components(links, "a", "b").collect()} == {0}


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    component = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert component[1] == component[2] == 0  # copies, letter case ignored
    assert component[4] == component[5] == 3  # null and blank texts share fingerprint 0
    assert component[6] == 6
    kept = simhash.drop_near_duplicates(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(ids) == sorted(set(component.values()))


def test_every_group_keeps_a_row_whatever_its_ids(spark):
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in "abcdef"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[4]), (8, texts[5]), (None, texts[5])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == list(zip(texts, [None, None, None, 7, 7, 8], strict=True))


def test_no_documents(spark):
    assert simhash.near_duplicates(no_documents(spark)).collect() == []
    assert simhash.drop_near_duplicates(no_documents(spark)).collect() == []

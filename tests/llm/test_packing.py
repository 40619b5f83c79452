import bisect
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelforge.llm import packing
from tests.llm.odd_rows import no_documents, odd_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR holds no vocabulary")


def check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def best_fit_decreasing(sizes, capacity):
    """Sequences that one-by-one best fit, largest piece first, needs."""
    gaps, opened = [], 0
    for size in sorted(sizes, reverse=True):
        at = bisect.bisect_left(gaps, size)
        opened += at == len(gaps)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        bisect.insort(gaps, gap - size)
    return opened


def test_random_pieces_fill_sequences_without_gaps(spark):
    sizes = np.random.default_rng(1).integers(1, 101, 3000).tolist() + [40] * 1500 + [100] * 5
    pieces = spark.createDataFrame(list(enumerate(sizes)), "item long, length long")
    rows = packing.pack(pieces, 100).join(pieces, "item").collect()
    assert len(rows) == len(sizes)
    used = check_layout(rows, 100)
    assert used <= 1.01 * best_fit_decreasing(sizes, 100)


def test_very_short_pieces_take_few_rounds(spark, monkeypatch):
    sweeps = []
    sweep = packing._sweep
    monkeypatch.setattr(packing, "_sweep", lambda board: sweeps.append(1) or sweep(board))
    pieces = spark.range(100_000).select(F.col("id").alias("item"), F.lit(1).alias("length"))
    rows = packing.pack(pieces, 2048).withColumn("length", F.lit(1)).collect()
    assert len({r["item"] for r in rows}) == len(rows) == 100_000
    assert check_layout(rows, 2048) == -(-100_000 // 2048)
    assert len(sweeps) <= 20


def test_packing_takes_as_few_jobs_for_many_sizes_as_for_one(spark):
    def jobs(sizes, group):
        pieces = spark.createDataFrame(list(enumerate(sizes)), "item long, length long")
        spark.sparkContext.setJobGroup(group, group)
        try:
            rows = packing.pack(pieces, 500).join(pieces, "item").collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(r["item"] for r in rows) == list(range(len(sizes)))
        assert check_layout(rows, 500) == best_fit_decreasing(sizes, 500)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    many = np.random.default_rng(2).integers(1, 200, 5000).tolist()
    assert jobs(many, "many sizes") <= jobs([500] * 50, "one size") + 3


@needs_vocabulary
def test_odd_documents_keep_every_token(spark):
    from tokenizers import Tokenizer

    docs = odd_documents(spark)
    packed = packing.pack_documents(docs, VOCABULARY, 256, keep_ids=True).cache()
    rows = packed.collect()
    check_layout(rows, 256)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            expected.append((str(r["doc_id"]), piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(expected)
    whole = packing.sequences(packed).select(F.sum(F.size("token_ids"))).first()[0]
    assert whole == sum(r["length"] for r in rows)


@needs_vocabulary
def test_no_documents_give_no_sequences(spark):
    assert packing.pack_documents(no_documents(spark), VOCABULARY).collect() == []

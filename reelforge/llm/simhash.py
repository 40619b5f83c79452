"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are compared by covering locality-sensitive hashing.  Every bit
position gets a non-zero vector of ``distance + 1`` binary digits, and every
non-zero vector ``v`` of that length gives one table, keyed by the fingerprint
bits whose vector has an odd product with ``v``.  Any ``distance`` positions
leave some ``v`` that is orthogonal to all of them, so two fingerprints that
differ in at most ``distance`` bits agree on the whole key of some table: no
pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.components import connected_components
from reelforge.llm.tables import read_documents, stored

BITS = 64
SEED = 42
# Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    Letters A-Z count as lower case; a word is a run of anything but ASCII
    white space.  A bit is 1 if it is set in over half of the XXH64 hashes of
    all shingles, repeats included.  A text of fewer words is one shingle; a
    text without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        counts += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and its ``bits`` (the fingerprint as a signed number), one row per input row."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        digest, f"doc_id {id_type}, bits long"
    )


def covering_masks(distance: int) -> list[int]:
    """Key masks, as signed numbers, one of which spares any ``distance`` bit positions."""
    vectors = (1 << (distance + 1)) - 1
    of_bit = [i % vectors + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _spanning_links(bits: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that connect exactly what the links within ``distance`` connect, at most one per fingerprint.

    Grows one component at a time: each member is compared once with what is
    still unreached, so memory stays in proportion to the bucket.
    """
    a, b = [], []
    rest = bits.view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                reached = rest[near]
                a += [int(at.view(np.int64))] * len(reached)
                b += reached.view(np.int64).tolist()
                front += list(reached)
                rest = rest[~near]
    return a, b


def _link_buckets(distance: int):
    """Links inside buckets, each given as one row with all its fingerprints."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for bucket in batch.column(0):
                more = _spanning_links(bucket.values.to_numpy(), distance)
                a += more[0]
                b += more[1]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return link


def near_links(distinct: DataFrame, distance: int, bits: str = "bits") -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs within ``distance`` bits.

    Buckets with one fingerprint, nearly all of them, end in the aggregation;
    those with two are compared there.  Only fuller buckets are gathered, and
    a group of near copies yields a spanning tree, not its pairs.
    """
    keys = distinct.select(
        F.posexplode(F.array(*[F.col(bits).bitwiseAND(F.lit(m).cast("long")) for m in covering_masks(distance)])).alias("mask", "key"),
        F.col(bits).alias("bits"))
    filled = stored(
        keys.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b"))
        .where(F.col("n") > 1).where((F.col("n") > 2) | (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)))
    two = filled.where(F.col("n") == 2).select("a", "b")
    fuller = keys.join(filled.where(F.col("n") > 2).select("mask", "key"), ["mask", "key"])
    # Only an aggregation makes sure that a bucket stays whole: a repartitioning by the join's keys is dropped
    # as needless, also where the join then turns into a broadcast that leaves rows where they lie.
    buckets = fuller.groupBy("mask", "key").agg(F.collect_list("bits").alias("bits")).select("bits")
    more = buckets.mapInArrow(_link_buckets(distance), "a long, b long")
    return two.unionByName(more)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked at ``distance`` or fewer differing bits.

    Returns per input row ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``: the smallest id that can be reached over links, the
    row's own included.  Texts without words share fingerprint 0 and are linked
    like any others.  A null id never names a group unless the group has no
    other; repeated rows each get their row.
    """
    prints = stored(fingerprints(docs, shingle_words, doc_id, text))
    first = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = stored(connected_components(near_links(first.select("bits"), distance), "a", "b"))
    rooted = first.join(roots, first["bits"] == roots["node"]).select("bits", "first_id", "root")
    merged = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("bits", "component_id")
    groups = first.join(merged, "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest ``doc_id``.

    All columns stay.  Ids need not be unique: rows are told apart by id and
    text, so groups without ids keep one row each, and so do different texts
    under one id.  Of rows that repeat the kept id and text, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    grouped = near_duplicates(docs.select(key.alias("key"), "text"), shingle_words, distance, doc_id="key")
    kept = stored(grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                  .groupBy(F.col("doc_id.id").alias("kept_id"), F.col("doc_id.text_hash").alias("kept_hash")).agg(F.count(F.lit(1)).alias("kept_rows")))
    chosen = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"]), "left_semi")
    return chosen if kept.where(F.col("kept_rows") > 1).isEmpty() else chosen.dropDuplicates(["doc_id", "text"])


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_documents(spark, tables_dir), shingle_words=3, distance=3)

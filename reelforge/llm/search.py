"""Exact top-k search by BM25 over an inverted index in shards.

Every shard indexes the documents of one part of the table.  A query first adds
up its rare terms, whose postings are short.  Documents lie in blocks, and a
common term states the most it adds in each block; only blocks whose best sum
plus these maxima can still reach the k-th best score so far have their common
terms looked up, for all queries that ask for the block at once.  Documents
with the same very frequent terms lie together, which keeps these maxima low for
most queries.  Common terms are first added up in single precision; documents that
can be among the best within its error are then scored exactly.  Scores use
statistics of the whole corpus and whole numbers, so the best of all shards are
the exact result, ties included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.llm.tables import read_documents, stored

K1, B = 1.2, 0.75
# Fixed-point steps of a term's inverse document frequency (one at least) and of its saturated frequency:
# as fine as sums over tens of thousands of terms allow in the whole numbers that doubles hold exactly.
IDF_STEPS, TF_STEPS = 1 << 14, 1 << 16
# A shard closes at this many characters or documents.
SHARD_CHARS, SHARD_DOCUMENTS = 24_000_000, 20_000
# Terms in more than this share of a shard's documents are common.
COMMON_SHARE = 1 / 16
BLOCK = 64
# Documents of a shard are ordered by which of this many most frequent terms they hold.
ORDER_TERMS = 16
# Queries sent to the shards at a time, and terms that they may have in all: shards are made ready once for each such block.
QUERIES, QUERY_TERMS = 8_000, 3_000_000
# Queries that a shard scores together.
TOGETHER = 256
WORDS = re.compile(r"[^\W_]+")

SHARD = "doc_ids array<{id}>, lengths array<int>, terms array<long>, sizes array<int>, rows array<int>, counts array<int>"


def _hashes(words: list[str]) -> np.ndarray:
    import xxhash

    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w.encode("utf-8", "surrogatepass")) for w in words), dtype=np.uint64, count=len(words)).view(np.int64)


def query_terms(text: str | None) -> np.ndarray:
    """Hashes of the distinct words (runs of letters and digits, lower case) of a text."""
    return np.unique(_hashes(list(set(WORDS.findall((text or "").lower())))))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard: its documents' ids and lengths, and each term's postings, all terms one after another."""
    id_type = docs.schema[doc_id].dataType

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, ids, lengths, terms, counts, chars = {}, [], [], [], [], 0

        def shard() -> pa.RecordBatch:
            flat = np.concatenate(terms)
            rows = np.repeat(np.arange(len(ids), dtype=np.int32), [len(t) for t in terms])
            hashes = _hashes(list(vocabulary))
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            by_term = np.argsort(place[flat], kind="stable")
            columns = [pa.array(ids, ids_type), pa.array(lengths, pa.int32()), pa.array(hashes[order]), pa.array(np.bincount(place[flat], minlength=len(order)).astype(np.int32)),
                       pa.array(rows[by_term]), pa.array(np.concatenate(counts)[by_term].astype(np.int32))]
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                                              ["doc_ids", "lengths", "terms", "sizes", "rows", "counts"])

        for batch in batches:
            ids_type = batch.column(0).type
            for own_id, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = WORDS.findall((own.as_py() or "").lower())
                found, n = np.unique(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int64, len(words)), return_counts=True)
                ids.append(own_id)
                lengths.append(len(words))
                terms.append(found)
                counts.append(n)
                chars += len(own.as_py() or "")
                if chars >= SHARD_CHARS or len(ids) >= SHARD_DOCUMENTS:
                    yield shard()
                    vocabulary, ids, lengths, terms, counts, chars = {}, [], [], [], [], 0
        if ids:
            yield shard()

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(build, SHARD.format(id=id_type.simpleString()))


class Shard:
    """A shard ready for queries: postings with what they add to a score, common terms as rows of a matrix.

    ``idf`` holds the inverse document frequency of each of the shard's terms, 0 for terms that no query has.
    """

    def __init__(self, row: dict[str, np.ndarray], mean_length: float, idf: np.ndarray):
        self.idf, self.sizes, rows, lengths = idf, row["sizes"], row["rows"], row["lengths"]
        ends = np.cumsum(self.sizes, dtype=np.int64)
        self.starts = ends - self.sizes
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        counts = row["counts"].astype(np.float64)
        gain = np.rint(counts * (K1 + 1) / (counts + norm[rows]) * TF_STEPS)
        n = len(lengths)
        common = np.flatnonzero(self.sizes > max(BLOCK, n * COMMON_SHARE))
        self.common = np.full(len(self.sizes), -1)
        self.common[common] = np.arange(len(common))
        held = np.zeros(n, np.int64)
        for t in common[np.argsort(-self.sizes[common], kind="stable")][:ORDER_TERMS]:
            held *= 2
            held[rows[self.starts[t] : ends[t]]] += 1
        order = np.lexsort((lengths, held))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        self.ids, self.rows = row["doc_ids"][order], place[rows]
        matrix = np.zeros((len(common), -(-n // BLOCK) * BLOCK), np.float32)
        for i, t in enumerate(common):
            at = slice(self.starts[t], ends[t])
            matrix[i, self.rows[at]] = gain[at]
        # Blocks of documents, each document with its common terms; and the most that each term adds in each block.
        self.blocks = np.ascontiguousarray(matrix.reshape(len(common), -(-n // BLOCK), BLOCK).transpose(1, 2, 0))
        self.block_max = np.ascontiguousarray(self.blocks.max(axis=1).T)
        self.worth = gain * np.repeat(idf, self.sizes)
        # Relative error of sums over the common terms in single precision, at most.
        self.error = (len(common) + 4) * 2.0**-23

    def search(self, queries: list[np.ndarray], k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query, rows and scores of documents that can be among its ``k`` best.

        A query is the positions of its terms in this shard; documents below
        its ``least`` may be left out.
        """
        blocks, _, terms = self.blocks.shape
        weights = np.zeros((len(queries), terms), np.float32)
        rare_scores = np.zeros((len(queries), blocks * BLOCK))
        for i, at in enumerate(queries):
            common = self.common[at]
            weights[i, common[common >= 0]] = self.idf[at[common >= 0]]
            rare = at[common < 0]
            sizes = self.sizes[rare]
            postings = np.repeat(self.starts[rare] - (np.cumsum(sizes) - sizes), sizes)
            postings += np.arange(len(postings))
            # "clip" spares a copy; all positions are valid.
            rare_scores[i] = np.bincount(self.rows.take(postings, mode="clip"), self.worth.take(postings, mode="clip"), minlength=blocks * BLOCK)
        scores = rare_scores.astype(np.float32).reshape(len(queries), blocks, BLOCK)
        above = 1 + self.error

        def reached(best: np.ndarray) -> np.ndarray:
            """Scores that k documents reach: the best of k blocks."""
            return np.maximum(least, np.partition(best, -k, axis=1)[:, -k] / above) if blocks >= k else least

        best = scores.max(axis=2).astype(np.float64)
        least = reached(best)
        able = (best + weights @ self.block_max) * above >= least[:, None]
        for b, block in enumerate(self.blocks):
            asking = np.flatnonzero(able[:, b])
            if len(asking):
                scores[asking, b] += weights[asking] @ block.T
        best = scores.max(axis=2).astype(np.float64)
        least = reached(best)
        documents = self.blocks.reshape(blocks * BLOCK, terms)
        for i, low in enumerate(least):
            near = np.flatnonzero(able[i] & (best[i] * above >= low))
            rows = (near[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[(scores[i, near].ravel() * above >= low) & (scores[i, near].ravel() > 0)]
            yield rows, rare_scores[i, rows] + documents[rows].astype(np.float64) @ weights[i].astype(np.float64)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(j)[i].values.to_numpy(zero_copy_only=False) for j, name in enumerate(batch.schema.names)}


def _places(known: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where the sorted terms ``known`` hold terms of ``own``."""
    at = np.searchsorted(known, own)
    own, at = own[at < len(known)], at[at < len(known)]
    return at[known[at] == own]


def _search_block(index: DataFrame, queries: list[tuple], k: int, documents: int, mean_length: float, id_type: str) -> DataFrame:
    """The best documents that each task finds for a bounded block of queries."""
    spark = index.sparkSession
    asked = spark.sparkContext.broadcast(np.unique(np.concatenate([t for _, t in queries])))

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            _, mine, _ = np.intersect1d(shard["terms"], asked.value, assume_unique=True, return_indices=True)
            yield pa.RecordBatch.from_arrays([pa.array(shard["terms"][mine]), pa.array(shard["sizes"][mine].astype(np.int64))], ["term", "n"])

    held = index.select("terms", "sizes").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = held.sort_values("term")
    known, holders = held["term"].to_numpy(), held["n"].to_numpy()
    idf = np.maximum(1, np.rint(np.log(1 + (documents - holders + 0.5) / (holders + 0.5)) * IDF_STEPS))
    own_terms = [_places(known, own) for _, own in queries]
    sent = spark.sparkContext.broadcast((known, idf, own_terms))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pandas as pd

        known, idf, own_terms = sent.value
        found: list[list[tuple]] = [[] for _ in own_terms]
        for row in _shards(batches):
            _, in_known, in_shard = np.intersect1d(known, row["terms"], assume_unique=True, return_indices=True)
            own_idf = np.zeros(len(row["terms"]))
            own_idf[in_shard] = idf[in_known]
            shard = Shard(row, mean_length, own_idf)
            place = np.full(len(known), -1)
            place[in_known] = in_shard
            least = np.array([-hits[k - 1][0] if len(hits) >= k else 0.0 for hits in found])
            hits = (hit for at in range(0, len(own_terms), TOGETHER)
                    for hit in shard.search([held[held >= 0] for held in (place[own] for own in own_terms[at : at + TOGETHER])], k, least[at : at + TOGETHER]))
            for i, (rows, scores) in enumerate(hits):
                if len(rows) > k:  # keep all that tie with the k-th
                    keep = scores >= np.partition(scores, -k)[-k]
                    rows, scores = rows[keep], scores[keep]
                # Ties go to the smaller id, null ids last.
                merged = found[i] + [(-s, d is None or d != d, d) for s, d in zip(scores.tolist(), shard.ids[rows].tolist(), strict=True)]
                found[i] = sorted(merged, key=lambda x: (x[0], x[1], 0 if x[1] else x[2]))[:k]
        rows = [(i, None if null else d, -s / (IDF_STEPS * TF_STEPS)) for i, hits in enumerate(found) for s, null, d in hits]
        table = pd.DataFrame(rows, columns=["query", "doc_id", "score"])
        yield pa.RecordBatch.from_arrays([pa.array(table["query"], pa.int32()), pa.array([r[1] for r in rows], arrow_id), pa.array(table["score"], pa.float64())],
                                         ["query", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_id = to_arrow_type(index.schema["doc_ids"].dataType.elementType)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], f"query int, query_id {id_type}")
    # Each task returns k documents a query: no more tasks than run at once, however many shards there are.
    hits = index.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(best, f"query int, doc_id {id_type}, score double").withColumn("rank", rank).where(F.col("rank") <= k)
    return hits.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")


def _asked(queries: DataFrame) -> DataFrame:
    """``doc_id`` and ``terms`` of every query with words, stored: texts are read where they lie, only terms travel."""

    def to_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([query_terms(t.as_py()) for t in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "terms"])

    id_type = queries.schema["doc_id"].dataType.simpleString()
    return stored(queries.select("doc_id", "text").mapInArrow(to_terms, f"doc_id {id_type}, terms array<long>").where(F.size("terms") > 0))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents by BM25 for every query text.

    ``queries`` and ``docs`` have ``doc_id`` and ``text``.  Returns
    ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  A query is the set
    of its words.  Ties go to the smaller id.  Documents that share no word with
    a query are no results, so queries without words give no row.

    Queries visit the shards in blocks of at most 8,000, fewer if they are
    long, which bounds what the driver holds and sends.
    """
    from functools import reduce

    index = stored(build_index(docs))
    documents, words = index.select(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    results, block, terms = [], [], 0

    def run() -> None:
        if block and documents:
            results.append(stored(_search_block(index, block, k, documents, words / documents, id_type)))
        block.clear()

    for row in _asked(queries).toLocalIterator(prefetchPartitions=True):
        block.append((row["doc_id"], np.array(row["terms"], dtype=np.int64)))
        terms += len(row["terms"])
        if len(block) == QUERIES or terms >= QUERY_TERMS:
            run()
            terms = 0
    run()
    empty = docs.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, doc_id {id_type}, score double")
    return reduce(DataFrame.unionByName, results, empty)


def documents_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50, from all documents."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return search(docs, docs.where(F.col("doc_id") % 50 == 0))

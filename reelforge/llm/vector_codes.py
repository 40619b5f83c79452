"""Compression of embedding vectors to short codes (product quantisation), in whole numbers throughout.

Vectors are scaled to integers and cut into equal parts.  Every part position
has a codebook of a few entries, refined in rounds, and a vector's code names
the nearest entry for each of its parts.

The nearest entry is found by slicing and intersecting bit masks.  For each
dimension the entries' coordinates are sorted, and each place carries the mask
of the entries before it.  The distance to one entry gives a first radius; the
nearest entry cannot be further off in any dimension, so two binary searches a
dimension slice out its candidates, and the masks of all dimensions are
intersected.  Exact distances are only computed to the candidates left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import stored
from reelforge.sources.tables import table_path

SCALE = 4096
# Larger components would overflow 64-bit squared distances.
MAX_COMPONENT = 1 << 15
# One bit of a mask stands for one entry.
MAX_ENTRIES = 64


def integer_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``ints``: each component x as the whole number at or below 4096 x.

    Rows whose vector is null, or holds a null, infinite or undefined
    component, are left out.  Components of 32,768 or more fail the job.
    """
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"vector components must be below {MAX_COMPONENT}")).cast("int")
    scaled = F.transform(embedding, lambda x: F.when(F.abs(x) < MAX_COMPONENT, F.floor(x.cast("double") * SCALE).cast("int")).otherwise(too_large))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), scaled.alias("ints"))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Part by part (first axis), the vectors of a batch as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(flat) % (len(column) * parts) or len(np.unique(np.diff(column.offsets.to_numpy()))) > 1:
        raise ValueError(f"vectors must have equal lengths that {parts} divides")
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of every point; the lower index wins ties."""
    radius = np.ceil(np.sqrt(((points - entries[0]) ** 2).sum(axis=1))).astype(np.int64)
    left = np.full(len(points), np.uint64((1 << len(entries)) - 1))
    for at, own in zip(points.T, entries.T, strict=True):
        order = np.argsort(own)
        before = np.concatenate([[np.uint64(0)], np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64))])
        low = np.searchsorted(own[order], at - radius, side="left")
        high = np.searchsorted(own[order], at + radius, side="right")
        left &= before[high] ^ before[low]
    chosen, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for e, entry in enumerate(entries):
        rows = np.flatnonzero(left >> np.uint64(e) & np.uint64(1))
        distance = ((points[rows] - entry) ** 2).sum(axis=1)
        closer = distance < least[rows]
        chosen[rows[closer]], least[rows[closer]] = e, distance[closer]
    return chosen, least


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """Codebooks of the parts of the vectors with the smallest ids, one a part position; none without vectors."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "ints").limit(entries).select("ints").collect()
    return _matrix(pa.array([r["ints"] for r in first], pa.list_(pa.int32())), parts) if first else None


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay.

    Every task sums its own parts, so only one row per entry and task is
    shuffled, and the new codebooks are all that reaches the driver.
    """
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if len(batch):
                for part, points in enumerate(_matrix(batch.column(0), parts)):
                    chosen, _ = nearest(points, books[part])
                    np.add.at(totals[part], chosen, points)
                    counts[part] += np.bincount(chosen, minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(totals.reshape(-1, width)[used]), pa.list_(pa.int64()))],
            ["entry", "n", "totals"])

    found = vectors.select("ints").mapInArrow(sums, "entry long, n long, totals array<long>")
    rows = found.select("entry", "n", F.posexplode("totals").alias("place", "total")).groupBy("entry", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    new = books.reshape(-1, width).copy()
    for row in rows:
        new[row["entry"], row["place"]] = int(row["total"]) // row["n"]
    return new.reshape(books.shape)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Codebooks (part position, entry, component) learned from all of ``integer_vectors``."""
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MAX_ENTRIES} entries")
    books = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if books is not None else 0):
        books = refined(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits a part) and ``error`` (squared distance to what the code stands for)."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [nearest(points, book) for points, book in zip(_matrix(batch.column(2), len(books)), books, strict=True)]
                codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(least for _, least in found))],
                    ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "ints").mapInArrow(
        assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The integer vector that a code stands for."""
    return np.concatenate([book[e] for book, e in zip(books, bytes.fromhex(code), strict=True)])


def codebooks_digest(books: np.ndarray | None) -> str:
    """SHA-256 of all components in decimal, joined with commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all sound vectors, with their error, the error summed over equal labels, and the codebooks' digest.

    Rows without a label share one sum.  Repeated rows are coded alike, each on
    its own row; only ``vec_id``, ``embedding`` and ``label`` are read.
    """
    whole = stored(integer_vectors(vectors))
    books = fit_codebooks(whole)
    coded = whole.selectExpr("vec_id", "label", "'' AS code", "0L AS error") if books is None else stored(encode(whole, books))
    # Stored, so that the join can split a label that very many vectors share.
    sums = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(sums, coded["label"].eqNullSafe(sums["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def embeddings_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table: 8 parts, 16 entries each, 6 rounds."""
    return compress(spark.read.parquet(table_path(tables_dir, "embeddings")))

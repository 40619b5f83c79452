"""Language identification by nearest centroid over letter n-grams.

A text is a vector of hashed letter n-grams weighted by TF-IDF and scaled to
length one.  Each language is described by several centroids, found by
clustering a bounded sample of its labelled texts; a text takes the language of
the centroid with the largest cosine.  It is rejected if even that one is far
by the measure of the language's own texts of about the same length: all texts
in one script share letters, and short texts lie farther from any centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import held_out, read_documents, small, stored

FEATURES = 1 << 14
NGRAMS = (1, 2, 3)
UNKNOWN = "und"
# Labelled texts per language that the centroids are fitted on, about; the document frequencies use all.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 4
# Texts with a smaller cosine to every centroid are rejected, whatever their length.
MIN_SIMILARITY = 0.05
# A text is rejected below this share of the cosine that all but 1% of its language's labelled texts reach.
MARGIN, LOWEST = 0.75, 0.01
# Labelled texts of about one length that are enough to judge others of that length by.
ENOUGH = 30
# Lengths, in letter n-grams, are told apart by their power of two.
LENGTHS = 48
BLOCK = 1 << 20

_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0][codes]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of a text's hashed letter n-grams; None if it has no letter.

    Letters count as lower case, and every run of other characters as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _is_letter(codes)
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate([[32], codes[keep], [32]]).astype(np.uint32)
    counts = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(codes), BLOCK):
        part = codes[at : at + BLOCK + max(NGRAMS) - 1]
        for n in NGRAMS:
            h = np.full(max(0, min(BLOCK, len(part) - n + 1)), n, dtype=np.uint32)
            for i in range(n):
                h = (h ^ part[i : i + len(h)]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            counts += np.bincount(h % FEATURES, minlength=FEATURES)
    return counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return (v / max(np.linalg.norm(v), 1e-12)).astype(np.float32)


def _length(counts: np.ndarray) -> int:
    return min(LENGTHS, int(counts.sum()).bit_length()) - 1


@dataclass(frozen=True)
class LanguageModel:
    """``idf`` per feature, and unit ``centroids`` with the language of each and its least cosine per length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def predict(self, text: str | None, min_similarity: float = MIN_SIMILARITY) -> tuple[str, float, bool]:
        """The nearest centroid's language, its cosine from 0 to 1, and whether that is too far; ``und`` and 0 without letters."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ _vector(counts, self.idf)
        best = int(np.argmax(cosines))
        cosine = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], cosine, cosine < max(min_similarity, self.limits[best, _length(counts)])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, texts = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                seen += counts > 0
                texts += 1
    if texts:
        feature = np.append(np.flatnonzero(seen), -1)  # feature -1 counts the texts
        yield pa.RecordBatch.from_arrays([pa.array(feature, pa.int64()), pa.array(np.append(seen[feature[:-1]], texts))], ["feature", "texts"])


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from well separated starts; fewer centroids if fewer vectors differ."""
    centroids = vectors[:1]
    while len(centroids) < k:
        nearest = (vectors @ centroids.T).max(axis=1)
        if nearest.min() > 1 - 1e-6:
            break
        centroids = np.vstack([centroids, vectors[np.argmin(nearest)]])
    for _ in range(rounds):
        member = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[member == i].sum(axis=0) if (member == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids.astype(np.float32)


def least_cosines(vectors: np.ndarray, lengths: np.ndarray, k: int) -> np.ndarray:
    """The least cosine, per length, at which a text still counts as one of a language with these texts.

    Each half of the texts is compared with centroids of the other half, since
    a text lies nearer to centroids it helped to make.  A length is judged by
    texts about half, once and twice as long.  Where these are too few, the limit
    of shorter texts holds; without any there is none, so that short texts stay.
    """
    limits = np.zeros(LENGTHS)
    if len(vectors) < 2:
        return limits
    cosines = np.empty(len(vectors))
    for half in (0, 1):
        cosines[half::2] = (vectors[half::2] @ cluster(vectors[1 - half :: 2], k).T).max(axis=1)
    for length in range(1, LENGTHS):
        near = cosines[abs(lengths - length) <= 1]
        limits[length] = MARGIN * np.quantile(near, LOWEST) if len(near) >= ENOUGH else limits[length - 1]
    return np.minimum.accumulate(limits[::-1])[::-1]  # a shorter text never needs a larger cosine


def fit(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text",
        sample_per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn a model from documents with a language label; rows without one are left out.

    Document frequencies cover every labelled text.  The centroids of a
    language are fitted on about ``sample_per_language`` of its texts, drawn by
    a hash of id and text (ids may be missing or shared), in one task per language.  Without any labelled text
    the model knows no language and calls everything ``und``.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.xxhash64(F.lit(7), F.col(doc_id), F.col(text)).alias("draw"))
    frequency = dict(
        labelled.select("text").mapInArrow(_document_frequencies, "feature long, texts long")
        .groupBy("feature").agg(F.sum("texts")).collect())  # one row per feature at most
    total = frequency.pop(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([frequency.get(i, 0) for i in range(FEATURES)]))) + 1
    sizes = small(stored(labelled.groupBy("lang").count()))  # so that no text is moved before the draw
    share = F.lit(float(sample_per_language)) / F.col("count")
    sample = labelled.join(sizes, "lang").where(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30))

    def centroids_of(group: pd.DataFrame) -> pd.DataFrame:
        counts = [ngram_counts(t) for t in group.sort_values(["draw", "text"]).text]
        counts = [c for c in counts if c is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centroid": [], "limits": []})
        vectors = np.stack([_vector(c, idf) for c in counts])
        found = cluster(vectors, centroids)
        limits = least_cosines(vectors, np.array([_length(c) for c in counts]), centroids).tolist()
        return pd.DataFrame({"lang": [group.lang.iloc[0]] * len(found), "centroid": [c.tolist() for c in found], "limits": [limits] * len(found)})

    rows = sample.select("lang", "text", "draw").groupBy("lang").applyInPandas(centroids_of, "lang string, centroid array<float>, limits array<double>").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(idf, np.array([r["centroid"] for r in rows], dtype=np.float32), [r["lang"] for r in rows], np.array([r["limits"] for r in rows]))


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
             min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for every row.

    A null text or one without letters gives ``und``, score 0 and is rejected;
    so is a text that is farther from every centroid than the language's own
    texts of its length, or than ``min_similarity``.  It still reports its
    nearest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py(), min_similarity) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] for x in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def drop_unidentified(docs: DataFrame, model: LanguageModel, text: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The rows whose text is in a language the model knows, with all their columns."""
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py(), min_similarity) for t in batch.column(column)]
            yield batch.filter(pa.array([not x[2] for x in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def documents_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the test fold."""
    docs = read_documents(spark, tables_dir)
    model = fit(docs.where(~held_out("doc_id")))
    return identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")

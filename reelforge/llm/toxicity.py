"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model holds a short vector per term; the product
of two vectors is the weight of the pair, so that terms which are harmless
alone can count together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import held_out, read_documents, stored
from reelforge.sources.tables import table_path

FEATURES = 1 << 18
FACTORS = 4
# Characters of a word that make up its stem term.
STEMS = (4, 5)
# Labelled texts of each label that the model is fitted on, about.
SAMPLE_PER_LABEL = 10_000
EPOCHS = 12
BATCH = 256
# Least likelihood-ratio statistic of a term by itself, and of one beside another term, where far more are tried.
ALONE, IN_PAIRS = 15.0, 30.0
WORDS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Hashed distinct terms of a text: its words in lower case and their first letters.  Term 0 is always there."""
    import xxhash

    words = set(WORDS.findall((text or "").lower()))
    parts = words | {f"{w[:n]}_" for n in STEMS for w in words if len(w) > n}
    digest = xxhash.xxh32_intdigest
    return np.unique(np.fromiter((0, *(digest(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts)), dtype=np.int64))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` per term and ``factors`` (terms x factors); terms that tell nothing have zeros."""

    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability of the positive label."""
        found = terms(text)
        v = self.factors[found]
        total = self.weights[found].sum() + 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def informative(rows: list[np.ndarray], labels: np.ndarray, least: float = ALONE) -> np.ndarray:
    """Terms whose presence depends on the label, by the likelihood-ratio statistic."""
    flat = np.concatenate(rows)
    both = np.bincount(flat, minlength=FEATURES)
    seen = np.flatnonzero(both)
    both, positive = both[seen], np.bincount(flat, np.repeat(labels, [len(r) for r in rows]), FEATURES)[seen]
    n, n1 = len(labels), labels.sum()

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    rest, absent = both - positive, n - both
    g = part(positive, both * n1 / n) + part(rest, both * (n - n1) / n) + part(n1 - positive, absent * n1 / n) + part(
        n - n1 - rest, absent * (n - n1) / n)
    return seen[2 * g >= least]


def informative_in_pairs(rows: list[np.ndarray], labels: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Terms that depend on the label among the texts with one of the terms ``alone``, however common they are under both labels."""
    flat, text = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    held = np.isin(flat, alone)
    flat, text = flat[held], text[held]
    order = np.argsort(flat, kind="stable")
    holders = np.split(text[order], np.flatnonzero(np.diff(flat[order])) + 1) if len(order) else []
    found = [informative([rows[i] for i in own], labels[own], IN_PAIRS) for own in holders if 0 < labels[own].sum() < len(own)]
    return np.unique(np.concatenate([alone[:0], *found]))


def train(rows: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit the machine by mini-batch gradient steps with a rate per weight (Adagrad) on the logistic loss."""
    weights, factors = np.zeros(FEATURES, np.float32), np.zeros((FEATURES, FACTORS), np.float32)
    if not len(labels):
        return ToxicityModel(weights, factors)
    # Copies of a text are no further evidence that a term matters; texts of few terms can be equal by chance.
    once = list({(row.tobytes() if len(row) >= 30 else i, label): i for i, (row, label) in enumerate(zip(rows, labels, strict=True))}.values())
    evidence, of_evidence = [rows[i] for i in once], labels[once]
    alone = informative(evidence, of_evidence)
    known = np.union1d([0], np.union1d(alone, informative_in_pairs(evidence, of_evidence, alone)))
    rows = [np.searchsorted(known, np.intersect1d(r, known, assume_unique=True)) for r in rows]
    random = np.random.default_rng(seed)
    w, v = np.zeros(len(known)), random.normal(0, 0.01, (len(known), FACTORS))
    w_sum, v_sum = np.full(len(known), 1e-6), np.full((len(known), FACTORS), 1e-6)
    share = labels.mean()
    w[0] = np.log((share + 1e-3) / (1 - share + 1e-3))
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            flat = np.concatenate([rows[i] for i in batch])
            sizes = np.array([len(rows[i]) for i in batch])
            starts, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            sums = np.add.reduceat(v[flat], starts)
            logit = np.add.reduceat(w[flat], starts) + 0.5 * (sums**2 - np.add.reduceat(v[flat] ** 2, starts)).sum(axis=1)
            slope = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[batch]) / len(batch)
            gw, gv = np.zeros_like(w), np.zeros_like(v)
            np.add.at(gw, flat, slope[of])
            np.add.at(gv, flat, slope[of, None] * (sums[of] - v[flat]))
            gw, gv = gw + 1e-5 * w, gv + 1e-4 * v
            w_sum += gw**2
            v_sum += gv**2
            w -= 0.3 * gw / np.sqrt(w_sum)
            v -= 0.05 * gv / np.sqrt(v_sum)
    weights[known], factors[known] = w, v
    return ToxicityModel(weights, factors)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from documents with a 0/1 label; null labels and ids are left out.

    About ``sample_per_label`` documents of each label are drawn by a hash of
    their ids.  The drawn labels, bounded by that number, are sent to the
    documents, and one task fits the model on the terms of the drawn texts.
    Without labelled texts every score is 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col("label") == value, sample_per_label / n).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")

    def to_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([terms(t.as_py()).astype(np.int32) for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), found], ["doc_id", "label", "terms"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, values = [], []
        for batch in batches:
            rows += [r.values.to_numpy().astype(np.int64) for r in batch.column(2)]
            values += batch.column(1).to_pylist()
        model = train(rows, np.array(values, dtype=np.float64))
        used = np.flatnonzero((model.weights != 0) | (model.factors != 0).any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array(model.weights[used]), pa.array(list(model.factors[used]), pa.list_(pa.float32()))],
            ["term", "weight", "factors"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    bags = texts.mapInArrow(to_terms, f"doc_id {id_type}, label int, terms array<int>")
    learned = stored(bags).repartition(1).sortWithinPartitions("doc_id", "label").mapInArrow(learn, "term long, weight float, factors array<float>").collect()
    weights, factors = np.zeros(FEATURES, np.float32), np.zeros((FEATURES, FACTORS), np.float32)
    for r in learned:
        weights[r["term"]], factors[r["term"]] = r["weight"], r["factors"]
    return ToxicityModel(weights, factors)


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; null and empty texts get the score of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shared.value.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(predict, f"doc_id {id_type}, score double")


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the test fold."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out("doc_id"))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""From raw documents to packed training sequences, one Parquet table per stage.

Each stage is a function of ``(spark, docs, tables_dir)`` and works on all rows
its predecessor kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelforge.llm import languages, mixing, packing, personal_data, simhash
from reelforge.llm.tables import read_documents
from reelforge.sources.sinks import scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages of the labelled documents."""
    return languages.drop_unidentified(docs, languages.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, in all texts."""
    return personal_data.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target weight."""
    return mixing.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mixed documents and pack them into sequences of 2048 tokens; one row per piece, ids included."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path, keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's rows are written and read again."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

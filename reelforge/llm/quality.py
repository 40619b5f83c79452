"""Quality rules for documents: statistics of each text, and lines that a host repeats across documents.

Menus, notices and other boilerplate are lines that many documents of one host
share.  Lines are normalised and hashed, the documents that hold each are
counted per host, lines above a limit are taken out of the texts, and a
document with too little left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelforge.llm.tables import read_documents, stored

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Different texts of one host that may share a line.
MAX_DOCUMENTS = 20
# Share of a host's different texts that may hold it; counts once the host is large.
MAX_SHARE = 0.005
# Share of its words that a document must keep.
MIN_LEFT = 0.5

DIGITS = str.maketrans("123456789", "000000000")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more, its first place included."""
    if len(words) <= window:
        return 0
    seen: dict[str, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))
    n, distinct = len(words) - window + 1, len(seen)
    codes, largest = ids[:n], distinct
    for i in range(1, window):
        if largest > (1 << 62) // distinct:  # renumber before the codes outgrow 64 bits
            codes = np.unique(codes, return_inverse=True)[1]
            largest = n
        codes, largest = codes * distinct + ids[i : i + n], largest * distinct
    _, place, counts = np.unique(codes, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    inside = np.zeros(len(words), dtype=bool)
    for i in range(window):
        inside[i : i + n] |= counts[place] > 1
    return int(inside.sum())


def line_hash(line: str) -> int:
    """Signed hash of a line in lower case with single spaces and all digits alike."""
    import xxhash

    key = " ".join(line.lower().translate(DIGITS).split()).encode("utf-8", "surrogatepass")
    return xxhash.xxh64_intdigest(key) - (1 << 63)


def _words(line: str) -> list[bytes]:
    return line.encode("utf-8", "surrogatepass").split()


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of a text."""
    text = text or ""
    lines, repeated = set(), 0
    words: list[bytes] = []
    for line in text.split("\n"):
        own = _words(line)
        if own:
            repeated += line in lines
            lines.add(line)
            words += own
    chars = len(text) - sum(text.count(c) for c in SPACE)
    return len(words), chars, sum(text.count(c) for c in SYMBOLS), repeated, repeated_words(words)


def without_lines(text: str | None, common: set[int]) -> str | None:
    """The text without the lines whose hash is in ``common``."""
    if not text or not common:
        return text
    return "\n".join(line for line in text.split("\n") if not _words(line) or line_hash(line) not in common)


FACTS = "host string, text_hash long, " + ", ".join(f"{s} long" for s in STATISTICS) + ", lines array<struct<line:long,words:long>>"
LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))


def line_words(text: str | None) -> list[dict]:
    """Hash of each different line with words, and the words of all lines with this hash."""
    found: dict[int, int] = {}
    for line in (text or "").split("\n"):
        if own := len(_words(line)):
            key = line_hash(line)
            found[key] = found.get(key, 0) + own
    return [{"line": k, "words": n} for k, n in found.items()]


def _text_facts(docs: DataFrame, host: str, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, host, a hash of the text, its statistics and its hashed lines: all that a verdict needs, without the text."""

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics, lines = [], []
            for t in batch.column(3):
                own = t.as_py()
                statistics.append(text_statistics(own))
                lines.append(line_words(own))
            numbers = [pa.array([s[i] for s in statistics], pa.int64()) for i in range(len(STATISTICS))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *numbers, pa.array(lines, LINES)], ["doc_id", "host", "text_hash", *STATISTICS, "lines"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return stored(texts.mapInArrow(facts, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, {FACTS}"))


def _common_lines(facts: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """The common lines of every host with the different texts that hold them: ``host``, ``text_hash``, ``line``, ``words``."""
    distinct = facts.dropDuplicates(["host", "text_hash"])
    lines = stored(distinct.select("host", "text_hash", F.explode("lines").alias("l")).select("host", "text_hash", "l.line", "l.words"))
    texts = distinct.groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    common = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > max_documents)
    common = common.join(texts, "host").where(F.col("documents") > max_share * F.col("texts")).select("host", "line")
    return lines.join(stored(common), ["host", "line"])


def judge(docs: DataFrame, host: str = "source", doc_id: str = "doc_id", text: str = "text",
          max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE, min_left: float = MIN_LEFT) -> DataFrame:
    """Every row's text statistics and whether the document is kept; no text is moved.

    ``base_failed``: fewer than 10 words, or over 20% of them in repeated
    five-word windows.  ``boilerplate_words``: words in lines that more than
    ``max_documents`` different texts of the host hold, and more than
    ``max_share`` of them; copies of a text count once, so that a popular text
    is not mistaken for boilerplate.  ``kept`` is false if the base rules fail
    or less than ``min_left`` of the words, or fewer than 10, are left without
    these lines.  A null text is empty and fails; rows without a host form one
    host; repeated rows are judged alike.
    """
    facts = _text_facts(docs, host, doc_id, text)
    removed = stored(_common_lines(facts, max_documents, max_share).groupBy("host", "text_hash").agg(F.sum("words").alias("removed")))
    judged = facts.drop("lines").join(removed, ["host", "text_hash"], "left").withColumn("boilerplate_words", F.coalesce("removed", F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return judged.select("doc_id", *STATISTICS, failed.alias("base_failed"), "boilerplate_words",
                         (~failed & (left >= MIN_WORDS) & (left >= min_left * F.col("n_words"))).alias("kept"))


def without_boilerplate(docs: DataFrame, host: str = "source", text: str = "text",
                        max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """The same rows and columns, with the common lines of each host (see :func:`judge`) taken out of the texts."""
    facts = _text_facts(docs, host, text, text).drop("doc_id")
    common = stored(_common_lines(facts, max_documents, max_share).groupBy("host", "text_hash").agg(F.collect_set("line").alias("common")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"),
                       F.xxhash64(docs[text]).alias("text_hash"), docs[text].alias("text"))
    rows = rows.join(common, ["host", "text_hash"], "left").select("row", "text", "common")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [without_lines(t.as_py(), set(c.as_py() or ())) for t, c in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left, batch.column(1).type)], ["row", "text"])

    cleaned = rows.mapInArrow(clean, T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("text", T.StringType())]))
    return cleaned.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for all documents, with the source as host."""
    return judge(read_documents(spark, tables_dir))

"""Mix the sources of a corpus to target weights.

Every source gets a share of the total size in proportion to its weight, but no
more than a number of epochs of its own text; what a full source cannot take is
shared again among the others (capped water-filling).  A target that is 2.3
times a source's size takes each of its documents twice, and a seeded draw of
documents with 0.3 of its size a third time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.llm.tables import WORD, read_documents, small, stored

MAX_EPOCHS = 3
SEED = 11
# Parts that a source's documents are dealt into by their draw; only one of them has to be sorted.
PARTS = 4096
FILLERS = 3


def words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_level(sources: DataFrame, total: float) -> float:
    """The level at which ``min(cap, level * weight)`` summed over sources gives ``total``.

    ``sources`` is a stored table with ``cap`` and ``weight``.  Each round caps
    the sources the last level overfills and shares the rest among the others.
    """
    level = 0.0
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        capped, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)).cast("double"), F.sum(F.when(~full, F.col("weight"))).cast("double")).first()
        if not weight:
            return level
        raised = (total - capped) / weight
        if raised <= level:
            return level
        level = raised


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weights dealt in turn to the sources by code point of their name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def plan(sized: DataFrame, weighted=cycling_weights, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``whole`` repetitions and which draws get one more.

    ``sized`` is a stored table of ``source``, ``size`` and ``draw`` (a seeded
    hash per document).  Documents join the extra repetition by ascending draw,
    up to ``last_draw``, as long as they fit the target; ``fillers`` are up to
    three more documents, each the one whose size comes closest to the words
    still missing.  Equal draws (repeated rows) go together.
    """
    by_part = stored(sized.groupBy("source", F.pmod("draw", F.lit(PARTS)).alias("part")).agg(F.sum("size").alias("size")))
    sources = stored(weighted(by_part.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, float(total))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("target", F.least("cap", F.lit(level) * F.col("weight"))).withColumn(
        "whole", F.floor(ratio + 1e-12)).withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))

    def taken_before(size: str, *order: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source_key").orderBy(*order)) - F.col(size)

    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("source_key")
    needs = sources.select(key, "need")
    parts = by_part.select(key, "part", "size").join(needs, "source_key").withColumn("before", taken_before("size", "part"))
    last = stored(parts.where((F.col("before") <= F.col("need")) & (F.col("before") + F.col("size") > F.col("need")))
                  .select("source_key", "part", (F.col("need") - F.col("before")).alias("missing")))
    draws = sized.select(key, "draw", "size", F.pmod("draw", F.lit(PARTS)).alias("part")).join(small(last), ["source_key", "part"])
    draws = draws.groupBy("source_key", "part", "missing", "draw").agg(F.sum("size").alias("size")).withColumn("before", taken_before("size", "draw"))
    fits = F.col("before") + F.col("size") <= F.col("missing")
    cut = draws.groupBy("source_key").agg(F.max(F.when(fits, F.col("draw"))).alias("last_draw"),
                                          (F.first("missing") - F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0))).alias("missing"))
    planned = sources.select("source", key, "source_size", "target", "whole", "need")
    planned = planned.join(last.select("source_key", F.col("part").alias("last_part")), "source_key", "left")
    planned = stored(planned.join(cut, "source_key", "left"))
    planned = planned.withColumn("fillers", F.array().cast("array<bigint>"))
    distance = F.abs(F.col("size") - F.col("missing"))
    for _ in range(FILLERS):
        rest = sized.select(key, "draw", "size").join(small(planned), "source_key").where(~_extra() & (distance < F.col("missing")))
        best = rest.groupBy("source_key").agg(F.min(F.struct(distance.alias("distance"), "size", "draw")).alias("best"))
        planned = stored(planned.join(best, "source_key", "left").select(
            *[c for c in planned.columns if c not in ("missing", "fillers")],
            (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
            F.array_compact(F.array_append("fillers", F.col("best.draw"))).alias("fillers")))
    return planned.drop("source_key", "missing")


def _drawn() -> Column:
    """Whether a document's draw comes before its source's target is met."""
    part = F.pmod("draw", F.lit(PARTS))
    return F.when(F.col("last_part").isNull(), F.col("need") > 0).otherwise(
        (part < F.col("last_part")) | ((part == F.col("last_part")) & F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))))


def _extra() -> Column:
    """Whether a document gets one repetition more than its source's whole ones."""
    return _drawn() | F.array_contains("fillers", F.col("draw"))


def repetitions() -> Column:
    """How often a document is taken, from its ``draw`` and its source's plan."""
    return (F.col("whole") + _extra().cast("int")).cast("int")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", words(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))


def mix(docs: DataFrame, weighted=cycling_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Per document: its ``size`` in words, its source's ``source_size`` and ``target``, ``repeats`` and the words ``taken``.

    A null source is a source of its own, named last; a null text has size 0.
    Rows that repeat an id and text are taken alike.  The same input gives the
    same mix.
    """
    sized = stored(_sized(docs, seed))
    sources = stored(plan(sized, weighted, max_epochs)).withColumnRenamed("source", "planned")
    return sized.join(small(sources), F.col("source").eqNullSafe(F.col("planned"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repetitions()).alias("taken"), repetitions().alias("repeats"))


def mixed_rows(docs: DataFrame, weighted=cycling_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus itself: each document's row as often as the mix takes it, with the columns of ``docs``."""
    sources = stored(plan(stored(_sized(docs, seed)), weighted, max_epochs))
    rule = small(sources.select(F.struct("*").alias("mix_rule")))
    # The row is kept apart, as its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(rule, F.col("row.source").eqNullSafe(F.col("mix_rule.source"))).select(
        "row", F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("draw"), "mix_rule.*")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), repetitions()))).select("row.*")


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by source with weights 1, 2, 3 in turn, at most three epochs of any source."""
    return mix(read_documents(spark, tables_dir))

"""Operators that pair two sources and settle their disagreements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.operators.profile import value_ranks
from reelforge.sources.sinks import work_root


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_wiki", "_kaggle"),
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``on``; columns present on both sides get a source suffix.

    Overlaps are detected without regard to case, as Spark resolves names.
    Null keys never match unless ``null_safe`` is set.  Repeated keys on
    either side multiply rows.
    """
    lower_right = {c.lower() for c in right.columns if c != on}
    overlap = {c for c in left.columns if c != on and c.lower() in lower_right}
    lsel = [F.col(f"`{c}`").alias(c + suffixes[0]) if c in overlap else F.col(f"`{c}`") for c in left.columns]
    overlap_lower = {c.lower() for c in overlap}
    rsel = [
        F.col(f"`{c}`").alias(c + suffixes[1]) if c.lower() in overlap_lower else F.col(f"`{c}`")
        for c in right.columns
    ]
    l2 = left.select(*lsel)
    r2 = right.select(*rsel).withColumnRenamed(on, "__right_key")
    cond = l2[on].eqNullSafe(r2["__right_key"]) if null_safe else l2[on] == r2["__right_key"]
    return l2.join(r2, cond, how).drop("__right_key")


def left_join_lookup(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left equi-join; every left row stays and the right key is not output."""
    return left.join(right, left[left_on] == right[right_on], "left").drop(right[right_on])


def column_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose two values differ; a null on either side, or both, is a mismatch."""
    return df.filter(F.coalesce(F.col(a) != F.col(b), F.lit(True)))


def date_conflict(a: Column, after: str, b: Column, before: str) -> Column:
    """True when ``a`` is strictly after ``after`` and ``b`` strictly before ``before``; null if either is null."""
    return (a > F.lit(after).cast("date")) & (b < F.lit(before).cast("date"))


def date_conflicts(df: DataFrame, a: str, after: str, b: str, before: str, drop: bool = False) -> DataFrame:
    """Find (or, with ``drop``, remove) pairs whose dates conflict; null dates never conflict."""
    cond = date_conflict(F.col(a), after, F.col(b), before)
    return df.filter(~F.coalesce(cond, F.lit(False))) if drop else df.filter(cond)


def fill_from_fallback(primary: Column, fallback: Column, sentinel=0) -> Column:
    """The primary value unless it equals the sentinel, then the fallback (even if null).

    A null primary stays null: it is unknown, not zero.
    """
    return F.when(primary == F.lit(sentinel), fallback).otherwise(primary)


def agreement_counts(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per named pair of columns: rows with both null, one null, equal, different.

    One aggregate pass over the rows for all pairs.
    """
    aggs = []
    for name, a, b in pairs:
        ca, cb = F.col(a), F.col(b)
        aggs += [
            F.count_if(ca.isNull() & cb.isNull()).alias(f"{name}__both_null"),
            F.count_if(ca.isNull() != cb.isNull()).alias(f"{name}__one_null"),
            F.count_if(ca.isNotNull() & cb.isNotNull() & (ca == cb)).alias(f"{name}__equal"),
            F.count_if(ca.isNotNull() & cb.isNotNull() & (ca != cb)).alias(f"{name}__different"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("field"),
                    *[F.col(f"{name}__{k}").alias(k) for k in ("both_null", "one_null", "equal", "different")],
                )
                for name, _, _ in pairs
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def paired_values(df: DataFrame, pairs: Sequence[tuple[str, str, str]], null_as=0.0) -> DataFrame:
    """Counts of (x, y) value pairs per named pair of columns, nulls read as ``null_as``."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("field"),
                        F.coalesce(F.col(x).cast("double"), F.lit(null_as)).alias("wiki_value"),
                        F.coalesce(F.col(y).cast("double"), F.lit(null_as)).alias("metadata_value"),
                    )
                    for name, x, y in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    return stacked.groupBy("field", "wiki_value", "metadata_value").agg(F.count(F.lit(1)).alias("pairs"))


def paired_value_grid(df: DataFrame, pairs: Sequence[tuple[str, str, str]], bins: int, null_as=0.0) -> DataFrame:
    """Counts of (x, y) value pairs per named pair of columns in a grid of at most ``bins`` by ``bins`` cells.

    Each column's values fall into bins of about equally many rows: a value's
    bin is 1 + floor(bins * r / n) if r of the n rows hold smaller values, so equal
    values share a bin.  Columns: ``field``, ``x_bin``, ``y_bin``, ``x_low``, ``x_high``,
    ``y_low``, ``y_high`` (the least and greatest value of each bin) and ``pairs``.
    Only the bins' edges reach the driver.
    """
    work_root(df.sparkSession)
    names = {f"{axis}{i}": c for i, (_, *columns) in enumerate(pairs) for axis, c in zip("xy", columns, strict=True)}
    values = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(null_as)).alias(name) for name, c in names.items()]).checkpoint()
    ranks = value_ranks(values, list(names))
    edges = ranks.groupBy("column_name", (F.floor(F.col("first") * bins / F.col("n")) + 1).cast("int").alias("bin")).agg(
        F.min("x").alias("low"), F.max("x").alias("high")).orderBy("column_name", "bin").collect()

    def cell(name: str) -> Column:
        """The bin of a value and the bin's edges: the last bin that doesn't begin above it."""
        own = [F.struct(F.lit(e["bin"]).alias("bin"), F.lit(e["low"]).alias("low"), F.lit(e["high"]).alias("high")) for e in edges if e["column_name"] == name]
        return F.element_at(F.filter(F.array(*own), lambda e: e["low"] <= F.col(name)), -1)

    if not edges:
        return values.selectExpr("'' AS field", *[f"0 AS {a}_bin" for a in "xy"], *[f"0D AS {a}_{e}" for a in "xy" for e in ("low", "high")], "0L AS pairs")
    rows = values.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), cell(f"x{i}").alias("x"), cell(f"y{i}").alias("y")) for i, (name, *_) in enumerate(pairs)])).alias("p"))
    return rows.groupBy("p.field", "p.x", "p.y").agg(F.count(F.lit(1)).alias("pairs")).select(
        "field", *[F.col(a)["bin"].alias(f"{a}_bin") for a in "xy"], *[F.col(a)[e].alias(f"{a}_{e}") for a in "xy" for e in ("low", "high")], "pairs")

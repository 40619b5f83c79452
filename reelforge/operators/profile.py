"""Profiling and data-quality operators.

Each profile is a single aggregate pass over the table (all columns at once),
reshaped afterwards; results are small and bounded by the number of columns,
patterns or bins, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.sources.sinks import work_root
from pyspark.sql import types as T

from reelforge.functions.casts import double_text_from_e, shortest_e_text


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def type_name(dt: T.DataType) -> str:
    """SQL type name as written in schemas: STRING, BIGINT, DOUBLE, DATE, ..."""
    return dt.simpleString().upper()


def _unstack(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, type, null count and non-null count (empty text is present)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(_q(c)).alias(f"__c{i}") for i, c in enumerate(cols)])
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    return _unstack(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                (F.col("__n") - F.col(f"__c{i}")).alias("null_count"),
                F.col(f"__c{i}").alias("non_null_count"),
            )
            for i, c in enumerate(cols)
        ],
    )


def value_counts(df: DataFrame, col: Column | str, alias: str, count_alias: str = "rows", dropna: bool = True) -> DataFrame:
    """Frequency of each distinct value, largest first; nulls counted only with ``dropna=False``."""
    value = F.col(col) if isinstance(col, str) else col
    out = df.select(value.alias(alias))
    if dropna:
        out = out.filter(F.col(alias).isNotNull())
    return out.groupBy(alias).agg(F.count(F.lit(1)).alias(count_alias)).orderBy(F.desc(count_alias), alias)


def value_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The 0-based ranks that each distinct non-null value takes in its column: ``column_name, x, n, first, last``.

    Values are first reduced to (column, value, count) with partial
    aggregation, so a value repeated a third of the time is one row.  The
    distinct values are range-partitioned and each partition's running
    counts are offset by the counts of earlier partitions, which gives every
    distinct value its rank interval without gathering a column in one task.
    """
    spark = df.sparkSession
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("x")) for c in cols])).alias("s")
    ).select("s.*").filter(F.col("x").isNotNull())
    counts = stacked.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = counts.repartitionByRange(parts, "column_name", "x").withColumn("__pid", F.spark_partition_id())
    work_root(spark)
    ranged = ranged.checkpoint()  # read twice below, and sampled bounds may differ between two computations
    in_part = ranged.withColumn(
        "__cum",
        F.sum("c").over(Window.partitionBy("__pid", "column_name").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)),
    )
    part_totals = ranged.groupBy("column_name", "__pid").agg(F.sum("c").alias("__t"))
    offsets = part_totals.select(
        "column_name",
        "__pid",
        F.coalesce(
            F.sum("__t").over(Window.partitionBy("column_name").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
        F.sum("__t").over(Window.partitionBy("column_name")).alias("n"),
    )
    return in_part.join(offsets, ["column_name", "__pid"]).select(
        "column_name", "x", "n", (F.col("__off") + F.col("__cum") - F.col("c")).alias("first"),
        (F.col("__off") + F.col("__cum") - 1).alias("last"),
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Per column: quantiles interpolated linearly between order statistics at p(n-1).

    Only the few values at the wanted ranks (see :func:`value_ranks`) are kept.
    Returns ``column_name, n, q0, q1, ...``.
    """
    ranked = value_ranks(df, cols)
    aggs = []
    for i, p in enumerate(probabilities):
        r = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(r), F.ceil(r)
        at_lo = (F.col("first") <= lo) & (lo <= F.col("last"))
        at_hi = (F.col("first") <= hi) & (hi <= F.col("last"))
        aggs += [
            F.max(F.when(at_lo, F.col("x"))).alias(f"__lo{i}"),
            F.max(F.when(at_hi, F.col("x"))).alias(f"__hi{i}"),
            F.max(r - lo).alias(f"__frac{i}"),
        ]
    picked = ranked.groupBy("column_name", "n").agg(*aggs)
    return picked.select(
        "column_name",
        "n",
        *[
            (F.col(f"__lo{i}") + F.col(f"__frac{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(f"q{i}")
            for i in range(len(probabilities))
        ],
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column over its non-null values: n, mean, sample stddev, min, quartiles, max.

    Moments come from one aggregate pass; quartiles come from
    :func:`exact_quantiles`, interpolating at p(n-1).
    """
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    moments = _unstack(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ],
    )
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75")
    )
    out = moments.join(quartiles, "column_name", "left")
    return out.select("column_name", "n", "mean", "stddev", "min", "q25", "median", "q75", "max")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max with counts, empty bins included.

    Bin b covers ``lower <= x < upper`` with ``lower = lo + (b-1)w``; the last
    bin also holds the maximum.  Values are first reduced to counts per
    distinct value, so the bin assignment touches only that small table.  When
    min equals max every row falls in bin 1.
    """
    spark = df.sparkSession
    x = _q(col).cast("double")
    per_value = df.select(x.alias("x")).filter(F.col("x").isNotNull()).groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    bounds = per_value.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    edges = edges.select(
        "bin",
        "lo",
        "hi",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
    )
    in_range = ((F.col("x") >= F.col("lower")) & (F.col("x") < F.col("upper"))) | (
        (F.col("bin") == bins) & (F.col("x") == F.col("hi"))
    )
    in_bin = F.when(F.col("lo") == F.col("hi"), F.col("bin") == 1).otherwise(in_range)
    counted = per_value.join(F.broadcast(edges), in_bin, "inner").groupBy("bin").agg(F.sum("n").alias("n"))
    counted = edges.join(counted, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows")
    )
    return counted.select("bin", "lower", "upper", "rows").orderBy("bin")


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value in every row (null is a value); an empty table has none.

    Value is given as text (dates as YYYY-MM-DD, doubles in shortest
    round-trip form), or null for an all-null column.  One aggregate pass.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        aggs += [F.count(_q(c)).alias(f"c{i}"), F.min(_q(c)).alias(f"lo{i}"), F.max(_q(c)).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    doubles = [i for i, c in enumerate(cols) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    if doubles:
        # Doubles as shortest round-trip text, in two selects: digits first, then layout.
        wide = wide.select("*", *[shortest_e_text(f"lo{i}").alias(f"e{i}") for i in doubles])
        wide = wide.select("*", *[double_text_from_e(f"e{i}", f"lo{i}").alias(f"txt{i}") for i in doubles])
    structs = []
    for i, c in enumerate(cols):
        all_null = F.col(f"c{i}") == 0
        single = (F.col(f"c{i}") == F.col("__n")) & (F.col(f"lo{i}") == F.col(f"hi{i}"))
        is_double = isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        text = F.col(f"txt{i}") if is_double else F.col(f"lo{i}").cast("string")
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(single, text).alias("value"),
                ((F.col("__n") > 0) & (all_null | single)).alias("__constant"),
            )
        )
    return _unstack(wide, structs).filter("__constant").drop("__constant")


def pattern_coverage(values: DataFrame, field_col: str, value_col: str, patterns: Mapping[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Per field and named pattern: values of that field and values containing a match.

    ``patterns`` maps a field to ``(pattern_name, java_regex)`` pairs.  One
    aggregate pass counts every pair.
    """
    aggs = []
    structs = []
    for field, pats in patterns.items():
        in_field = F.col(field_col) == F.lit(field)
        aggs.append(F.count_if(in_field).alias(f"{field}__total"))
        for name, regex in pats:
            key = f"{field}__{name}"
            aggs.append(F.count_if(in_field & F.col(value_col).rlike(regex)).alias(key))
            structs.append(
                F.struct(
                    F.lit(field).alias("field"),
                    F.lit(name).alias("pattern_name"),
                    F.col(f"{field}__total").alias("values_total"),
                    F.col(key).alias("values_matching"),
                )
            )
    return _unstack(values.agg(*aggs), structs)


def domain_violations(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is outside the allowed set; null is outside."""
    return df.filter(~F.coalesce(_q(col).isin(list(allowed)), F.lit(False)))


def missing_rows(df: DataFrame, col: str, blank: bool = True) -> DataFrame:
    """Rows whose value is null or, with ``blank``, the empty string."""
    cond = _q(col).isNull()
    if blank:
        cond = cond | (_q(col) == F.lit(""))
    return df.filter(cond)


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named stage, one row per stage."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_values(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose non-null value contains a match of none of the patterns (Java regexes)."""
    c = _q(col)
    cond = c.isNotNull()
    for p in patterns:
        cond = cond & ~c.rlike(p)
    return df.filter(cond)


def non_string_values(df: DataFrame, value_col: str) -> DataFrame:
    """Rows whose VARIANT value is present, not JSON null and not a string, with its JSON type."""
    v = F.col(f"`{value_col}`")
    schema = F.schema_of_variant(v)
    kind = (
        F.when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
    return df.filter(v.isNotNull() & ~F.is_variant_null(v) & (schema != "STRING")).withColumn("value_type", kind)


def text_formats(df: DataFrame, group: str, text: str) -> DataFrame:
    """Per group, the formats of its texts: ``format``, how many ``texts`` have it, and the first of them as ``example``.

    A format is the text in lower case, each run of digits as one 9 and each
    run of white space (no-break spaces included) as one space, none at the ends.
    """
    shape = F.trim(F.regexp_replace(F.regexp_replace(F.lower(_q(text)), "[0-9]+", "9"), r"(?U)\s+", " "))
    return df.groupBy(group, shape.alias("format")).agg(F.count(F.lit(1)).alias("texts"), F.min(text).alias("example"))

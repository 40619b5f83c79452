"""Generic table operators: deduplication, positions, slices, samples, pivots.

Every operator keeps the work distributed: aggregates run with map-side
partial aggregation, so a key that holds a large share of the rows is reduced
before any shuffle, and nothing is gathered on the driver except small,
bounded results (schemas, bin edges, pivot values).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelforge.sources.sinks import work_root


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` value.

    ``order_by`` must be unique (a file ordinal), so the survivor does not
    depend on how the input is split.  Rows with null keys form one group.
    Written as ``row_number() == 1``, which Spark plans with a per-task group
    limit before the shuffle: every task forwards at most one row per key, so
    a key holding a third of the rows costs one row per task in the shuffle,
    and the input is read once.
    """
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order_by)))
    return df.withColumn("__rank", first).filter(F.col("__rank") == 1).drop("__rank")


def keep_equal(df: DataFrame, col: str, value: str, drop: bool = True) -> DataFrame:
    """Keep rows whose column equals the value exactly; null and anything else go."""
    out = df.filter(F.col(col) == F.lit(value))
    return out.drop(col) if drop else out


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace null by a constant in the chosen columns (names may contain dots)."""
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(value)) for c in cols})


def sparse_column_decision(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """For every column: non-null count and whether it survives the sparsity rule.

    A column is kept when its nulls are fewer than ``threshold`` times the
    rows; a column null in exactly that share is dropped.  One aggregate pass.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(cols)])
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("non_null")) for i, c in enumerate(cols)])
    )
    return counts.select(F.col("__n"), stack.alias("s")).select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.non_null").alias("non_null"),
        ((F.col("__n") - F.col("s.non_null")) < F.lit(threshold) * F.col("__n")).alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9, protect: Sequence[str] = ()) -> DataFrame:
    """Drop columns null in ``threshold`` or more of the rows, except protected ones."""
    decision = {r["column_name"]: r["kept"] for r in sparse_column_decision(df, threshold).collect()}
    keep = [c for c in df.columns if decision.get(c, True) or c in protect]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def multiset_difference(left: DataFrame, right: DataFrame, cols: Sequence[str], chunk_rows: int = 10_000) -> DataFrame:
    """Rows of ``left`` minus rows of ``right`` as multisets (nulls equal).

    Each distinct row appears ``max(0, copies in left - copies in right)``
    times.  One aggregation with partial counts takes both sides together, so a
    distinct row is shuffled once to be compared.  Copies are regenerated in
    chunks of at most ``chunk_rows`` rows, so a row repeated millions of times
    is spread over many tasks instead of being expanded inside one.
    """
    signed = left.select(*cols, F.lit(1).alias("__n")).unionAll(right.select(*cols, F.lit(-1).alias("__n")))
    counted = signed.groupBy(*cols).agg(F.sum("__n").alias("__missing"))
    need = counted.filter(F.col("__missing") > 0)
    chunks = need.select(
        *cols,
        F.col("__missing"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("__missing") - 1) / chunk_rows).cast("long"))).alias("__chunk"),
    ).withColumn("__copies", F.least(F.lit(chunk_rows).cast("long"), F.col("__missing") - F.col("__chunk") * chunk_rows))
    chunks = chunks.repartition(*[F.col(c) for c in cols], F.col("__chunk"))
    return chunks.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("__one")).drop("__one")


def with_positions(df: DataFrame, order_by: str, position: str = "position", buckets: int | None = None) -> DataFrame:
    """Add the 0-based rank of a unique ``order_by`` column.

    Rows are range-partitioned on the order column (sampled bounds, binary
    search per row) and sorted inside each partition; a small table of
    per-partition counts gives each partition its offset, and the rank inside
    a partition is the row's index in that sorted partition.  The numbering
    needs no single-partition window.  The sorted partitions are written to the
    shared work folder first: computed twice, they could be cut at other
    sampled bounds than those that were counted.
    """
    spark = df.sparkSession
    work_root(spark)
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = df.repartitionByRange(buckets, F.col(order_by)).sortWithinPartitions(order_by)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    ).checkpoint()
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    # monotonically_increasing_id holds the partition id in its upper 31 bits
    # and the row's index inside the partition in its lower 33 bits.
    index_in_partition = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(position, (F.col("__offset") + index_in_partition).cast("long"))
        .drop("__pid", "__mid", "__offset")
    )


def slice_rows(df: DataFrame, order_by: str, start: int, stop: int, position: str = "position") -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` in ``order_by`` order; negative bounds count from the end."""
    positioned = with_positions(df, order_by, position)
    if start < 0 or stop < 0:
        n = df.count()
        start = start + n if start < 0 else start
        stop = stop + n if stop < 0 else stop
    return positioned.filter((F.col(position) >= start) & (F.col(position) < stop))


def sample_rows(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement; the same seed gives the same rows however the table is split.

    A row's chance comes from a seeded hash of its content and, among equal
    rows, its copy number, so every copy has its own.  Only hashes and counts
    are shuffled; the few rows drawn are fetched by theirs.  Columns must have
    types that can be hashed (no maps or variants).
    """
    spark = df.sparkSession
    work_root(spark)
    content = F.struct(*[F.xxhash64(F.lit(k), *[F.col(f"`{c}`") for c in df.columns]).alias(f"h{k}") for k in (0, 1)])
    copies = df.select(content.alias("content")).groupBy("content").agg(F.count(F.lit(1)).alias("copies"))
    # A row repeated very often is numbered in chunks, each by another task if need be.
    chunk = 10_000
    chunks = copies.select("content", "copies", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / chunk).cast("long"))).alias("chunk"))
    chunks = chunks.repartition("content", "chunk")
    last = F.least(F.col("copies"), (F.col("chunk") + 1) * chunk) - 1
    numbered = chunks.select("content", F.explode(F.sequence(F.col("chunk") * chunk, last)).alias("copy"))
    drawn = numbered.orderBy(F.xxhash64(F.lit(seed), "content", "copy"), "content", "copy").limit(n)
    drawn = drawn.groupBy("content").agg(F.count(F.lit(1)).cast("int").alias("times")).checkpoint()
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), content.alias("content"))
    found = rows.join(F.broadcast(drawn), "content").dropDuplicates(["content"])  # at most n rows
    return found.select("row", F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias("copy")).select("row.*")


def group_count(df: DataFrame, keys: Sequence[str], col: str, alias: str = "count") -> DataFrame:
    """Count non-null ``col`` per key group (rows with a null key are their own group)."""
    return df.groupBy(*keys).agg(F.count(F.col(col)).alias(alias))


def pivot_values(df: DataFrame, column: str) -> list:
    """Distinct non-null values of a column, ascending: they become columns, so all are collected."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()
    return [r[0] for r in rows]


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    count_col: str,
    values: Sequence | None = None,
    prefix: str = "",
) -> DataFrame:
    """One row per ``index`` value and one count column per ``column`` value.

    Cell = number of rows with that pair and a non-null ``count_col``; a pair
    that never occurs gives 0.  Written as conditional counts in a single
    aggregation, so the pivot costs one partially aggregated shuffle.
    """
    if values is None:
        values = pivot_values(df, column)
    aggs = [
        F.count(F.when(F.col(column) == F.lit(v), F.col(count_col))).alias(f"{prefix}{v}")
        for v in values
    ]
    return df.groupBy(index).agg(*aggs)


def drop_nulls(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is not null."""
    return df.filter(F.col(f"`{col}`").isNotNull())


_COMPARE = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "==": lambda c, v: c == v,
}


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Threshold filter with two-valued logic: null fails ``<``, ``>``, ``==``
    (and their variants) but passes ``!=``, as an element-wise comparison
    that treats a missing value as unequal to everything."""
    c = F.col(f"`{col}`")
    if op == "!=":
        return df.filter(~c.eqNullSafe(F.lit(value)))
    if op not in _COMPARE:
        raise ValueError(f"unsupported comparison {op!r}")
    return df.filter(F.coalesce(_COMPARE[op](c, F.lit(value)), F.lit(False)))


def _by_position(df: DataFrame, picks: Sequence[tuple[int, str]]) -> DataFrame:
    """Select columns by position under new names.

    Columns are first renamed positionally (``toDF`` does not resolve names),
    so names that differ only in case never clash.
    """
    tmp = df.toDF(*[f"__p{i}" for i in range(len(df.columns))])
    return tmp.select(*[F.col(f"__p{i}").alias(name) for i, name in picks])


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project and reorder columns by exact name (case, spaces, dots and parentheses kept)."""
    index = {c: i for i, c in enumerate(df.columns)}
    missing = [c for c in cols if c not in index]
    if missing:
        raise ValueError(f"no columns named exactly {missing}")
    return _by_position(df, [(index[c], c) for c in cols])


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, prefix: str | None = None,
                   prefix_cols: Sequence[str] = ()) -> DataFrame:
    """Rename columns by an exact-name mapping, and/or prefix a set of columns."""
    picks = []
    for i, c in enumerate(df.columns):
        new = (mapping or {}).get(c, c)
        if prefix and c in prefix_cols:
            new = prefix + new
        picks.append((i, new))
    return _by_position(df, picks)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns matching the given names exactly, case included.

    ``DataFrame.drop`` resolves names without regard to case, so dropping
    ``Budget`` would also remove a derived ``budget``; this keeps it.
    """
    gone = set(cols)
    return _by_position(df, [(i, c) for i, c in enumerate(df.columns) if c not in gone])

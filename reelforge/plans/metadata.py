"""Jobs over the film metadata export (``film_metadata``).

The export arrives as text (four doubles aside).  Adult and broken rows are
removed by the exact adult flag ``False``; the remaining id, budget,
popularity and release-date text is typed under a strict shape check, and
quality jobs report what would fail.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions import casts as C
from reelforge.functions import patterns as P
from reelforge.operators import approx, profile, tables
from reelforge.sources import sinks
from reelforge.sources.tables import METADATA_COLUMNS, film_metadata

# Columns typed by the metadata cleaning, with their target types.
TYPED_COLUMNS = (("id", "bigint"), ("budget", "bigint"), ("popularity", "double"), ("release_date", "date"))
NUMERIC_COLUMNS = ("runtime", "revenue", "vote_average", "vote_count")
ADULT_KEEP = "False"
ADULT_VALUES = ("True", "False")


def kept_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows whose adult text is exactly False (the adult column still present)."""
    return film_metadata(spark, tables_dir).filter(F.col("adult") == F.lit(ADULT_KEEP))


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Drop adult and broken rows, then type id, budget, popularity, release_date and video.

    A present value that does not convert fails the job with an error naming
    the column; all other columns pass through unchanged.
    """
    kept = tables.keep_equal(raw, "adult", ADULT_KEEP, drop=True)
    typed = {c: C.convert_or_fail(F.col(c), t, c) for c, t in TYPED_COLUMNS}
    typed["video"] = C.flag_to_boolean(F.col("video"))
    return kept.select(*[typed.get(c, F.col(c)).alias(c) for c in METADATA_COLUMNS if c != "adult"])


def clean_film_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata without adult and broken rows, with typed id, budget, popularity, release date and video."""
    return clean_metadata(film_metadata(spark, tables_dir))


def adult_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows whose adult flag is neither True nor False (broken rows)."""
    return profile.domain_violations(film_metadata(spark, tables_dir), "adult", ADULT_VALUES)


def adult_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw adult text, null included."""
    return profile.value_counts(film_metadata(spark, tables_dir), "adult", "adult", "rows", dropna=False)


def video_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw video texts of kept rows, the boolean each becomes, and how many rows hold it."""
    kept = kept_metadata(spark, tables_dir)
    return kept.groupBy(F.col("video").alias("video_raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "video_raw", C.flag_to_boolean(F.col("video_raw")).alias("video"), "rows"
    )


def cast_metadata_if_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column over kept rows: present values, values that fail, and whether all convert."""
    kept = kept_metadata(spark, tables_dir)
    aggs = []
    for c, t in TYPED_COLUMNS:
        aggs += [
            F.count(C.blank_to_null(F.col(c))).alias(f"{c}__non_null"),
            F.count_if(C.fails_conversion(F.col(c), t)).alias(f"{c}__bad"),
        ]
    wide = kept.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(t.upper()).alias("target_type"),
            F.col(f"{c}__non_null").alias("non_null"),
            F.col(f"{c}__bad").alias("bad"),
            (F.col(f"{c}__bad") == 0).alias("converts"),
        )
        for c, t in TYPED_COLUMNS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_metadata_types(spark: SparkSession, tables_dir: str) -> None:
    """Fail, naming the column, if a kept metadata value does not convert to its type."""
    report = cast_metadata_if_clean(spark, tables_dir).filter(~F.col("converts")).collect()
    if report:
        cols = ", ".join(f"{r['column_name']} ({r['bad']} bad values)" for r in report)
        raise ValueError(f"metadata columns do not convert: {cols}")


def cast_if_clean(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Cast each column only if every present value converts; return the frame and the columns left as text.

    One aggregate pass decides all columns; a column with a bad value keeps
    its original text so the load can go on, and is reported back.
    """
    fails = df.agg(*[F.count_if(C.fails_conversion(F.col(c), t)).alias(c) for c, t in types.items()]).collect()[0]
    kept_text = [c for c in types if fails[c] > 0]
    for c in kept_text:
        warnings.warn(f"{fails[c]} value(s) of column {c} do not convert to {types[c]}; the column stays text", stacklevel=2)
    out = df.withColumns({c: C.convert(F.col(c), t) for c, t in types.items() if c not in kept_text})
    return out, kept_text


def cast_metadata_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed id, budget, popularity and release date of kept rows; any bad value fails the job."""
    kept = kept_metadata(spark, tables_dir)
    t = dict(TYPED_COLUMNS)
    return kept.select(
        C.convert_or_fail(F.col("id"), t["id"], "id").alias("id"),
        "imdb_id",
        "title",
        C.convert_or_fail(F.col("budget"), t["budget"], "budget").alias("budget"),
        C.convert_or_fail(F.col("popularity"), t["popularity"], "popularity").alias("popularity"),
        C.convert_or_fail(F.col("release_date"), t["release_date"], "release_date").alias("release_date"),
    )


def cast_metadata_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed id, budget, popularity and release date of every row; values that do not convert become null."""
    raw = film_metadata(spark, tables_dir)
    return raw.select(
        "adult",
        "imdb_id",
        "title",
        *[C.convert(F.col(c), t).alias(c) for c, t in TYPED_COLUMNS],
    )


def metadata_failure_reasons() -> Column:
    adult = F.col("adult")
    imdb_ok = F.coalesce(F.col("imdb_id").rlike("^" + P.IMDB_ID + r"\z"), F.lit(False))
    checks = [
        ("adult_true", adult.eqNullSafe(F.lit("True"))),
        ("adult_invalid", ~F.coalesce(adult.isin(*ADULT_VALUES), F.lit(False))),
        ("bad_id", C.convert(F.col("id"), "bigint").isNull()),
        ("bad_budget", C.fails_conversion(F.col("budget"), "bigint")),
        ("bad_popularity", C.fails_conversion(F.col("popularity"), "double")),
        ("bad_release_date", C.fails_conversion(F.col("release_date"), "date")),
        ("bad_imdb_id", ~imdb_ok),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def split_metadata_rows(spark: SparkSession, tables_dir: str, passing: sinks.Target, quarantine: sinks.Target) -> list[sinks.WriteResult]:
    """Write metadata rows failing validation to a quarantine table and passing rows to another."""
    checked = film_metadata(spark, tables_dir).withColumn("reasons", metadata_failure_reasons())
    failing = checked.filter(F.size("reasons") > 0).select("id", "imdb_id", "title", "reasons")
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    return [
        sinks.replace_table(clean, passing, "metadata_passing"),
        sinks.replace_table(failing, quarantine, "metadata_quarantine"),
    ]


def quarantine_metadata_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows failing validation with every reason; writes them apart from passing rows."""
    root = sinks.scratch_dir(spark, "metadata-split")
    passing, quarantine = sinks.Target.path(f"{root}/passing"), sinks.Target.path(f"{root}/quarantine")
    split_metadata_rows(spark, tables_dir, passing, quarantine)
    return sinks.read_target(spark, quarantine)


def duplicate_metadata_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata ids held by several kept rows; each multiplies rows in the film join."""
    kept = kept_metadata(spark, tables_dir)
    whole_row = F.struct(*[F.col(c) for c in METADATA_COLUMNS])
    return (
        kept.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.count_distinct("imdb_id").alias("imdb_ids"),
        )
        .filter(F.col("rows") >= 2)
    )


def metadata_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metadata column: type, null count and non-null count."""
    return profile.column_profile(film_metadata(spark, tables_dir))


def describe_metadata_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the numeric metadata columns."""
    return profile.describe_numeric(film_metadata(spark, tables_dir), NUMERIC_COLUMNS)


def approx_metadata_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles (rank error well under 1%) of the numeric metadata columns."""
    out = approx.approx_quantiles(film_metadata(spark, tables_dir), NUMERIC_COLUMNS, [0.25, 0.5, 0.75])
    return out.select("column_name", "n", F.col("p0").alias("q25"), F.col("p1").alias("median"), F.col("p2").alias("q75"))


def sample_metadata_rows(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` metadata rows drawn at random without replacement (fixed seed)."""
    return tables.sample_rows(film_metadata(spark, tables_dir), n, seed)

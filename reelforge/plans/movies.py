"""Reconciliation of cleaned scraped films with cleaned metadata.

The two sources are paired on the film-database id (null ids never match).
The metadata wins conflicts; scraped runtime, budget and box office fill in
where the metadata says 0 (unknown).  Reports compare the two sources field
by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.patterns import IMDB_ID
from reelforge.operators import profile, reconcile, tables
from reelforge.plans.metadata import check_metadata_types, clean_metadata
from reelforge.plans.wiki import clean_wiki_movies
from reelforge.sources.sinks import work_root
from reelforge.sources.tables import film_metadata

# The movies table: output column -> column of the joined pair.
MOVIES_COLUMNS = (
    ("imdb_id", "imdb_id"), ("kaggle_id", "id"), ("title", "title_kaggle"), ("original_title", "original_title"),
    ("tagline", "tagline"), ("belongs_to_collection", "belongs_to_collection"), ("wikipedia_url", "url"),
    ("imdb_link", "imdb_link"), ("runtime", "runtime"), ("budget", "budget_kaggle"), ("revenue", "revenue"),
    ("release_date", "release_date_kaggle"), ("popularity", "popularity"), ("vote_average", "vote_average"),
    ("vote_count", "vote_count"), ("genres", "genres"), ("original_language", "original_language"),
    ("overview", "overview"), ("spoken_languages", "spoken_languages"), ("country", "country"),
    ("production_companies", "production_companies"), ("production_countries", "production_countries"),
    ("distributor", "distributor"), ("producers", "producers"), ("director", "director"),
    ("starring", "starring"), ("cinematography", "cinematography"), ("editors", "editors"),
    ("writers", "writers"), ("composers", "composers"), ("based_on", "based_on"),
)

# Metadata fields filled from the scraped value when the metadata holds 0.
ZERO_FILLS = (("runtime", "runtime", "running_time"), ("budget", "budget_kaggle", "budget_wiki"), ("revenue", "revenue", "box_office"))

# A pair is probably two different films when the scraped release is after
# the first date and the metadata release before the second.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_METADATA_BEFORE = "1965-01-01"


# Scraped columns that the comparisons with metadata need.
COMPARED_COLUMNS = ("imdb_id", "ordinal", "title", "running_time", "budget", "box_office", "release_date")


def joined_pairs(spark: SparkSession, tables_dir: str, wiki_columns: Sequence[str] | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Every pair of cleaned scraped film and cleaned metadata row with the same imdb_id.

    Columns present on both sides carry ``_wiki`` / ``_kaggle`` suffixes;
    ``wiki_columns`` names the scraped columns to keep (default: all), ``ids``
    is a table of the ``imdb_id`` values to pair (default: all).  A metadata value that does not convert fails the job even if its row pairs
    with nothing or its column is not asked for.
    """
    check_metadata_types(spark, tables_dir)
    # The cleaned records are written to the shared work folder: the join then
    # shuffles both sides afresh, which lets adaptive execution split a
    # metadata id repeated very many times (a side that inherits the
    # deduplication's partitioning cannot be split).
    work_root(spark)
    wiki = clean_wiki_movies(spark, tables_dir, ids)
    wiki = wiki.select(*(wiki_columns or wiki.columns)).checkpoint(eager=True)
    raw = film_metadata(spark, tables_dir)
    meta = clean_metadata(raw if ids is None else raw.join(ids, "imdb_id", "left_semi"))
    # Scraped ids are always tt plus seven digits, so metadata rows with any
    # other id (0, empty, junk) cannot pair; dropping them before the shuffle
    # also keeps a repeated junk id from becoming one oversized join key.
    meta = meta.filter(F.col("imdb_id").rlike("^" + IMDB_ID + r"\z"))
    return reconcile.join_with_suffixes(wiki, meta, "imdb_id", ("_wiki", "_kaggle"))


def join_wiki_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired films with both sources' competing values side by side."""
    pairs = joined_pairs(spark, tables_dir, COMPARED_COLUMNS)
    return pairs.select(
        "imdb_id",
        "ordinal",
        F.col("id").alias("kaggle_id"),
        "title_wiki",
        "title_kaggle",
        "running_time",
        "runtime",
        "budget_wiki",
        F.col("budget_kaggle").cast("double").alias("budget_kaggle"),
        "box_office",
        "revenue",
        "release_date_wiki",
        "release_date_kaggle",
    )


def movies_from_pairs(pairs: DataFrame) -> DataFrame:
    """The 31-column movies table from joined pairs: metadata wins, scraped values fill zeros."""
    filled = {
        out: reconcile.fill_from_fallback(F.col(meta).cast("double"), F.col(wiki)) for out, meta, wiki in ZERO_FILLS
    }
    cols = [filled.get(out, F.col(src)).alias(out) for out, src in MOVIES_COLUMNS]
    return pairs.select(*cols)


def release_conflict():
    return reconcile.date_conflict(
        F.col("release_date_wiki"), CONFLICT_WIKI_AFTER, F.col("release_date_kaggle"), CONFLICT_METADATA_BEFORE
    )


def build_movies(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """The movies table: every matched pair, metadata values first, unknown zeros filled from the scraped film."""
    return movies_from_pairs(joined_pairs(spark, tables_dir, ids=ids))


def build_movies_without_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies table without pairs whose release dates say they are different films."""
    pairs = joined_pairs(spark, tables_dir).filter(~F.coalesce(release_conflict(), F.lit(False)))
    return movies_from_pairs(pairs)


def title_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose titles differ exactly (null on either side counts as different)."""
    j = join_wiki_metadata(spark, tables_dir)
    return reconcile.column_mismatches(j, "title_wiki", "title_kaggle").select(
        "imdb_id", "ordinal", "kaggle_id", "title_wiki", "title_kaggle"
    )


def missing_metadata_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose metadata title is null or empty."""
    j = join_wiki_metadata(spark, tables_dir)
    return profile.missing_rows(j, "title_kaggle", blank=True).select("imdb_id", "ordinal", "kaggle_id", "title_wiki")


def release_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with a recent scraped release date and an old metadata release date."""
    j = join_wiki_metadata(spark, tables_dir)
    return j.filter(release_conflict()).select(
        "imdb_id", "ordinal", "kaggle_id", "release_date_wiki", "release_date_kaggle"
    )


def fill_zero_from_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime, budget and revenue per pair: metadata unless it is 0, then the scraped value."""
    j = join_wiki_metadata(spark, tables_dir)
    return j.select(
        "imdb_id",
        "ordinal",
        "kaggle_id",
        *[reconcile.fill_from_fallback(F.col(meta), F.col(wiki)).alias(out) for out, meta, wiki in ZERO_FILLS],
    )


# Axes of the grid of paired values, and the source on each.
AXES = (("x", "wiki"), ("y", "metadata"))
# Fields that both sources state as numbers: name, scraped column, metadata column.
NUMERIC_PAIRS = (("runtime", "running_time", "runtime"), ("budget", "budget_wiki", "budget_kaggle"), ("revenue", "box_office", "revenue"))


def paired_source_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (scraped, metadata) value pairs for runtime, budget and revenue, nulls read as 0."""
    return reconcile.paired_values(join_wiki_metadata(spark, tables_dir), NUMERIC_PAIRS)


def source_value_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How scraped and metadata values relate, as a grid of 20 by 20 bins of about equally many films each."""
    grid = reconcile.paired_value_grid(join_wiki_metadata(spark, tables_dir), NUMERIC_PAIRS, bins=20)
    bins = [F.col(f"{axis}_bin").alias(f"{source}_bin") for axis, source in AXES]
    return grid.select("field", *bins, *[F.col(f"{axis}_{edge}").alias(f"{source}_{edge}") for axis, source in AXES for edge in ("low", "high")], "pairs")


def paired_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of scraped and metadata release date occurs among joined films, null counting as a value."""
    j = join_wiki_metadata(spark, tables_dir)
    return j.groupBy("release_date_wiki", "release_date_kaggle").agg(F.count(F.lit(1)).alias("pairs"))


def box_office_below_billion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped box office under one billion dollars next to metadata revenue (null read as 0)."""
    j = join_wiki_metadata(spark, tables_dir)
    return tables.filter_compare(j, "box_office", "<", 1e9).select(
        "imdb_id", "ordinal", "kaggle_id", "box_office", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )


def id_overlap(wiki_ids: DataFrame, meta_ids: DataFrame) -> DataFrame:
    """One row per id with its row count on each side (null ids kept apart, never matched)."""
    w = wiki_ids.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("w"))
    m = meta_ids.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("m"))
    matched = w.filter(F.col("imdb_id").isNotNull()).join(m.filter(F.col("imdb_id").isNotNull()), "imdb_id", "full_outer")
    nulls = w.filter(F.col("imdb_id").isNull()).withColumn("m", F.lit(None).cast("long")).unionByName(
        m.filter(F.col("imdb_id").isNull()).withColumn("w", F.lit(None).cast("long")).select("imdb_id", "w", "m")
    )
    return matched.unionByName(nulls)


def source_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two cleaned sources overlap: rows on each side, pairs, and rows without a partner.

    Both sides are reduced to row counts per id first, so the overlap is one
    join of two per-id tables.
    """
    overlap = id_overlap(
        clean_wiki_movies(spark, tables_dir).select("imdb_id"),
        clean_metadata(film_metadata(spark, tables_dir)).select("imdb_id"),
    )
    w, m = F.coalesce(F.col("w"), F.lit(0)), F.coalesce(F.col("m"), F.lit(0))
    totals = overlap.agg(
        F.sum(w).alias("wiki_rows"),
        F.sum(m).alias("metadata_rows"),
        F.sum(w * m).alias("joined_rows"),
        F.sum(F.when(m == 0, w).otherwise(0)).alias("wiki_unmatched"),
        F.sum(F.when(w == 0, m).otherwise(0)).alias("metadata_unmatched"),
    )
    names = ["wiki_rows", "metadata_rows", "joined_rows", "wiki_unmatched", "metadata_unmatched"]
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("value")) for n in names]))
    return totals.select(rows.alias("r")).select("r.*")


def source_disagreement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competing field: pairs where both values are null, one is, they agree, or they differ."""
    j = join_wiki_metadata(spark, tables_dir)
    return reconcile.agreement_counts(
        j,
        [
            ("title", "title_wiki", "title_kaggle"),
            ("runtime", "running_time", "runtime"),
            ("budget", "budget_wiki", "budget_kaggle"),
            ("revenue", "box_office", "revenue"),
            ("release_date", "release_date_wiki", "release_date_kaggle"),
        ],
    )


def movies_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null count and non-null count of every movies column."""
    return profile.column_profile(build_movies(spark, tables_dir))


def constant_movie_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies columns holding one value (null counts as a value) in every row."""
    return profile.constant_columns(build_movies(spark, tables_dir))

"""Loading the film catalogue into its target tables.

``run_etl`` reads the three raw inputs with declared schemas, builds
``movies`` and ``movies_with_ratings``, replaces both, and appends the raw
ratings to ``ratings`` in arrival-order batches.  Each stage is named; the
first failing stage stops the run with an error naming it, and tables written
before it stay written.  Ratings loads can also be resumed (append exactly
what is missing) or replaced wholesale, which makes reruns safe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators import tables
from reelforge.plans import metadata as meta_plan
from reelforge.plans.movies import build_movies
from reelforge.plans.ratings import RATING_COLUMNS, movies_with_ratings
from reelforge.sources import files, sinks
from reelforge.sources.ledger import BatchLedger
from reelforge.sources.tables import (
    METADATA,
    METADATA_SCHEMA,
    RATINGS,
    RATINGS_SCHEMA,
    WIKI_RECORDS,
    loaded_ratings,
    read_table,
    table_path,
    user_ratings,
)

BATCH_ROWS = 1_000_000


@dataclass(frozen=True)
class Targets:
    movies: sinks.Target
    movies_with_ratings: sinks.Target
    ratings: sinks.Target

    @staticmethod
    def named(database: str) -> "Targets":
        """Catalog tables ``movies``, ``movies_with_ratings`` and ``ratings`` of a database."""
        return Targets(*[sinks.Target.table(f"{database}.{t}") for t in ("movies", "movies_with_ratings", "ratings")])

    @staticmethod
    def under(root: str) -> "Targets":
        return Targets(
            sinks.Target.path(f"{root}/movies"),
            sinks.Target.path(f"{root}/movies_with_ratings"),
            sinks.Target.path(f"{root}/ratings"),
        )


class StageError(RuntimeError):
    """A named stage of the load failed."""


def _stage(name: str, fn):
    """Run one named stage; its Spark jobs carry the stage name as their description."""
    sc = SparkSession.active().sparkContext
    sc.setJobDescription(f"film load: {name}")
    try:
        return fn()
    except Exception as exc:
        raise StageError(f"stage '{name}' failed: {exc}") from exc
    finally:
        sc.setJobDescription(None)


def ratings_in_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings with their 0-based arrival position (file order)."""
    positioned = sinks.file_order_positions(spark, table_path(tables_dir, RATINGS))
    return positioned.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA.fields], "position"
    )


def run_etl(
    spark: SparkSession, tables_dir: str, targets: Targets, batch_rows: int = BATCH_ROWS
) -> list[sinks.WriteResult]:
    """The full load: replace movies and movies_with_ratings, append the raw ratings.

    Returns one write result per table written, in write order.
    """
    _stage("read inputs", lambda: [read_table(spark, tables_dir, t).schema for t in (WIKI_RECORDS, METADATA, RATINGS)])
    return _load(spark, tables_dir, user_ratings(spark, tables_dir), targets,
                 lambda: append_ratings(spark, tables_dir, targets.ratings, batch_rows))


def run_etl_from_files(
    spark: SparkSession, records_json: str, metadata_csv: str, ratings_csv: str, targets: Targets, batch_rows: int = BATCH_ROWS
) -> list[sinks.WriteResult]:
    """The full load from its raw files: a JSON array of scraped records and two headed CSV files.

    A record's position in the array is its ordinal.  An empty CSV field is
    null; all other text stays as it is, line breaks included.  Records and
    metadata are parsed once, into the shared work folder, which is emptied at
    the end; the ratings file is read in place.
    """
    work = sinks.scratch_dir(spark, "raw-inputs")

    def parse() -> None:
        files.read_json_array_records(spark, records_json).write.parquet(table_path(work, WIKI_RECORDS))
        metadata = files.read_csv(spark, metadata_csv, METADATA_SCHEMA, multi_line=True, na_values=[""])
        metadata.write.parquet(table_path(work, METADATA))

    try:
        _stage("read inputs", parse)
        return _load(spark, work, files.read_csv(spark, ratings_csv, RATINGS_SCHEMA), targets,
                     lambda: append_ratings_csv(spark, ratings_csv, targets.ratings, batch_rows))
    finally:
        sinks.drop_scratch(spark, work)


def _load(
    spark: SparkSession, tables_dir: str, ratings: DataFrame, targets: Targets, append: Callable[[], sinks.WriteResult]
) -> list[sinks.WriteResult]:
    _stage("check metadata types", lambda: meta_plan.check_metadata_types(spark, tables_dir))
    movies = _stage("build movies", lambda: build_movies(spark, tables_dir))
    results = [_stage("load movies", lambda: sinks.replace_table(movies, targets.movies, "movies"))]
    # The written movies table is the input of the next stage, so the
    # reconciliation is not computed twice.
    enriched = _stage(
        "build movies_with_ratings",
        lambda: movies_with_ratings(sinks.read_target(spark, targets.movies), ratings),
    )
    results.append(
        _stage(
            "load movies_with_ratings",
            lambda: sinks.replace_table(enriched, targets.movies_with_ratings, "movies_with_ratings"),
        )
    )
    results.append(_stage("load ratings", append))
    return results


def run_movie_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full load into a fresh folder and return what each table write delivered."""
    targets = Targets.under(sinks.scratch_dir(spark, "movie-etl"))
    results = run_etl(spark, tables_dir, targets)
    return sinks.audit_table(spark, results).select("table_name", "write_mode", "rows_written")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full load and report rows written, seconds taken and finish time per table."""
    targets = Targets.under(sinks.scratch_dir(spark, "movie-etl"))
    results = run_etl(spark, tables_dir, targets)
    return sinks.audit_table(spark, results).select("table_name", "rows_written", "elapsed_seconds", "finished_at")


def refresh(spark: SparkSession, tables_dir: str, movies_target: sinks.Target) -> sinks.WriteResult:
    """Rebuild movies from the scraped records and metadata and replace the movies table."""
    return sinks.replace_table(build_movies(spark, tables_dir), movies_target, "movies")


def refresh_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the movies table (ratings untouched) and return what it now holds."""
    target = sinks.Target.path(f"{sinks.scratch_dir(spark, 'refresh')}/movies")
    refresh(spark, tables_dir, target)
    return sinks.read_target(spark, target)


def create_movies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a new movies table from built movies (refusing an existing one) and return its rows."""
    target = sinks.Target.path(f"{sinks.scratch_dir(spark, 'create')}/movies")
    sinks.create_table(build_movies(spark, tables_dir), target, "movies")
    return sinks.read_target(spark, target)


def _existing_ratings_target(spark: SparkSession, tables_dir: str, name: str) -> sinks.Target:
    """A ratings target holding what ``loaded_ratings`` holds, in a fresh folder."""
    target = sinks.Target.path(f"{sinks.scratch_dir(spark, name)}/ratings")
    sinks.replace_table(loaded_ratings(spark, tables_dir), target, "ratings")
    return target


def append_ratings(spark: SparkSession, tables_dir: str, target: sinks.Target, batch_rows: int = BATCH_ROWS,
                   ledger: str | None = None) -> sinks.WriteResult:
    """Append every raw rating to the target in arrival-order batches, without looking at its content.

    ``ledger`` names a folder that records committed batches; a load that was
    stopped goes on from there when it is called again with the same folder.
    """
    path = table_path(tables_dir, RATINGS)
    book = BatchLedger(spark, ledger, batch_rows) if ledger else None
    return sinks.append_files_in_batches(spark, path, target, RATINGS_SCHEMA, batch_rows, "ratings", book)


def append_ratings_csv(spark: SparkSession, csv_path: str, target: sinks.Target, batch_rows: int = BATCH_ROWS) -> sinks.WriteResult:
    """Append a raw ratings CSV export (header, declared schema) in arrival-order batches.

    Positions come from the file splits, so the file is never copied to find
    its order; the batches are staged once and appended one by one.
    """
    raw = files.read_csv(spark, csv_path, RATINGS_SCHEMA)
    return sinks.append_in_batches(files.arrival_positions(raw), target, "position", batch_rows, "ratings")


def append_ratings_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all raw ratings to an existing ratings target; return the target's content afterwards."""
    target = _existing_ratings_target(spark, tables_dir, "append")
    append_ratings(spark, tables_dir, target)
    return sinks.read_target(spark, target)


def resume(spark: SparkSession, source: DataFrame, target: sinks.Target) -> tuple[DataFrame, sinks.WriteResult]:
    """Append to the target exactly the rows it lacks, so it equals the source as a multiset.

    The missing rows are computed once and staged before they are appended,
    so the result does not change under the append; a second run appends
    nothing.
    """
    current = sinks.read_target(spark, target)
    missing = tables.multiset_difference(source.select(*RATING_COLUMNS), current.select(*RATING_COLUMNS), RATING_COLUMNS)
    staged = sinks.Target.path(sinks.scratch_dir(spark, "resume-staging"))
    sinks.replace_table(missing, staged, "ratings_missing")
    written = sinks.write_counted(sinks.read_target(spark, staged), target, "append", "ratings")
    return sinks.read_target(spark, staged), written


def resume_ratings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish a stopped ratings load; return only the rows appended."""
    target = _existing_ratings_target(spark, tables_dir, "resume")
    appended, _ = resume(spark, user_ratings(spark, tables_dir), target)
    return appended


def reload_ratings_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the ratings target with the raw ratings; return the target's content."""
    target = _existing_ratings_target(spark, tables_dir, "reload")
    sinks.replace_table(user_ratings(spark, tables_dir), target, "ratings")
    return sinks.read_target(spark, target)

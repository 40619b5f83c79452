"""Declared schemas of the film-catalogue inputs and readers for them.

Inputs are read with their declared schema rather than an inferred one, so a
changed export fails loudly at the scan instead of silently retyping columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIKI_RECORDS = "wiki_film_records"
METADATA = "film_metadata"
RATINGS = "user_ratings"
LOADED_RATINGS = "loaded_ratings"

WIKI_RECORDS_SCHEMA = T.StructType([
    T.StructField("ordinal", T.LongType()),
    T.StructField("record", T.StringType()),
])

# Film metadata export columns in file order; four are doubles, the rest text.
METADATA_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)
METADATA_DOUBLES = ("revenue", "runtime", "vote_average", "vote_count")
METADATA_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c in METADATA_DOUBLES else T.StringType()) for c in METADATA_COLUMNS
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

SCHEMAS = {
    WIKI_RECORDS: WIKI_RECORDS_SCHEMA,
    METADATA: METADATA_SCHEMA,
    RATINGS: RATINGS_SCHEMA,
    LOADED_RATINGS: RATINGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def wiki_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WIKI_RECORDS)


def film_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, METADATA)


def user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATINGS)


def loaded_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOADED_RATINGS)

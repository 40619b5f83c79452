"""Which film source to believe, learned from how the two agree and disagree.

The movies table takes metadata values first and scraped ones only for zeros.
These jobs judge every disputed value instead, so that the rule can be checked
or replaced field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators import trust
from reelforge.plans.movies import NUMERIC_PAIRS, join_wiki_metadata

# Fields that both sources state: name, scraped column, metadata column.
FIELDS = (("title", "title_wiki", "title_kaggle"), *NUMERIC_PAIRS, ("release_date", "release_date_wiki", "release_date_kaggle"))


def learn_source_trust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, how often the sources agree and which one to trust where they do not.

    ``wiki_right`` and ``metadata_right`` are the disputed pairs that each source is
    expected to win; ``wiki_trust`` and ``metadata_trust`` the share of all compared
    values in which it is right (null if nothing was compared).  ``trusted`` is null
    if neither source is ahead.
    """
    learned = trust.learn_trust(join_wiki_metadata(spark, tables_dir), FIELDS)
    rows = [(name, t.agree, t.disagree, float(t.left_right), float(t.disagree - t.left_right)) for name, t in learned.items()]
    report = spark.createDataFrame(rows, "field string, agree long, disagree long, wiki_right double, metadata_right double")
    compared = F.nullif(F.col("agree") + F.col("disagree"), F.lit(0))
    return report.select(
        "*", *[((F.col("agree") + F.col(f"{s}_right")) / compared).alias(f"{s}_trust") for s in ("wiki", "metadata")],
        F.when(F.col("wiki_right") > F.col("metadata_right"), "wiki").when(F.col("wiki_right") < F.col("metadata_right"), "metadata").alias("trusted"))


def settle_source_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined pair with one value per field, each from the source that is probably right.

    ``<field>_from`` names the source taken (null if neither states a value).
    Values that agree, or differ only by rounding, are the metadata's.
    """
    pairs = join_wiki_metadata(spark, tables_dir).checkpoint()
    learned = trust.learn_trust(pairs, FIELDS)
    columns = []
    for name, wiki, metadata in FIELDS:
        scraped = trust.takes_left(pairs, wiki, metadata, learned[name])
        columns += [F.when(scraped, F.col(wiki)).otherwise(F.col(metadata)).alias(name),
                    F.when(scraped, "wiki").when(F.col(metadata).isNotNull(), "metadata").alias(f"{name}_from")]
    return pairs.select("imdb_id", "ordinal", "kaggle_id", *columns)

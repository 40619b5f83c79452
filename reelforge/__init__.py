"""reelforge: clean, profile, reconcile and load messy film-catalogue data on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators built from Spark's
own expressions, plus the film-catalogue jobs composed from them:

* ``reelforge.sources``   readers for ragged JSON records, CSV exports, Parquet
  tables, and table sinks (replace, create, batched append, load audit).
* ``reelforge.functions`` column expressions: JSON value handling, money, date
  and duration parsing, strict and lenient casts.
* ``reelforge.operators`` generic table operators: record filtering and
  widening, synonym merging, deduplication, pivots, joins, profiling and
  approximate aggregates.
* ``reelforge.plans``     the film-catalogue jobs (clean, reconcile, enrich,
  load, report), each a function of ``(spark, tables_dir)``.
* ``reelforge.streaming`` incremental ingestion and aggregation of ratings with
  Structured Streaming.
"""

__version__ = "0.1.0"

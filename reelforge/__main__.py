"""Command line for the film-catalogue load.

    python -m reelforge run-etl --tables /data/film_tables --target /warehouse/films
    python -m reelforge load-files --records films.json --metadata metadata.csv --ratings ratings.csv --database films
    python -m reelforge refresh-movies --tables ... --target ...
    python -m reelforge resume-ratings --tables ... --target ...
    python -m reelforge append-ratings --tables ... --target ... --ledger /loads/ratings
    python -m reelforge verify-ratings --tables ... --target ...
    python -m reelforge report data_quality_report --tables ... --output /reports/quality
    python -m reelforge stream-counts --landing /landing/ratings --output ... --checkpoint ...

On a cluster, ship the package (``--py-files reelforge.zip``) and submit
``reelforge/__main__.py`` with the same arguments.  Every job of
``reelforge.plans`` that takes ``(spark, tables_dir)`` can be written out with
``report``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from reelforge.plans import audience, key_synonyms, linking, load, metadata, movies, quality, rating_profiles, ratings, source_trust, streams, wiki
from reelforge.sources import sinks
from reelforge.sources.tables import user_ratings
from reelforge.streaming import ratings as S


def jobs() -> dict:
    out = {}
    for module in (wiki, key_synonyms, metadata, movies, linking, source_trust, ratings, rating_profiles, audience, quality, streams, load):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code and code.co_varnames[:2] == ("spark", "tables_dir") and returns in ("DataFrame", DataFrame):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelforge", description="Film-catalogue load and reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    verify = sub.add_parser("verify-ratings", help="fail unless the ratings target holds every raw rating")
    verify.add_argument("--tables", required=True)
    verify.add_argument("--target", required=True)
    for name in ("run-etl", "refresh-movies", "resume-ratings"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder with one Parquet table per input")
        p.add_argument("--target", required=True, help="folder under which the tables are written")
        p.add_argument("--batch-rows", type=int, default=load.BATCH_ROWS)
    append = sub.add_parser("append-ratings", help="append all raw ratings in batches; called again, a stopped load goes on")
    append.add_argument("--tables", required=True)
    append.add_argument("--target", required=True)
    append.add_argument("--ledger", required=True, help="folder that records the batches of this load")
    append.add_argument("--batch-rows", type=int, default=load.BATCH_ROWS)
    raw = sub.add_parser("load-files", help="the full load from its raw files")
    raw.add_argument("--records", required=True, help="JSON array of scraped film records")
    raw.add_argument("--metadata", required=True, help="film metadata CSV with a header")
    raw.add_argument("--ratings", required=True, help="ratings CSV with a header")
    where = raw.add_mutually_exclusive_group(required=True)
    where.add_argument("--target", help="folder under which the tables are written")
    where.add_argument("--database", help="existing catalog database that gets the named tables")
    raw.add_argument("--batch-rows", type=int, default=load.BATCH_ROWS)
    for name in ("stream-ingest", "stream-counts", "stream-totals", "stream-daily"):
        p = sub.add_parser(name, help="follow a landing folder of ratings files (--once: consume what is there and stop)")
        p.add_argument("--landing", required=True, help="folder (or file) of ratings Parquet files")
        p.add_argument("--output", required=True, help="target, change-log or daily-volume folder")
        p.add_argument("--checkpoint", required=True, help="checkpoint folder that records progress")
        p.add_argument("--max-files", type=int, default=None)
        p.add_argument("--once", action="store_true")
    rep = sub.add_parser("report")
    rep.add_argument("job", choices=sorted(jobs()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--output", required=True, help="Parquet folder the job's rows are written to")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reelforge {args.command}").getOrCreate()
    if args.command.startswith("stream-"):
        stream = S.ratings_stream(spark, args.landing, args.max_files)
        start = {
            "stream-ingest": S.ingest,
            "stream-counts": S.running_counts,
            "stream-totals": S.running_totals,
            "stream-daily": S.daily_volume,
        }[args.command]
        query = start(stream, args.output, args.checkpoint, available_now=args.once)
        query.awaitTermination()
        return
    if args.command == "run-etl":
        results = load.run_etl(spark, args.tables, load.Targets.under(args.target), args.batch_rows)
    elif args.command == "load-files":
        targets = load.Targets.named(args.database) if args.database else load.Targets.under(args.target)
        results = load.run_etl_from_files(spark, args.records, args.metadata, args.ratings, targets, args.batch_rows)
    elif args.command == "refresh-movies":
        results = [load.refresh(spark, args.tables, load.Targets.under(args.target).movies)]
    elif args.command == "append-ratings":
        results = [load.append_ratings(spark, args.tables, load.Targets.under(args.target).ratings, args.batch_rows, args.ledger)]
    elif args.command == "verify-ratings":
        target = load.Targets.under(args.target).ratings
        report = ratings.reconcile_ratings(user_ratings(spark, args.tables), sinks.read_target(spark, target))
        ratings.assert_reconciled(report)
        print(json.dumps({"table": "ratings", "reconciled": True}))
        return
    elif args.command == "resume-ratings":
        target = load.Targets.under(args.target).ratings
        _, written = load.resume(spark, user_ratings(spark, args.tables), target)
        results = [written]
    else:
        df = jobs()[args.job](spark, args.tables)
        results = [sinks.replace_table(df, sinks.Target.path(args.output), args.job)]
    for r in results:
        print(json.dumps({"table": r.table_name, "mode": r.write_mode, "rows": r.rows_written,
                          "seconds": round(r.elapsed_seconds, 3)}))


if __name__ == "__main__":
    main()

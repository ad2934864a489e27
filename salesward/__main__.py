"""Command-line runner for the warehouse pipelines.

    python -m salesward refresh --tables DIR --warehouse DIR [--drop-folder DIR]
    python -m salesward load    --tables DIR --warehouse DIR
    python -m salesward facts   --warehouse DIR
    python -m salesward reports --warehouse DIR
    python -m salesward stream  --drop-folder DIR --tables DIR --output DIR [--continuous]
    python -m salesward job NAME --tables DIR [--output DIR]

``--tables`` holds the record tables (rep_records, txn_records and
feed_files as Parquet); ``--warehouse`` receives the written tables, which are
published as views of the catalog.  ``facts`` and ``reports`` read the views
that ``load`` or ``refresh`` published, so the catalog must outlast the command
(a Hive metastore).  Without ``--master`` the session comes from spark-submit
or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(args) -> SparkSession:
    if args.master and args.master.startswith("local"):
        from salesward.session import local_session

        return local_session(args.master[len("local["):-1] or "*")
    builder = SparkSession.builder.appName("salesward")
    if args.master:
        builder = builder.master(args.master)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesward", description="Sales-rep warehouse on Spark")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "load"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--schema", help="schema of the published views; default: the current one")
        if name == "refresh":
            p.add_argument("--drop-folder", help="read feed files from this folder instead of feed_files")
    for name in ("facts", "reports"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--schema", help="schema of the published views; default: the current one")
    p = sub.add_parser("stream")
    p.add_argument("--drop-folder", required=True)
    p.add_argument("--tables", required=True, help="record tables holding the loaded rosters")
    p.add_argument("--output", required=True)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--output", help="write the result as Parquet here; default: show it")
    args = parser.parse_args(argv)

    spark = _session(args)
    from salesward import jobs
    from salesward.plans import refresh
    from salesward.sinks.publish import Warehouse
    from salesward.sources.feed import read_drop_folder, read_feed_table
    from salesward.sources.records import read_rep_records, read_txn_records

    if args.command in ("refresh", "load", "facts", "reports"):
        wh = Warehouse(spark, args.warehouse, args.schema)
        if args.command == "facts":
            published = refresh.refresh_fact_tables(wh)
        elif args.command == "reports":
            published = refresh.publish_reports(wh)
        else:
            reps, txns = read_rep_records(spark, args.tables), read_txn_records(spark, args.tables)
            if args.command == "load":
                published = refresh.load_star_schema(wh, reps, txns)
            else:
                files = read_drop_folder(spark, args.drop_folder) if args.drop_folder else read_feed_table(spark, args.tables)
                result = refresh.warehouse_refresh(wh, reps, txns, files)
                published = result.published
                for step in result.steps:
                    print(" | ".join(step))
        refresh.published_sizes(wh, published).show(100, False)
    elif args.command == "stream":
        from salesward.plans import star
        from salesward.sources.feed import stream_drop_folder
        from salesward.streaming.ingest import run_feed_stream

        reps = star.build_reps(star.roster_listings(read_rep_records(spark, args.tables)))
        query = run_feed_stream(spark, stream_drop_folder(spark, args.drop_folder), f"{args.output}/out",
                                f"{args.output}/checkpoint", reps, available_now=not args.continuous)
        query.awaitTermination()
    elif args.command == "job":
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

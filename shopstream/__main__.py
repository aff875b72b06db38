"""Command-line entry points.

    python -m shopstream [--checkpoint-dir C] ingest --source S [--fallback F] --table T --summaries O
    python -m shopstream als (--source S [--fallback F] | --table T) --recs R
    python -m shopstream report --summaries O
    python -m shopstream redeliver --delivery D --table T
    python -m shopstream landing --landing L --table T
    python -m shopstream load-recs --recs R [--quarantine Q]
    python -m shopstream lookup --recs R --lookups L [--out O]

Run them with ``python -m shopstream`` against a configured Spark
installation, or submit ``shopstream/__main__.py`` with ``spark-submit``;
every location is a Hadoop-compatible URI.
"""

from __future__ import annotations

import argparse
import logging
import sys

from shopstream.plans import jobs
from shopstream.session import build_session
from shopstream.sources.csv_events import read_event_csv


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shopstream", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument(
        "--checkpoint-dir",
        help="shared folder for checkpoints, used only when the cluster configuration names none",
    )
    sub = p.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="clean the raw CSV export into the event table and write summaries")
    ingest.add_argument("--source", required=True)
    ingest.add_argument("--fallback")
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--summaries", required=True)

    als = sub.add_parser("als", help="train implicit ALS, report hold-out RMSE, write top-k lists")
    source = als.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="raw CSV export to clean and train from")
    source.add_argument("--table", help="clean event table written by ingest, read column-pruned")
    als.add_argument("--fallback")
    als.add_argument("--recs", required=True)
    als.add_argument("--k", type=int, default=10)

    report = sub.add_parser("report", help="print the dashboard summary tables")
    report.add_argument("--summaries", required=True)

    redeliver = sub.add_parser("redeliver", help="replace the dates a corrected export covers")
    redeliver.add_argument("--delivery", required=True)
    redeliver.add_argument("--table", required=True)

    landing = sub.add_parser("landing", help="ingest every landed CSV file into the event table")
    landing.add_argument("--landing", required=True)
    landing.add_argument("--table", required=True)

    load = sub.add_parser("load-recs", help="load stored recommendation files, quarantining damaged lines")
    load.add_argument("--recs", required=True)
    load.add_argument("--quarantine")

    lookup = sub.add_parser("lookup", help="labelled top-ten stored items for each recommendation-page lookup")
    lookup.add_argument("--recs", required=True, help="folder of stored recommendation files")
    lookup.add_argument("--lookups", required=True, help="Parquet table (lookup_id, selected_user, typed_user)")
    lookup.add_argument("--out", help="write the report as Parquet here instead of printing it")
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"shopstream-{args.command}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.command == "ingest":
        jobs.ingest_clean_job(spark, args.source, args.fallback, args.table, args.summaries)
        print("ingest completed")
    elif args.command == "als":
        if args.table:
            report = jobs.train_recommend_from_table(spark, args.table, args.recs, k=args.k)
        else:
            report = jobs.train_recommend_job(spark, args.source, args.fallback, args.recs, k=args.k)
        rmse = "n/a" if report.rmse is None else f"{report.rmse:.4f}"
        print(f"RMSE: {rmse} over {report.scored_pairs} held-out pairs; recommendations in {args.recs}")
    elif args.command == "report":
        jobs.summary_report(spark, args.summaries).orderBy("summary", "rank").show(truncate=False)
    elif args.command == "redeliver":
        jobs.ingest_redelivery(spark, read_event_csv(spark, args.delivery), args.table)
        print("re-delivery merged")
    elif args.command == "landing":
        jobs.ingest_landing(spark, args.landing, args.table)
        print("landing ingest completed")
    elif args.command == "load-recs":
        users = jobs.load_stored_recommendations(spark, args.recs, args.quarantine).count()
        print(f"{users} users with a current list")
    elif args.command == "lookup":
        report = jobs.lookup_report(spark, args.recs, spark.read.parquet(args.lookups))
        if args.out:
            report.write.mode("overwrite").parquet(args.out)
            print(f"lookup report written to {args.out}")
        else:
            report.orderBy("lookup_id", "rank").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

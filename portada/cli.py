"""Command-line entry for the batch and streaming jobs (run with ``spark-submit`` or python).

    python -m portada.cli backfill --raw RAW_PARQUET --rules RULES_PARQUET --table OUT_CSV
    python -m portada.cli classify --headlines CSV_FOLDER --output OUT_FOLDER
    python -m portada.cli collect --log FETCH_LOG_PARQUET --raw-store OUT_PARQUET
    python -m portada.cli download --sources SOURCES_PARQUET --log OUT_PARQUET --raw-store OUT_PARQUET
    python -m portada.cli register --name TABLE --table CSV_FOLDER
    python -m portada.cli stream --source RAW_FOLDER --rules RULES_PARQUET --out OUT_FOLDER

Paths may be any file system Spark reads; set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import logging

from portada.operators import fetch
from portada.plans.backfill import rebuild_headline_table
from portada.plans.classification import classify_headline_folder
from portada.plans.collection import download_front_pages
from portada.session import build_session, checkpoint_root
from portada.sources import catalog, raw_store
from portada.streaming import headlines_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="portada")
    jobs = parser.add_subparsers(dest="job", required=True)
    backfill = jobs.add_parser("backfill", help="rebuild the headline table from raw pages")
    raw_source = backfill.add_mutually_exclusive_group(required=True)
    raw_source.add_argument("--raw", help="raw page uploads (Parquet)")
    raw_source.add_argument("--raw-store", help="snapshot table that collect or download wrote")
    raw_source.add_argument("--raw-folder",
                            help="folder holding headlines/raw/ page objects, one file per key")
    backfill.add_argument("--rules", required=True, help="site rules (Parquet)")
    backfill.add_argument("--table", required=True, help="headline CSV table folder")
    backfill.add_argument("--report", help="folder for the rejected-page report")
    classify = jobs.add_parser("classify", help="train and score the headline classifier")
    classify.add_argument("--headlines", required=True, help="headline CSV table folder")
    classify.add_argument("--output", required=True, help="folder for the three outputs")
    collect = jobs.add_parser("collect", help="daily snapshots from a download log")
    collect.add_argument("--log", required=True, help="download log (Parquet)")
    collect.add_argument("--raw-store", required=True, help="snapshot table folder")
    download = jobs.add_parser("download", help="fetch every source once and store the snapshots")
    download.add_argument("--sources", required=True, help="source list (Parquet)")
    download.add_argument("--log", required=True, help="download log folder")
    download.add_argument("--raw-store", required=True, help="snapshot table folder")
    register = jobs.add_parser("register", help="catalogue a stored headline table")
    register.add_argument("--name", required=True, help="table name")
    register.add_argument("--table", required=True, help="headline CSV table folder")
    stream = jobs.add_parser("stream", help="extract raw pages as they arrive")
    stream.add_argument("--source", required=True, help="folder receiving raw page files")
    stream.add_argument("--rules", required=True, help="site rules (Parquet)")
    stream.add_argument("--out", required=True, help="folder for table, counts and state")
    stream.add_argument("--continuous", action="store_true", help="keep running")
    stream.add_argument("--max-files", type=int, help="at most this many new files per batch")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("portada").setLevel(logging.INFO)
    spark = build_session(app_name=f"portada-{args.job}")
    try:
        checkpoint_root(spark)
        _run(spark, args)
    finally:
        spark.stop()


def _run(spark, args: argparse.Namespace) -> None:
    if args.job == "backfill":
        raw = (spark.read.parquet(args.raw) if args.raw
               else raw_store.snapshot_pages(raw_store.read_raw_pages(spark, args.raw_store))
               if args.raw_store else raw_store.scan_raw_pages(spark, args.raw_folder))
        result = rebuild_headline_table(spark, raw, spark.read.parquet(args.rules), args.table,
                                        report_path=args.report)
        result.release()
    elif args.job == "classify":
        classify_headline_folder(spark, args.headlines, args.output)
    elif args.job == "collect":
        log = spark.read.parquet(args.log)
        raw_store.write_raw_pages(fetch.collect_front_pages(log), args.raw_store)
    elif args.job == "download":
        download_front_pages(spark, spark.read.parquet(args.sources), args.log, args.raw_store)
    elif args.job == "register":
        catalog.register_headlines_table(spark, args.name, args.table)
    elif args.job == "stream":
        query = headlines_stream.start_headline_stream(
            headlines_stream.raw_page_stream(spark, args.source,
                                             max_files_per_trigger=args.max_files),
            spark.read.parquet(args.rules),
            f"{args.out}/table", f"{args.out}/counts", f"{args.out}/rejects",
            f"{args.out}/checkpoint", available_now=not args.continuous)
        query.awaitTermination()

if __name__ == "__main__":
    main()

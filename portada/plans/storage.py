"""Storage jobs: the rebuilt headline table, CSV round trips and catalog registration.

Each writes into a fresh folder under the session's checkpoint root and returns what it wrote,
read back the way a consumer of the table reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portada import tables
from portada.operators import fetch, pages
from portada.operators.extract import HEADLINE_COLUMNS
from portada.operators.headline_table import audit_partitions, clean_headlines
from portada.plans.backfill import (
    BackfillResult, extracted_rows, rebuild_headline_table, touched_partitions,
)
from portada.schemas import HEADLINES, PARTITION_FIELDS
from portada.session import fresh_work_dir
from portada.sources import catalog, headline_csv, raw_store
from portada.sources.partitioned import overwrite_partitions, read_partitions


def _kept_rows(result: BackfillResult) -> DataFrame:
    """The rows of a finished rebuild, stored in the checkpoint folder instead of in memory."""
    rows = result.rows.select(*HEADLINE_COLUMNS).checkpoint()
    result.release()
    return rows


def extract_headlines_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the headline table from every stored page; return the rows it now holds."""
    out = fresh_work_dir(spark, "headlines-backfill")
    result = rebuild_headline_table(
        spark, tables.load(spark, folder, "raw_pages"), tables.load(spark, folder, "site_rules"),
        f"{out}/headlines/final", report_path=f"{out}/rejected")
    return _kept_rows(result)


def headlines_from_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run, from the download log to the catalogued headline table.

    Stores one snapshot per source and day, failed downloads, and rejected pages; extracts the
    snapshots' headlines, and registers their table.  Returns the rows that the table holds.
    """
    out = fresh_work_dir(spark, "headlines-from-downloads")
    log = tables.load(spark, folder, "fetch_responses")
    raw_store.write_raw_pages(fetch.collect_front_pages(log), f"{out}/snapshots")
    fetch.failed_attempts(log).write.parquet(f"{out}/failed")
    snapshots = raw_store.snapshot_pages(raw_store.read_raw_pages(spark, f"{out}/snapshots"))
    result = rebuild_headline_table(spark, snapshots, tables.load(spark, folder, "site_rules"),
                                    f"{out}/headlines/final", report_path=f"{out}/rejected")
    if not result.rows.isEmpty():
        catalog.register_headlines_table(spark, f"headlines_{uuid.uuid4().hex[:12]}",
                                         f"{out}/headlines/final")
    return _kept_rows(result)


def audit_headline_table(spark: SparkSession, folder: str) -> DataFrame:
    """Which partitions of the headline table are missing, outdated or without a page.

    The table is compared with what its stored pages give today; nothing is changed.
    """
    accepted = pages.accepted_pages(tables.load(spark, folder, "raw_pages"))
    return audit_partitions(tables.load(spark, folder, "headlines"),
                            extracted_rows(accepted, tables.load(spark, folder, "site_rules")),
                            touched_partitions(accepted))


def clean_headline_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the headline table for analysis: one spelling per category, no repeats.

    It is stored as Parquet, which keeps empty fields apart from nulls, partitioned as the table is.
    """
    out = f"{fresh_work_dir(spark, 'clean-headlines')}/headlines"
    rows = clean_headlines(tables.load(spark, folder, "headlines"))
    overwrite_partitions(rows, out, PARTITION_FIELDS, "parquet")
    return read_partitions(spark.read, out, HEADLINES, PARTITION_FIELDS, "parquet")


def _round_trip(spark: SparkSession, folder: str, name: str, write) -> DataFrame:
    out = f"{fresh_work_dir(spark, name)}/headlines/final"
    write(tables.load(spark, folder, "headlines"), out)
    return headline_csv.scan_headlines(spark, out)


def scan_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The headline table stored as partitioned CSV and read back as strings."""
    return _round_trip(spark, folder, "scan-headlines", headline_csv.write_headlines_csv)


def write_headlines_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines written in the event-handler dialect (CRLF, minimal quoting), read back."""
    return _round_trip(spark, folder, "headlines-csv", headline_csv.write_headlines_csv)


def write_headlines_csv_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines written in the batch dialect (every field quoted, LF), read back."""
    return _round_trip(spark, folder, "headlines-csv-quoted",
                       headline_csv.write_headlines_csv_quoted)


def register_headlines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions visible through a catalog table over the stored headline folder."""
    out = f"{fresh_work_dir(spark, 'headlines-catalog')}/headlines/final"
    headline_csv.write_headlines_csv(tables.load(spark, folder, "headlines"), out)
    name = f"headlines_{uuid.uuid4().hex[:12]}"
    catalog.register_headlines_table(spark, name, out)
    table = catalog.register_headlines_table(spark, name, out)
    return table.groupBy(*PARTITION_FIELDS).agg(F.count(F.lit(1)).alias("n_rows"))


# -- reference SQL (DuckDB) over views named after the tables ------------------------------------

# A CSV round trip keeps every row; an empty field reads back as null.
HEADLINES_AS_STORED_SQL = """
SELECT nullif(categoria, '') AS categoria, nullif(titular, '') AS titular,
       nullif(enlace, '') AS enlace, periodico, year, month, day
FROM headlines"""

SCAN_HEADLINES_SQL = HEADLINES_AS_STORED_SQL
WRITE_HEADLINES_CSV_SQL = HEADLINES_AS_STORED_SQL
WRITE_HEADLINES_CSV_QUOTED_SQL = HEADLINES_AS_STORED_SQL

REGISTER_HEADLINES_TABLE_SQL = """
SELECT periodico, year, month, day, count(*) AS n_rows
FROM headlines GROUP BY periodico, year, month, day"""

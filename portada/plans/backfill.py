"""The batch extraction job: rebuild the headline table from every stored page.

Per ``(periodico, day)`` the table holds the rows of one page, the greatest accepted key naming
that partition.  Keys not ending in ``.html`` are skipped; pages with invalid UTF-8 or no valid
date are reported and touch no partition; an accepted page without rows empties its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portada.functions.keys import partition_columns
from portada.operators import extract, pages
from portada.sources import headline_csv


@dataclass
class BackfillResult:
    rows: DataFrame       # rows of the rebuilt table, with raw_key and article_pos (cached)
    rejected: DataFrame   # raw_key, periodico, fecha, status and bytes of pages not accepted
    touched: DataFrame    # periodico, year, month, day of every partition rewritten
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop the cached page versions and rows once the caller is done with the result."""
        for df in self.cached:
            df.unpersist()


def touched_partitions(accepted: DataFrame) -> DataFrame:
    """``periodico, year, month, day`` of every partition that an accepted page names."""
    year, month, day = partition_columns(F.col("fecha"))
    return accepted.select("periodico", year.alias("year"), month.alias("month"),
                           day.alias("day")).distinct()


def extracted_rows(accepted: DataFrame, site_rules: DataFrame) -> DataFrame:
    """The rows that accepted pages give the headline table."""
    winners = pages.latest_page_per_partition(accepted, site_rules)
    return extract.headline_rows(extract.articles_with_rules(winners))


def rebuild_headline_table(spark: SparkSession, raw_pages: DataFrame, site_rules: DataFrame,
                           table_path: str, dialect: dict | None = None,
                           report_path: str | None = None) -> BackfillResult:
    """Extract every stored page and replace the partitions of accepted pages at ``table_path``.

    The current page versions are computed once (one scan, one shuffle) and kept with
    ``persist``; validation, the partition winners and extraction all read them.  Rejected
    pages (invalid UTF-8 or no valid date) are written to ``report_path`` with their reason and bytes.
    """
    status = pages.html_page_status(raw_pages).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = (status.where(F.col("status") == pages.STATUS_OK)
                .select("raw_key", "periodico", "fecha", "html"))
    rejected = status.where(F.col("status") != pages.STATUS_OK).drop("html")
    rows = extracted_rows(accepted, site_rules).persist(StorageLevel.MEMORY_AND_DISK)
    touched = touched_partitions(accepted)
    table_rows = rows.select("categoria", "titular", "enlace", "periodico", "year", "month", "day",
                             "article_pos")
    headline_csv.replace_partitions(spark, table_rows, touched, table_path,
                                    dialect or headline_csv.BATCH_DIALECT)
    if report_path:
        rejected.write.mode("overwrite").parquet(report_path)
    return BackfillResult(rows=rows, rejected=rejected, touched=touched, cached=(status, rows))

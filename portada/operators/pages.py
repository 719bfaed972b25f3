"""Stored raw pages: current versions, key filters, validation and site-rule dispatch.

The raw store is an upload log: the same key is re-uploaded with new content, and an upload can be
delivered twice.  Everything downstream works on the *current* version of a key, its upload with
the latest ``modification_time``.  Key-only tests (suffix, date) run before the current version is
chosen, so only candidate pages reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portada.functions.keys import HTML_SUFFIX, parse_raw_key
from portada.functions.text import decode_page

STATUS_OK = "ok"
STATUS_BAD_UTF8 = "bad_utf8"
STATUS_BAD_DATE = "bad_date"


def is_html_key(key: Column) -> Column:
    """Keys the batch extraction reads: those ending in exactly ``.html`` (case-sensitive)."""
    return key.endswith(HTML_SUFFIX)


def filter_html_keys(raw_pages: DataFrame) -> DataFrame:
    """Distinct stored keys ending in ``.html``."""
    return raw_pages.select("raw_key").where(is_html_key(F.col("raw_key"))).distinct()


def current_versions(raw_pages: DataFrame, *columns: str) -> DataFrame:
    """The latest upload of every key, with ``columns`` taken from that upload.

    ``max_by`` is computed partially before the shuffle, so a key re-uploaded many times (a busy
    source re-fetched hourly) ships one candidate per map task, not every upload.  Uploads with
    equal key and time are identical, so ties cannot disagree.
    """
    wanted = list(columns) or ["modification_time", "length", "content"]
    carried = [c for c in wanted if c != "modification_time"]
    latest = F.max_by(F.struct(*carried), F.col("modification_time")) if carried else None
    aggs = [F.max("modification_time").alias("modification_time")]
    if latest is not None:
        aggs.append(latest.alias("_latest"))
    out = raw_pages.groupBy("raw_key").agg(*aggs)
    if latest is not None:
        out = out.select("raw_key", *[
            F.col("modification_time") if c == "modification_time" else F.col(f"_latest.{c}")
            for c in wanted
        ])
    return out


def current_raw_pages(raw_pages: DataFrame) -> DataFrame:
    """Current state of the raw store: one row per key, every key kept."""
    return current_versions(raw_pages, "modification_time", "length", "content")


def with_parsed_key(df: DataFrame) -> DataFrame:
    """Add ``periodico`` and ``fecha`` parsed from ``raw_key``."""
    periodico, fecha = parse_raw_key(F.col("raw_key"))
    return df.withColumn("periodico", periodico).withColumn("fecha", fecha)


def decoded_pages(raw_pages: DataFrame) -> DataFrame:
    """``raw_key, html``: current version of each key decoded as strict UTF-8 (null if invalid)."""
    return (current_versions(raw_pages, "content")
            .select("raw_key", decode_page(F.col("content")).alias("html")))


def html_page_status(raw_pages: DataFrame) -> DataFrame:
    """``raw_key, periodico, fecha, status, html, rejected`` for each current ``.html`` key.

    ``status`` is ``bad_utf8`` when the bytes are not valid UTF-8 (checked first), else
    ``bad_date`` when the key names no real date, else ``ok``.  ``fecha`` is null unless ok.
    ``rejected`` holds the stored bytes of pages that are not ok, for a quarantine.
    """
    keys = raw_pages.where(is_html_key(F.col("raw_key")))
    pages = with_parsed_key(current_versions(keys, "content")
                            .withColumn("html", decode_page(F.col("content"))))
    status = (F.when(F.col("html").isNull(), F.lit(STATUS_BAD_UTF8))
              .when(F.col("fecha").isNull(), F.lit(STATUS_BAD_DATE))
              .otherwise(F.lit(STATUS_OK)))
    return pages.select(
        "raw_key", "periodico",
        F.when(status == STATUS_OK, F.col("fecha")).alias("fecha"),
        status.alias("status"), "html",
        F.when(status != STATUS_OK, F.col("content")).alias("rejected"),
    )


def accepted_pages(raw_pages: DataFrame) -> DataFrame:
    """``raw_key, periodico, fecha, html`` of the pages extraction may read.

    A page is accepted when its key ends in ``.html``, names a real date, and its current
    version is valid UTF-8.  The key tests run before the current version is chosen; the result is
    partitioned by ``raw_key``.
    """
    _, fecha = parse_raw_key(F.col("raw_key"))
    keys = raw_pages.where(is_html_key(F.col("raw_key")) & fecha.isNotNull())
    # ``periodico`` is never null for a parsed key; stating it keeps every use of these pages the
    # same plan, so a job that reads them twice shares one scan and one shuffle.
    return (with_parsed_key(decoded_pages(keys)).select("raw_key", "periodico", "fecha", "html")
            .where(F.col("html").isNotNull() & F.col("periodico").isNotNull()))


def dispatch_site_rule(keys: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Attach ``category_rule`` and ``base_url`` to page keys by exact source name.

    Pages of sources without a rule drop out.  ``keys`` should carry no page text: the join is left
    to Spark, which may shuffle it by newspaper when the rules are too large to broadcast.
    """
    return keys.join(site_rules.select("periodico", "category_rule", "base_url"), on="periodico")


def pages_with_rules(raw_pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Accepted pages with their source's rule.

    Rules are matched to the distinct keys and brought to the pages on ``raw_key``, by which the
    current versions are already partitioned, so page text moves once however many rules there are.
    """
    keys = with_parsed_key(filter_html_keys(raw_pages)).select("raw_key", "periodico")
    return accepted_pages(raw_pages).join(
        dispatch_site_rule(keys, site_rules).drop("periodico"), on="raw_key")


def partition_winners(pages: DataFrame) -> DataFrame:
    """``periodico, fecha, raw_key``: per partition, the page with the greatest ``raw_key``.

    That is the page a sorted listing reaches last, the one whose output a key-by-key rewrite of
    the table leaves behind.  Only keys are aggregated (partially, before the shuffle).
    """
    return pages.groupBy("periodico", "fecha").agg(F.max("raw_key").alias("raw_key"))


def latest_page_per_partition(pages: DataFrame, site_rules: DataFrame | None = None) -> DataFrame:
    """Keep only the winning page of each ``(periodico, fecha)`` partition.

    The winners are joined back on ``raw_key``, the column the pages are already partitioned by,
    so page text is not shuffled again; both sides read the same aggregated pages, which lets
    Spark reuse that exchange.  With ``site_rules`` the rules are attached to the (small) winner
    rows and pages of sources without a rule drop out.
    """
    winners = partition_winners(pages).select("raw_key", "periodico")
    if site_rules is not None:
        winners = dispatch_site_rule(winners, site_rules)
    return pages.join(winners.drop("periodico"), on="raw_key", how="inner")

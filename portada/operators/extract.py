"""Headline extraction: from accepted pages to ``(categoria, titular, enlace)`` rows.

The whole job is a chain of narrow steps around one Python stage (the HTML scan):

    raw pages -> key filters -> current version -> strict UTF-8 -> site rule (joined by key)
              -> article scan -> drop linkless -> default category -> absolute link
              -> partition columns

Only the current-version aggregation shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portada.functions.keys import partition_columns
from portada.functions.text import absolute_link, default_category
from portada.operators.html_articles import explode_articles
from portada.operators.pages import (
    accepted_pages, latest_page_per_partition, pages_with_rules,
)

HEADLINE_COLUMNS = ["periodico", "year", "month", "day", "raw_key", "article_pos",
                    "categoria", "titular", "enlace"]


def articles_with_rules(pages_with_rules: DataFrame) -> DataFrame:
    """One row per article of pages that carry ``category_rule`` and ``base_url``.

    Adds ``article_pos, nested, category`` (the rule's finding, null when absent), ``titular``
    and ``href`` of the first anchor.
    """
    pages = pages_with_rules.select("raw_key", "periodico", "fecha", "base_url",
                                    "category_rule", "html")
    return explode_articles(pages, html_col="html", rule_col="category_rule")


def drop_linkless_articles(articles: DataFrame) -> DataFrame:
    """Keep articles whose first anchor has an ``href`` ('' counts; a later anchor does not)."""
    return articles.where(F.col("href").isNotNull())


def headline_rows(articles: DataFrame) -> DataFrame:
    """Turn article rows of ruled pages into headline rows."""
    year, month, day = partition_columns(F.col("fecha"))
    return drop_linkless_articles(articles).select(
        "periodico",
        year.alias("year"), month.alias("month"), day.alias("day"),
        "raw_key", "article_pos",
        default_category(F.col("category")).alias("categoria"),
        "titular",
        absolute_link(F.col("href"), F.col("base_url")).alias("enlace"),
    )


def extract_headlines(raw_pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Headline rows from the current version of every accepted raw page.

    Duplicate articles are kept; ``(raw_key, article_pos)`` identifies a row.
    """
    return headline_rows(articles_with_rules(pages_with_rules(raw_pages, site_rules)))


def backfill_pages(raw_pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Accepted pages that own their ``(periodico, fecha)`` partition after a full rewrite and
    whose source has a rule, carrying that rule."""
    return latest_page_per_partition(accepted_pages(raw_pages), site_rules)


def extract_headlines_backfill(raw_pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Rows of the headline table rebuilt from every stored page.

    Each ``(periodico, fecha)`` partition holds the rows of one page: among accepted keys naming
    it, the greatest in byte order.  A winning page without rows leaves its partition empty.
    """
    return headline_rows(articles_with_rules(backfill_pages(raw_pages, site_rules)))

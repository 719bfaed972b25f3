"""Extraction jobs over a folder holding ``raw_pages`` and ``site_rules`` tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portada import tables
from portada.functions.keys import partition_columns as partition_columns_of
from portada.functions.keys import utc_date
from portada.functions.text import UNCATEGORISED
from portada.functions.text import absolute_link as absolute_link_of
from portada.functions.text import default_category as default_category_of
from portada.operators import extract, pages
from portada.operators.html_articles import explode_articles as explode
from portada.operators.rule_search import suggest_site_rules as suggest_rules
from portada.session import fresh_work_dir

ELEMENT_RULE = "span.category"
ATTRIBUTE_RULE = "@data-taxonomy"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "raw_pages")


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "site_rules")


def _readable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each ``.html`` key with valid UTF-8, whatever its date or source."""
    raw = _raw(spark, folder).where(pages.is_html_key(F.col("raw_key")))
    return pages.decoded_pages(raw).where(F.col("html").isNotNull())


def _articles(spark: SparkSession, folder: str, rule: str | None) -> DataFrame:
    return explode(_readable_pages(spark, folder), html_col="html", rule=rule)


# -- raw store -----------------------------------------------------------------------------------

def current_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Latest upload of every raw key: ``raw_key, modification_time, length, content``."""
    return pages.current_raw_pages(_raw(spark, folder))


def filter_html_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored keys the batch extraction reads (ending in ``.html``)."""
    return pages.filter_html_keys(_raw(spark, folder))


def parse_raw_key(spark: SparkSession, folder: str) -> DataFrame:
    """Source and snapshot date parsed from every distinct key (null date when not a real date)."""
    keys = _raw(spark, folder).select("raw_key").distinct()
    return pages.with_parsed_key(keys)


def partition_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-padded ``year, month, day`` partition strings of every key naming a real date."""
    keys = pages.with_parsed_key(_raw(spark, folder).select("raw_key").distinct())
    year, month, day = partition_columns_of(F.col("fecha"))
    return keys.where(F.col("fecha").isNotNull()).select(
        "raw_key", year.alias("year"), month.alias("month"), day.alias("day"))


def decode_page(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every key decoded as strict UTF-8: ``raw_key, html`` (null if invalid)."""
    return pages.decoded_pages(_raw(spark, folder))


def split_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Validation status of every current ``.html`` page: ``ok``, ``bad_utf8`` or ``bad_date``.

    The result is stored by status.  The folders of rejected pages are their quarantine: there each
    row also keeps the page's bytes, in ``rejected``.
    """
    out = f"{fresh_work_dir(spark, 'page-check')}/pages"
    checked = pages.html_page_status(_raw(spark, folder)).drop("html")
    checked.write.partitionBy("status").parquet(out)
    return (spark.read.schema(checked.schema).parquet(out)
            .select("raw_key", "periodico", "fecha", "status"))


def late_snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads written two or more days after the date their key names."""
    uploads = (_raw(spark, folder).select("raw_key", "modification_time")
               .where(pages.is_html_key(F.col("raw_key")))
               .dropDuplicates(["raw_key", "modification_time"]))
    parsed = pages.with_parsed_key(uploads).where(F.col("fecha").isNotNull())
    late = F.datediff(utc_date(F.col("modification_time")), F.col("fecha"))
    return (parsed.select("raw_key", "modification_time", "periodico", "fecha",
                          late.alias("days_late"))
            .where(F.col("days_late") >= 2))


# -- articles ------------------------------------------------------------------------------------

def explode_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article element of every readable page: ``raw_key, article_pos, nested``."""
    return _articles(spark, folder, None).select("raw_key", "article_pos", "nested")


def category_from_element(spark: SparkSession, folder: str) -> DataFrame:
    """Text of each article's first ``span`` with class token ``category`` (null if none)."""
    return _articles(spark, folder, ELEMENT_RULE).select("raw_key", "article_pos", "category")


def category_from_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Each article's own ``data-taxonomy`` attribute, verbatim (null if absent)."""
    return _articles(spark, folder, ATTRIBUTE_RULE).select("raw_key", "article_pos", "category")


def first_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Text and ``href`` of each article's first anchor."""
    return _articles(spark, folder, None).select("raw_key", "article_pos", "titular", "href")


def drop_linkless_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose first anchor has an ``href``."""
    return extract.drop_linkless_articles(first_anchor(spark, folder))


def list_item_links(spark: SparkSession, folder: str) -> DataFrame:
    """First link of every list item of the stored web pages (``pages``: page_id, url, html).

    The article scanner run with ``li`` as its container: the navigation menus a page carries,
    read with the same lenient HTML rules as the news articles.
    """
    web = spark.read.parquet(tables.table_path(folder, "pages")).select("page_id", "html")
    items = explode(web, html_col="html", rule=None, container="li")
    return items.select("page_id", F.col("article_pos").alias("item_pos"), "titular", "href")


# -- rules ---------------------------------------------------------------------------------------

def _ruled_articles(spark: SparkSession, folder: str) -> DataFrame:
    return extract.articles_with_rules(
        pages.pages_with_rules(_raw(spark, folder), _rules(spark, folder)))


def dispatch_site_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted pages with their source's ``category_rule`` and ``base_url``."""
    accepted = pages.accepted_pages(_raw(spark, folder)).select("raw_key", "periodico")
    return pages.dispatch_site_rule(accepted, _rules(spark, folder)).select(
        "raw_key", "periodico", "category_rule", "base_url")


def default_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category of every article of ruled pages, ``Sin categoría`` when the rule finds none."""
    return _ruled_articles(spark, folder).select(
        "raw_key", "article_pos", default_category_of(F.col("category")).alias("categoria"))


def absolute_link(spark: SparkSession, folder: str) -> DataFrame:
    """Completed link of every linked article of ruled pages."""
    linked = extract.drop_linkless_articles(_ruled_articles(spark, folder))
    return linked.select("raw_key", "article_pos", "href",
                         absolute_link_of(F.col("href"), F.col("base_url")).alias("enlace"))


def suggest_site_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper, the rule that reads most known categories, beside the rule in use.

    Serves to add newspapers, and to notice rules that a redesign has broken.
    """
    return suggest_rules(pages.accepted_pages(_raw(spark, folder)), _rules(spark, folder),
                         tables.load(spark, folder, "headlines"))


# -- headlines -----------------------------------------------------------------------------------

def extract_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline rows from the current version of every accepted page."""
    return extract.extract_headlines(_raw(spark, folder), _rules(spark, folder))


def extract_headlines_backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the headline table rebuilt from every stored page (no files written)."""
    return extract.extract_headlines_backfill(_raw(spark, folder), _rules(spark, folder))


def front_page_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines per newspaper and category in the rebuilt headline table."""
    rows = extract_headlines_backfill_rows(spark, folder)
    return rows.groupBy("periodico", "categoria").agg(F.count(F.lit(1)).alias("n"))


def extraction_quality_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper: pages, articles, kept rows, uncategorised, empty headlines, absolute links."""
    ruled = pages.pages_with_rules(_raw(spark, folder), _rules(spark, folder))
    page_counts = ruled.groupBy("periodico").agg(F.count(F.lit(1)).alias("n_pages"))
    kept = F.col("href").isNotNull()
    article_counts = extract.articles_with_rules(ruled).groupBy("periodico").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(kept).alias("n_rows"),
        F.count_if(kept & (default_category_of(F.col("category")) == UNCATEGORISED))
        .alias("n_uncategorised"),
        F.count_if(kept & (F.col("titular") == "")).alias("n_empty_titular"),
        F.count_if(F.col("href").startswith("http")).alias("n_absolute"),
    )
    counts = ["n_articles", "n_rows", "n_uncategorised", "n_empty_titular", "n_absolute"]
    return (page_counts.join(article_counts, on="periodico", how="left")
            .select("periodico", "n_pages",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def source_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which newspapers are listed, have a rule, and have accepted stored pages."""
    listed = tables.load(spark, folder, "news_sources").select(
        "periodico", F.lit(True).alias("listed"), F.lit(False).alias("has_rule"),
        F.lit(0).cast("bigint").alias("n_pages"))
    ruled = _rules(spark, folder).select(
        "periodico", F.lit(False).alias("listed"), F.lit(True).alias("has_rule"),
        F.lit(0).cast("bigint").alias("n_pages"))
    ok = (pages.html_page_status(_raw(spark, folder))
          .where(F.col("status") == pages.STATUS_OK)
          .select("periodico", F.lit(False).alias("listed"), F.lit(False).alias("has_rule"),
                  F.lit(1).cast("bigint").alias("n_pages")))
    return (listed.unionByName(ruled).unionByName(ok)
            .groupBy("periodico")
            .agg(F.bool_or("listed").alias("listed"), F.bool_or("has_rule").alias("has_rule"),
                 F.sum("n_pages").alias("n_pages")))



# -- reference SQL (DuckDB), one statement per query, over views named after the tables ----------

# Shared pieces: the current version of every key, and the source/date parsed from a key.
_CURRENT = """
cur AS (
  SELECT raw_key, modification_time, length, content FROM raw_pages
  QUALIFY row_number() OVER (PARTITION BY raw_key ORDER BY modification_time DESC) = 1
)"""
_PARSED = """
named AS (
  SELECT raw_key, replace(regexp_extract(raw_key, '[^/]*$'), '.html', '') AS name
  FROM (SELECT DISTINCT raw_key FROM raw_pages)
),
split AS (
  SELECT raw_key, split_part(name, '-', 1) AS periodico,
         CASE WHEN strpos(name, '-') > 0 THEN substr(name, strpos(name, '-') + 1) END AS rest
  FROM named
),
parsed AS (
  SELECT raw_key, periodico,
         CASE WHEN regexp_full_match(rest, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND substr(rest, 1, 4) <> '0000'
              THEN CAST(try_strptime(rest, '%Y-%m-%d') AS DATE) END AS fecha
  FROM split
)"""
_STATUS = f"""
WITH {_CURRENT}, {_PARSED},
status AS (
  SELECT c.raw_key, p.periodico,
         CASE WHEN try(decode(c.content)) IS NULL THEN 'bad_utf8'
              WHEN p.fecha IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
         p.fecha, try(decode(c.content)) AS html
  FROM cur c JOIN parsed p USING (raw_key)
  WHERE suffix(c.raw_key, '.html')
)"""

CURRENT_RAW_PAGES_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

FILTER_HTML_KEYS_SQL = "SELECT DISTINCT raw_key FROM raw_pages WHERE suffix(raw_key, '.html')"

PARSE_RAW_KEY_SQL = f"WITH {_PARSED} SELECT raw_key, periodico, fecha FROM parsed"

PARTITION_COLUMNS_SQL = f"""WITH {_PARSED}
SELECT raw_key, strftime(fecha, '%Y') AS year, strftime(fecha, '%m') AS month,
       strftime(fecha, '%d') AS day
FROM parsed WHERE fecha IS NOT NULL"""

DECODE_PAGE_SQL = f"WITH {_CURRENT} SELECT raw_key, try(decode(content)) AS html FROM cur"

SPLIT_BAD_PAGES_SQL = f"""{_STATUS}
SELECT raw_key, periodico, CASE WHEN status = 'ok' THEN fecha END AS fecha, status FROM status"""

LATE_SNAPSHOT_REPORT_SQL = f"""WITH {_PARSED},
uploads AS (
  SELECT DISTINCT raw_key, modification_time FROM raw_pages WHERE suffix(raw_key, '.html')
)
SELECT u.raw_key, u.modification_time, p.periodico, p.fecha,
       CAST(date_diff('day', p.fecha,
                      CAST(timezone('UTC', u.modification_time) AS DATE)) AS INTEGER) AS days_late
FROM uploads u JOIN parsed p USING (raw_key)
WHERE p.fecha IS NOT NULL
  AND date_diff('day', p.fecha, CAST(timezone('UTC', u.modification_time) AS DATE)) >= 2"""

DISPATCH_SITE_RULE_SQL = f"""{_STATUS}
SELECT s.raw_key, s.periodico, r.category_rule, r.base_url
FROM status s JOIN site_rules r ON s.periodico = r.periodico
WHERE s.status = 'ok'"""

SOURCE_RULE_COVERAGE_SQL = f"""{_STATUS},
marks AS (
  SELECT periodico, true AS listed, false AS has_rule, 0 AS n FROM news_sources
  UNION ALL SELECT periodico, false, true, 0 FROM site_rules
  UNION ALL SELECT periodico, false, false, 1 FROM status WHERE status = 'ok'
)
SELECT periodico, bool_or(listed) AS listed, bool_or(has_rule) AS has_rule,
       CAST(sum(n) AS BIGINT) AS n_pages
FROM marks GROUP BY periodico"""

# The stored web pages hold list items only of the form <li><a href="...">text</a></li>.
LIST_ITEM_LINKS_SQL = """
WITH items AS (
  SELECT page_id,
         regexp_extract_all(html, '<li><a href="([^"]*)">([^<]*)</a></li>', 1) AS hrefs,
         regexp_extract_all(html, '<li><a href="([^"]*)">([^<]*)</a></li>', 2) AS texts
  FROM pages
)
SELECT page_id, CAST(unnest(range(len(hrefs))) AS INTEGER) AS item_pos, trim(unnest(texts)) AS titular,
       unnest(hrefs) AS href
FROM items"""

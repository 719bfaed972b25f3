"""Finding the site rule that reads a newspaper's categories best."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portada.functions.text import UNCATEGORISED
from portada.operators.html_articles import VOID_ELEMENTS, ArticleScanner, Collector

# The scanner runs in executor Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RuleScanner(ArticleScanner):
    """Reads every article of a page under every ``@ATTR`` and ``TAG.CLASS`` rule at once.

    ``readings`` maps, for each article, a rule to the text runs that it finds.
    """

    def __init__(self) -> None:
        super().__init__(None, None, None)
        self.readings: list[dict[str, list[str]]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        around = list(self.open_articles)
        super().handle_starttag(tag, attrs)
        if tag == self.container:
            self.readings.append({f"@{name}": [value or ""] for name, value in attrs})
        if not around or tag in VOID_ELEMENTS or "." in tag:
            return
        for name in (dict(attrs).get("class") or "").split():
            for article in around:
                if f"{tag}.{name}" not in self.readings[article.pos]:
                    text = Collector()
                    self.readings[article.pos][f"{tag}.{name}"] = text.parts
                    self.stack[-1][1].append(text)
                    self.active.append(text)


def article_readings(pages: DataFrame, longest: int) -> DataFrame:
    """``periodico, rule, value``: what each rule reads in each article, up to ``longest`` characters.

    Each article also has one row without a rule (null), whose value is the link of its first anchor,
    and each page one with an empty rule.  ``pages`` has ``periodico`` and ``html``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for periodico, html in zip(*batch.columns):  # one page at a time becomes a string
                scanner = RuleScanner()
                scanner.feed(html.as_py())
                rows = [("", None)] + [(None, article[-1]) for article in scanner.finish()]
                for readings in scanner.readings:
                    texts = ((rule, "".join(parts)) for rule, parts in readings.items())
                    rows += [(rule, text) for rule, text in texts if 0 < len(text) <= longest]
                rules, values = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([periodico.as_py()] * len(rows), pa.string()), pa.array(rules, pa.string()),
                     pa.array(values, pa.string())], names=["periodico", "rule", "value"])

    return pages.select("periodico", "html").mapInArrow(
        read, "periodico string, rule string, value string")


def normal_rule(rule: Column) -> Column:
    """A stored rule as the search names it: tag and attribute in lower case, no outer spaces."""
    rule = F.trim(rule)
    tag = F.substring_index(rule, ".", 1)
    return F.when(rule.startswith("@"), F.lower(rule)).otherwise(
        F.concat(F.lower(tag), F.substr(rule, F.char_length(tag) + 1)))


def suggest_site_rules(pages: DataFrame, site_rules: DataFrame, headlines: DataFrame) -> DataFrame:
    """For each newspaper with ``pages``: how well its rule reads them, and which would read them best.

    A rule hits an article where it reads a category that ``headlines`` knows.  Also suggests the base
    URL, the most frequent site of the articles' absolute links.  Ties go to the first in code-point
    order.  Readings are counted before they move, and text longer than any category stays behind.
    """
    known = (headlines.select(F.col("categoria").alias("value"), F.lit(True).alias("known"))
             .where((F.col("value") != "") & (F.col("value") != UNCATEGORISED)).distinct())
    longest = known.agg(F.max(F.char_length("value"))).first()[0] or 0
    site = F.when(F.col("value").startswith("http"), F.substring_index("value", "/", 3))
    counts = (article_readings(pages, longest)
              .withColumn("value", F.when(F.col("rule").isNull(), site).otherwise(F.col("value")))
              .groupBy("periodico", "rule", "value").agg(F.count("*").alias("n")))

    hits = F.sum(F.when(F.col("known") & F.col("rule").isNotNull(), F.col("n")))
    top_value = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
    per_rule = (counts.join(known, "value", "left").groupBy("periodico", "rule")
                .agg(F.sum("n").alias("n"), F.coalesce(hits, F.lit(0)).alias("hits"),
                     top_value["value"].alias("top")))
    article = F.col("rule").isNull()
    stored = site_rules.select("periodico", F.col("category_rule").alias("current_rule"))
    best = F.min(F.when(F.col("hits") > 0, F.struct((-F.col("hits")).alias("n"), "rule")))
    own = F.max(F.when(F.col("rule") == normal_rule(F.col("current_rule")), F.col("hits")))
    zero = F.lit(0).cast("bigint")
    return (per_rule.join(stored, "periodico", "left").groupBy("periodico", "current_rule")
            .agg(F.coalesce(F.sum(F.when(article, F.col("n"))), zero).alias("n_articles"),
                 F.coalesce(own, zero).alias("current_hits"), best.alias("best"),
                 F.max(F.when(article, F.col("top"))).alias("best_base_url"))
            .select("periodico", "n_articles", "current_rule", "current_hits",
                    F.col("best.rule").alias("best_rule"),
                    F.coalesce(-F.col("best.n"), zero).alias("best_hits"), "best_base_url"))

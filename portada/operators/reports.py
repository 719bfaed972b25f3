"""Reports over the headline table and the training rows.

All are grouped aggregations with partial (map-side) aggregation; the only ordered outputs are
top-k lists, computed with a per-group limit so no group is sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portada.operators.training import partition_date, training_rows


def _count() -> F.Column:
    return F.count(F.lit(1))


def _set_size(column: str) -> F.Column:
    """Distinct values, nulls aside, for columns that have few in a group."""
    return F.size(F.collect_set(column)).cast("bigint")


def category_distribution(rows: DataFrame) -> DataFrame:
    """Training rows per label (labels compared exactly)."""
    return rows.groupBy("label").agg(_count().alias("n"))


def top_categories(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent labels, ties by label; ``rank`` 1..k."""
    counts = category_distribution(rows)
    top = counts.orderBy(F.desc("n"), F.asc("label")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("label")))
    return top.select(rank.alias("rank"), "label", "n")


def category_distribution_by_source(rows: DataFrame) -> DataFrame:
    """Training rows per newspaper and label, with the label's share of the newspaper's rows."""
    counts = rows.groupBy("periodico", "label").agg(_count().alias("n"))
    total = F.sum("n").over(Window.partitionBy("periodico"))
    return counts.select("periodico", "label", "n", (F.col("n") / total).alias("share"))


def category_trend_daily(rows: DataFrame) -> DataFrame:
    """Per partition date and label: training rows and share of that date's rows."""
    counts = rows.groupBy("date", "label").agg(_count().alias("n"))
    total = F.sum("n").over(Window.partitionBy("date"))
    return counts.select("date", "label", "n", (F.col("n") / total).alias("share"))


def daily_headline_volume(headlines: DataFrame) -> DataFrame:
    """Per newspaper and partition date: rows, distinct links, rows without headline."""
    return (partition_date(headlines).groupBy("periodico", "date").agg(
        _count().alias("n_rows"),
        F.count_distinct("enlace").alias("n_links"),
        F.count_if(F.col("titular").isNull()).alias("n_null_titular")))


def headline_first_seen(headlines: DataFrame) -> DataFrame:
    """Per link: first and last date, distinct days, rows and distinct newspapers.

    Most links have few rows.  Distinct counts of two columns would send three rows for each of them;
    sets travel in one row per link and task, and hold no more than all days and newspapers.
    """
    return (partition_date(headlines).groupBy("enlace").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        _set_size("date").alias("n_days"),
        _count().alias("n_rows"),
        _set_size("periodico").alias("n_sources")))


def shared_headlines_across_sources(headlines: DataFrame) -> DataFrame:
    """Headlines carried by two or more newspapers on the same partition date.

    Rows are first reduced to distinct ``(date, titular, periodico)``, so a group's list holds
    at most one entry per newspaper.
    """
    carried = (partition_date(headlines)
               .where(F.col("titular").isNotNull() & (F.col("titular") != ""))
               .select("date", "titular", "periodico").distinct())
    groups = carried.groupBy("date", "titular").agg(
        _count().alias("n_sources"),
        F.array_sort(F.collect_list("periodico")).alias("sources"))
    return groups.where(F.col("n_sources") >= 2).select("date", "titular", "n_sources", "sources")


def approx_distinct_links_per_source(headlines: DataFrame, log2_size: int = 13) -> DataFrame:
    """Per newspaper: exact rows and an estimate of distinct links from a sketch of a few KB.

    The sketch lists its first values, so small counts are all but exact; the standard error of
    large ones is about 1%.
    """
    return headlines.groupBy("periodico").agg(
        _count().alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("enlace", log2_size)).alias("approx_links"))


def approx_headline_length_quantiles(headlines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per newspaper: approximate median, p90 and p99 of headline length in characters."""
    length = F.char_length("titular")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (headlines.where(F.col("titular").isNotNull()).groupBy("periodico")
            .agg(_count().alias("n"), q.alias("q"))
            .select("periodico", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


__all__ = [
    "approx_distinct_links_per_source", "approx_headline_length_quantiles",
    "category_distribution", "category_distribution_by_source", "category_trend_daily",
    "daily_headline_volume", "headline_first_seen", "shared_headlines_across_sources",
    "top_categories", "training_rows", "category_label_variants", "repeated_stories",
    "duplicate_headline_rows", "canonical_label", "offsite_links_by_source", "url_host",
    "trending_words",
]


# Spanish accented letters and their plain forms, for grouping label variants.
ACCENTED = "áéíóúüñÁÉÍÓÚÜÑ"
PLAIN = "aeiouunAEIOUUN"


def canonical_label(label: F.Column) -> F.Column:
    """Label folded for comparison: accents removed, lower case, outer spaces trimmed."""
    return F.lower(F.trim(F.translate(label, ACCENTED, PLAIN)))


def category_label_variants(headlines: DataFrame) -> DataFrame:
    """Category labels that differ only in case, accents or outer spaces, grouped.

    One row per folded label with more than one spelling: the spellings (sorted), how many
    there are, and the rows carrying them.  Spellings are first reduced to distinct values, so
    a group's list holds one entry per spelling.
    """
    spellings = (headlines.where(F.col("categoria").isNotNull())
                 .groupBy("categoria").agg(_count().alias("n")))
    groups = spellings.groupBy(canonical_label(F.col("categoria")).alias("canonical")).agg(
        _count().alias("n_variants"),
        F.array_sort(F.collect_list("categoria")).alias("variants"),
        F.sum("n").alias("n_rows"))
    return groups.where(F.col("n_variants") > 1)


def repeated_stories(headlines: DataFrame) -> DataFrame:
    """Per newspaper: rows, and rows repeating a story it already ran on an earlier day.

    A story is (category, headline, link) of one newspaper; a row repeats when the same story
    appears in an earlier partition date.  The first date is found per story by aggregation and
    joined back, so no story is sorted in one task.
    """
    dated = partition_date(headlines)
    story = ["periodico", "categoria", "titular", "enlace"]
    first = (dated.groupBy(*story).agg(F.min("date").alias("first_date"))
             .select(*[F.col(c).alias(f"s_{c}") for c in story], "first_date"))
    joined = dated.join(first, on=[F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in story],
                        how="inner")
    return joined.groupBy("periodico").agg(
        _count().alias("n_rows"),
        F.count_if(F.col("date") > F.col("first_date")).alias("n_repeats"),
    ).withColumn("repeat_share", F.col("n_repeats") / F.col("n_rows"))


def duplicate_headline_rows(headlines: DataFrame) -> DataFrame:
    """Per partition holding exact duplicate rows: rows and extra copies."""
    counts = headlines.groupBy(*headlines.columns).agg(_count().alias("k"))
    return (counts.where(F.col("k") > 1)
            .groupBy("periodico", "year", "month", "day")
            .agg(F.sum("k").alias("n_duplicated_rows"),
                 F.sum(F.col("k") - 1).alias("n_extra_copies")))


# Host part of an absolute URL: scheme, "://", then everything up to the first / ? or #.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def url_host(url: F.Column) -> F.Column:
    """Lower-cased host of an absolute URL ('' when the text is not one)."""
    return F.lower(F.regexp_extract(url, URL_HOST, 1))


def offsite_links_by_source(headlines: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Per newspaper with a site rule: rows, and rows whose link points to another host.

    The newspaper's own host is that of its rule's base URL.  The rule table is one row per
    newspaper and is joined by newspaper name after the per-host counts are reduced.
    """
    per_host = (headlines.groupBy("periodico", url_host(F.col("enlace")).alias("host"))
                .agg(_count().alias("n")))
    own = site_rules.select("periodico", url_host(F.col("base_url")).alias("own_host"))
    joined = per_host.join(own, on="periodico", how="inner")
    offsite = (F.col("host") != "") & (F.col("host") != F.col("own_host"))
    return (joined.groupBy("periodico")
            .agg(F.sum("n").alias("n_rows"),
                 F.sum(F.when(offsite, F.col("n")).otherwise(0)).alias("n_offsite"))
            .withColumn("offsite_share", F.col("n_offsite") / F.col("n_rows")))


def trending_words(rows: DataFrame, days: int = 7, top: int = 10) -> DataFrame:
    """Per date the words whose share of headlines rose most against the ``days`` dates before.

    ``rows`` has ``date`` and ``filtered_words``; a word counts once per row.  Rises are compared as
    exact fractions: within a date all have the same denominator.  Ties go to the word that comes
    first.  Dates without rows add nothing, and a date with none before it has no words.
    """
    rows = rows.where("date IS NOT NULL")
    words = (rows.select("date", F.explode(F.array_distinct("filtered_words")).alias("word"))
             .where("word <> ''").groupBy("date", "word").agg(_count().alias("n")))
    number = F.unix_date("date")

    def before(window):
        """The dates before; a word has one row per date, all rows together one per date."""
        return window.orderBy(number).rangeBetween(-days, -1)

    totals = rows.groupBy("date").agg(_count().alias("n_rows"))
    totals = totals.withColumn("n_rows_before", F.sum("n_rows").over(before(Window.partitionBy())))
    words = words.withColumn("n_before", F.coalesce(
        F.sum("n").over(before(Window.partitionBy("word"))), F.lit(0)))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "n_before", "n_rows", "n_rows_before")}
    risen = (words.join(totals.where("n_rows_before > 0"), "date")
             .withColumn("over", whole["n"] * whole["n_rows_before"] - whole["n_before"] * whole["n_rows"])
             .where("over > 0"))
    order = Window.partitionBy("date").orderBy(F.desc("over"), "word")
    return (risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("date", "rank", "word", "n", "n_before",
                    (F.col("n") / F.col("n_rows") - F.col("n_before") / F.col("n_rows_before"))
                    .alias("rise")))

"""Keeping the headline table in order: comparing it with its pages, and an analysis-ready copy."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from portada.schemas import HEADLINE_FIELDS, PARTITION_FIELDS

# Labels are folded in executor Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def audit_partitions(stored: DataFrame, fresh: DataFrame, paged: DataFrame) -> DataFrame:
    """Compare stored rows with freshly extracted ones, partition by partition.

    ``paged`` holds the partitions that a stored page names.  ``n_common`` matches rows one to one,
    repeats included; a null field equals an empty one.  ``status`` is ``no_page`` without a page,
    else ``same``, ``missing`` (nothing stored) or ``changed``.  Equal rows are counted before they
    move, so one shuffle of different rows does for both tables.
    """
    fields = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in HEADLINE_FIELDS]

    def side(rows: DataFrame, columns: list[Column], stored: int, fresh: int, page: bool) -> DataFrame:
        return rows.select(*PARTITION_FIELDS, *columns, F.lit(stored).alias("stored"),
                           F.lit(fresh).alias("fresh"), F.lit(page).alias("page"))

    nothing = [F.lit("").alias(c) for c in HEADLINE_FIELDS]
    kinds = (side(stored, fields, 1, 0, False).union(side(fresh, fields, 0, 1, False))
             .union(side(paged, nothing, 0, 0, True))
             .groupBy(*PARTITION_FIELDS, *HEADLINE_FIELDS)
             .agg(F.sum("stored").alias("stored"), F.sum("fresh").alias("fresh"),
                  F.bool_or("page").alias("page")))
    counts = kinds.groupBy(*PARTITION_FIELDS).agg(
        F.sum("stored").alias("n_stored"), F.sum("fresh").alias("n_fresh"),
        F.sum(F.least("stored", "fresh")).alias("n_common"), F.bool_or("page").alias("page"))
    same = (F.col("n_stored") == F.col("n_common")) & (F.col("n_fresh") == F.col("n_common"))
    status = (F.when(~F.col("page"), "no_page").when(same, "same")
              .when(F.col("n_stored") == 0, "missing").otherwise("changed"))
    return counts.withColumn("status", status).drop("page")


def trimmed(label: Column) -> Column:
    """A label without outer white space of any kind."""
    return F.regexp_replace(label, r"(?U)^\s+|\s+\z", "")


@F.pandas_udf(StringType())
def folded(labels: pd.Series) -> pd.Series:
    """Labels in lower case and without accents or other combining marks."""
    return labels.map(lambda label: "".join(
        c for c in unicodedata.normalize("NFD", label) if unicodedata.category(c)[0] != "M").lower())


def label_spellings(headlines: DataFrame) -> DataFrame:
    """``label, spelling``: for each trimmed category the most frequent spelling of those alike.

    Ties go to the first in code-point order.  Only different spellings are folded, in Python.
    """
    counts = (headlines.where("categoria IS NOT NULL").groupBy(trimmed(F.col("categoria")).alias("label"))
              .agg(F.count("*").alias("n")).withColumn("alike", folded("label")))
    best = counts.groupBy("alike").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "label"))["label"].alias("spelling"))
    return counts.join(best, "alike").select("label", "spelling")


def clean_headlines(headlines: DataFrame) -> DataFrame:
    """Headline rows with one spelling per category and no repeated rows.

    Categories are alike when only case, accents or outer white space differ.  Null categories stay
    null, other columns stay as they are, and null equals only null.
    """
    spelled = (headlines.withColumn("label", trimmed(F.col("categoria")))
               .join(label_spellings(headlines), "label", "left"))
    return (spelled.withColumn("categoria", F.col("spelling"))
            .select(*HEADLINE_FIELDS, *PARTITION_FIELDS).distinct())

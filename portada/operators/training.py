"""Training rows: the headline table projected and cleaned for the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portada.functions.text import clean_text


def project_training_rows(headlines: DataFrame, *keep: str) -> DataFrame:
    """``label`` (the category, verbatim) and ``clean_text`` of every headline, nulls kept."""
    return headlines.select(*keep, F.col("categoria").alias("label"),
                            clean_text(F.col("titular")).alias("clean_text"))


def drop_null_rows(rows: DataFrame) -> DataFrame:
    """Drop rows whose label or cleaned text is null (other columns do not matter)."""
    return rows.where(F.col("label").isNotNull() & F.col("clean_text").isNotNull())


def drop_empty_text(rows: DataFrame) -> DataFrame:
    """Drop rows whose cleaned text is exactly ''; text of only spaces stays."""
    return rows.where(F.col("clean_text") != "")


def training_rows(headlines: DataFrame, *keep: str) -> DataFrame:
    """The classifier's training set: projected, nulls dropped, empty text dropped."""
    return drop_empty_text(drop_null_rows(project_training_rows(headlines, *keep)))


def partition_date(headlines: DataFrame) -> DataFrame:
    """Add ``date``, the partition date built from the ``year``, ``month`` and ``day`` strings."""
    text = F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))
    return headlines.withColumn("date", F.try_to_date(text, "yyyy-MM-dd"))

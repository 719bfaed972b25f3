"""Loading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portada import schemas

_SCHEMAS = {
    "news_sources": schemas.NEWS_SOURCES,
    "site_rules": schemas.SITE_RULES,
    "fetch_responses": schemas.FETCH_RESPONSES,
    "raw_pages": schemas.RAW_PAGES,
    "headlines": schemas.HEADLINES,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables get their declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))

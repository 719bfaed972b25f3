"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

NEWS_SOURCES = StructType([
    StructField("periodico", StringType()),
    StructField("url", StringType()),
])

SITE_RULES = StructType([
    StructField("periodico", StringType()),
    StructField("category_rule", StringType()),
    StructField("base_url", StringType()),
])

FETCH_RESPONSES = StructType([
    StructField("fetch_id", LongType()),
    StructField("periodico", StringType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("html", StringType()),
    StructField("error", StringType()),
])

RAW_PAGES = StructType([
    StructField("raw_key", StringType()),
    StructField("modification_time", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

# The headline table as stored: three data fields, four partition fields, all strings.
HEADLINE_FIELDS = ["categoria", "titular", "enlace"]
PARTITION_FIELDS = ["periodico", "year", "month", "day"]
HEADLINES = StructType(
    [StructField(name, StringType()) for name in HEADLINE_FIELDS + PARTITION_FIELDS]
)

# One row per article found in a page by the HTML extractor.
ARTICLE_FIELDS = StructType([
    StructField("article_pos", IntegerType()),
    StructField("nested", BooleanType()),
    StructField("category", StringType()),
    StructField("titular", StringType()),
    StructField("href", StringType()),
])

# Raw snapshots kept by the collector, partitioned by source and day.
RAW_SNAPSHOTS = StructType([
    StructField("raw_key", StringType()),
    StructField("html", StringType()),
    StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("periodico", StringType()),
    StructField("fecha", DateType()),
])

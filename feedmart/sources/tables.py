"""Declared schemas of the stored tables and a reader that applies them.

Schemas are fixed, never inferred: a missing table reads as an empty,
correctly typed DataFrame, and Parquet scans get exactly these columns so
Catalyst can prune the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SOURCES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source_ord", T.IntegerType()),
    T.StructField("added_ts", T.TimestampType()),
])

FEED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("request_ts", T.TimestampType()),
])

FILE_CHECKS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_exists", T.BooleanType()),
    T.StructField("not_empty", T.BooleanType()),
    T.StructField("format_ok", T.BooleanType()),
])

FEED_SNAPSHOTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("stored_ts", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

NEWS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("raw_category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("pub_ts", T.TimestampType()),
])

NEWS_CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

CATEGORY_MAP = T.StructType([
    T.StructField("map_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("raw_category", T.StringType()),
    T.StructField("category_id", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "feed_sources": FEED_SOURCES,
    "feed_files": FEED_FILES,
    "file_checks": FILE_CHECKS,
    "feed_snapshots": FEED_SNAPSHOTS,
    "news": NEWS,
    "news_categories": NEWS_CATEGORIES,
    "category_map": CATEGORY_MAP,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


@dataclass
class FeedTables:
    """The stored tables of one feed collection, as lazy DataFrames."""

    feed_sources: DataFrame
    feed_files: DataFrame
    file_checks: DataFrame
    feed_snapshots: DataFrame
    news: DataFrame
    news_categories: DataFrame
    category_map: DataFrame

    def replace(self, **changes: DataFrame) -> "FeedTables":
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(changes)
        return FeedTables(**values)


def load_tables(spark: SparkSession, tables_dir: str) -> FeedTables:
    """All seven tables of ``tables_dir`` (one Parquet dataset per table)."""
    return FeedTables(**{name: read_table(spark, tables_dir, name) for name in SCHEMAS})

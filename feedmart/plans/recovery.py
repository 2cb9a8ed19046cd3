"""Jobs that repair stored news or take it over from elsewhere."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.checks import valid_files
from feedmart.operators.feeds import feed_entries
from feedmart.operators.ids import dense_ids
from feedmart.operators.load import carry_forward
from feedmart.operators.registry import registered_sources
from feedmart.operators.stories import lost_stories
from feedmart.plans.daily import (REFRESH_AS_OF, run_load_news, run_refresh_mart,
                                  run_validate_files, store_tables)
from feedmart.plans.load_jobs import NEWS_COLUMNS
from feedmart.plans.store import TableStore, open_store
from feedmart.session import configure, run_dir, shared_dir
from feedmart.sources.news_exports import read_exports
from feedmart.sources.tables import SCHEMAS

IMPORTED = "source string, old_news_id long"


def run_recover_lost_stories(store: TableStore, as_of: str = REFRESH_AS_OF) -> DataFrame:
    """Append the stories that loads have lost to news, and publish the mart with them.

    The recovered rows are no newer than their source's mark, so later loads accept the
    same entries as before.  A second run finds every link stored and adds nothing.
    """
    t = store_tables(store)
    files = valid_files(t.feed_files, t.file_checks).join(
        registered_sources(t.feed_sources).select("source"), "source", "left_semi")
    lost = lost_stories(carry_forward(feed_entries(t.feed_snapshots, files)), t.news)
    base = t.news.agg(F.max("news_id")).first()[0] or 0
    numbered = dense_ids(lost, ["source", "file_id", F.desc("pos")], base, "news_id")
    key = uuid.uuid4().hex
    rows = store.spark.read.parquet(
        store.write_version(f"recovered_{key}", numbered.select(*NEWS_COLUMNS)))
    store.append("news", rows.select(*SCHEMAS["news"].fieldNames()), key)
    run_refresh_mart(store, as_of)
    return rows


def recover_lost_stories(spark: SparkSession, tables_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Check all files anew, load what is new, then recover what that load and earlier ones lost."""
    configure(spark)
    shared_dir(spark)
    store = open_store(spark, store_root or run_dir(spark, "recover"), tables_dir)
    run_validate_files(store)
    run_load_news(store)
    return run_recover_lost_stories(store)


def run_import_source_tables(store: TableStore, folder: str) -> DataFrame:
    """Append the rows of exported per-source news tables to news.

    Which old rows have come in is kept by source and old id, so importing the same
    exports again appends nothing, and one that was continued appends only its new rows.
    """
    known = store.read("imported_news", store.spark.createDataFrame([], IMPORTED).schema)
    new = read_exports(store.spark, folder).join(known, ["source", "old_news_id"], "left_anti")
    stored = store.read("news", SCHEMAS["news"])
    base = stored.agg(F.max("news_id")).first()[0] or 0
    key = uuid.uuid4().hex
    rows = store.spark.read.parquet(store.write_version(
        f"import_{key}", dense_ids(new, ["source", "old_news_id"], base, "news_id")))
    store.append_together({"news": rows.select(*SCHEMAS["news"].fieldNames()),
                           "imported_news": rows.select("source", "old_news_id")}, key)
    return rows.select("news_id", "source", "old_news_id", "file_id", "raw_category", "title",
                       "link", "description", "pub_ts")


def import_source_tables(spark: SparkSession, folder: str,
                         store_root: str | None = None) -> DataFrame:
    configure(spark)
    return run_import_source_tables(
        open_store(spark, store_root or run_dir(spark, "import-news")), folder)

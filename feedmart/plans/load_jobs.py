"""Load queries: marks, candidate files, parsing, the gate and acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import checks as chk
from feedmart.operators import feeds, load, stories
from feedmart.operators.ids import dense_ids
from feedmart.session import configure, shared_dir
from feedmart.sources.tables import FeedTables, empty_table, load_tables

NEWS_COLUMNS = ["news_id", "source", "file_id", "pos", "raw_category", "title", "link",
                "description", "pub_ts"]


def _tables(spark: SparkSession, tables_dir: str) -> FeedTables:
    configure(spark)
    shared_dir(spark)
    return load_tables(spark, tables_dir)


def load_run(tables: FeedTables) -> load.LoadRun:
    return load.LoadRun(tables.news, tables.feed_files, tables.file_checks,
                        tables.feed_snapshots, tables.feed_sources)


def loaded_news(run: load.LoadRun) -> DataFrame:
    """Accepted entries with new news ids after the stored ones, in load order per source."""
    base = run.news.agg(F.max("news_id")).first()[0] or 0
    accepted = run.accepted().select("source", "file_id", "pos", "raw_category", "title",
                                     "link", "description", "pub_ts")
    ided = dense_ids(accepted, [F.col("source"), F.col("file_id"), F.desc("pos")], base,
                     "news_id")
    return ided.select(*NEWS_COLUMNS)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return load.high_water_marks(t.news, t.feed_sources)


def pending_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.pending_checks(t.feed_files, t.file_checks)


def unchecked_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.unchecked_files(t.feed_files, t.file_checks)


def valid_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.valid_files(t.feed_files, t.file_checks)


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return load.new_files(t.feed_files, t.file_checks, load.high_water_marks(t.news, t.feed_sources))


def decode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feeds.decoded_snapshots(t.feed_snapshots).select(
        "file_name", "byte_length", "char_length", "valid_utf8", "text")


def detect_feed_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feeds.detect_feed_format(t.feed_snapshots)


def parse_feed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feeds.feed_entries(t.feed_snapshots, t.feed_files)


def story_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return stories.story_revisions(feeds.feed_entries(t.feed_snapshots, t.feed_files), t.feed_files)


def parse_pub_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feeds.distinct_pub_dates(feeds.feed_entries(t.feed_snapshots, t.feed_files))


def carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    carried = load.carry_forward(feeds.feed_entries(t.feed_snapshots, t.feed_files))
    return carried.select("file_id", "pos", "raw_category", "title", "link", "description",
                          "pub_raw", "pub_ts")


def file_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_run(_tables(spark, tables_dir)).gate


def accept_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_run(_tables(spark, tables_dir)).accept_items()


def dropped_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_run(_tables(spark, tables_dir)).dropped_items()


def rejected_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_run(_tables(spark, tables_dir)).rejected_items()


def assign_news_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_news(load_run(_tables(spark, tables_dir))).select(
        "source", "file_id", "pos", "news_id")


def load_news_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows one incremental load appends (nothing is written)."""
    return loaded_news(load_run(_tables(spark, tables_dir)))


def rebuild_news_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News rebuilt from all stored snapshots from an empty state (nothing is written)."""
    t = _tables(spark, tables_dir)
    return loaded_news(load_run(t.replace(news=empty_table(spark, "news"))))

"""Read-only reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import categories as cat
from feedmart.operators import checks as chk
from feedmart.operators import feeds, health, registry, rhythm, trends
from feedmart.plans.load_jobs import _tables, load_run
from feedmart.session import configure
from feedmart.sources.tables import table_path

STALE_AS_OF = "2025-06-01 00:00:00"
TRENDS_AS_OF = "2025-06-01 00:00:00"
BLOCKED_AS_OF = "2025-06-15 00:00:00"
RECENT_START, RECENT_END = "2025-06-01 00:00:00", "2025-06-15 00:00:00"
SESSION_GAP = 2 * 3600
GAP_FIRST_DAY, GAP_LAST_DAY = "2025-06-01", "2025-06-14"


def active_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.active_sources(_tables(spark, tables_dir).feed_sources)


def raw_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cat.raw_categories(t.news, t.feed_sources)


def unmapped_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return cat.unmapped_categories(t.news, t.category_map, t.news_categories, t.feed_sources)


def category_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.category_map_conflicts(_tables(spark, tables_dir).category_map)


def stale_sources(spark: SparkSession, tables_dir: str, as_of: str = STALE_AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    return health.stale_sources(t.news, t.feed_sources, t.feed_files, as_of)


def blocked_sources(spark: SparkSession, tables_dir: str, as_of: str = BLOCKED_AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    return health.blocked_sources(t.news, t.feed_sources, t.feed_files, as_of)


def cross_posted_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.cross_posted_links(_tables(spark, tables_dir).news)


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return health.duplicate_snapshots(t.feed_files, t.feed_snapshots)


def trending_words(spark: SparkSession, tables_dir: str, as_of: str = TRENDS_AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    mapped = cat.category_news(t.news, t.category_map, t.news_categories, t.feed_sources)
    return trends.trending_words(t.news, mapped, as_of)


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    versions, rows = (spark.read.parquet(table_path(tables_dir, name))
                      for name in ("mart_versions", "mart_rows"))
    return trends.mart_history(versions, rows)


def item_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return health.item_first_seen(feeds.feed_entries(t.feed_snapshots, t.feed_files), t.feed_files)


def source_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay quantiles from publication to first fetch, per source; guides fetch frequency."""
    return health.source_latency(item_first_seen(spark, tables_dir))


def future_dated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return health.future_dated_entries(feeds.feed_entries(t.feed_snapshots, t.feed_files),
                                        t.feed_files)


def approx_distinct_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    mapped = (t.news.select("news_id", "source", "raw_category", "link")
              .join(registry.registered_sources(t.feed_sources), "source")
              .join(cat.live_mappings(t.category_map, t.news_categories),
                    ["source", "raw_category"]))
    return health.approx_distinct_stories(mapped)


def publication_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rhythm.publication_sessions(t.news, t.feed_sources, SESSION_GAP)


def manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.manifest_reconcile(t.feed_files, t.feed_snapshots)


def check_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    computed = chk.computed_flags(t.feed_files, t.feed_snapshots)
    return chk.check_drift(t.feed_files, t.file_checks, computed)


def fetch_gaps(spark: SparkSession, tables_dir: str, first_day: str = GAP_FIRST_DAY,
               last_day: str = GAP_LAST_DAY) -> DataFrame:
    t = _tables(spark, tables_dir)
    return health.fetch_gaps(t.feed_sources, t.feed_files, chk.body_facts(t.feed_snapshots),
                             first_day, last_day)


def source_health(spark: SparkSession, tables_dir: str, start: str = RECENT_START,
                  end: str = RECENT_END) -> DataFrame:
    t = _tables(spark, tables_dir)
    run = load_run(t)
    return health.source_health(
        t.feed_sources, t.feed_files, chk.body_facts(t.feed_snapshots), run.judged, run.marks,
        start, end)




def suggest_category_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedmart.operators.suggest import suggest_category_map as suggest

    t = _tables(spark, tables_dir)
    unmapped = cat.unmapped_categories(t.news, t.category_map, t.news_categories, t.feed_sources)
    return suggest(t.news, t.category_map, t.news_categories, t.feed_sources, unmapped)

"""Jobs that change stored tables, and the scheduled daily run.

Every job reads its inputs from a :class:`TableStore`, writes each result
as a new version or a keyed append, and returns what it wrote, read back
from storage (which also cuts the lineage).  The ``(spark, tables_dir)``
entry points open a fresh store whose first versions are the tables in
``tables_dir``, which stay untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import categories as cat
from feedmart.operators import checks as chk
from feedmart.operators import health, load, mart
from feedmart.operators.registry import source_list
from feedmart.plans.load_jobs import NEWS_COLUMNS, loaded_news
from feedmart.plans.store import TableStore, open_store
from feedmart.session import configure, run_dir, shared_dir
from feedmart.sources.tables import SCHEMAS, FeedTables, empty_table

REFRESH_AS_OF = "2025-06-15 00:00:00"
MART_AS_OF = "2025-06-01 00:00:00"
RETENTION_CUTOFF = "2025-02-01 00:00:00"


def store_tables(store: TableStore) -> FeedTables:
    return FeedTables(**{name: store.read(name, schema) for name, schema in SCHEMAS.items()})


def _store(spark: SparkSession, tables_dir: str, store_root: str | None, job: str) -> TableStore:
    configure(spark)
    shared_dir(spark)
    return open_store(spark, store_root or run_dir(spark, job), tables_dir)


# -- checks -----------------------------------------------------------------

def run_validate_files(store: TableStore) -> DataFrame:
    """Recompute all three flags per manifest file; write a fresh check table."""
    t = store_tables(store)
    computed = chk.computed_flags(t.feed_files, t.feed_snapshots)
    path = store.write_version("validated_files", computed)
    flags = store.spark.read.parquet(path)
    store.write_version("file_checks", flags.select(*SCHEMAS["file_checks"].fieldNames()))
    store.write_version("unlisted_snapshots",
                        chk.stored_without_manifest(t.feed_files, t.feed_snapshots))
    return flags.select("file_id", "source", "file_exists", "not_empty", "format_ok")


def run_check_not_empty(store: TableStore) -> DataFrame:
    """Recompute ``not_empty`` of pending files and update only their check rows."""
    t = store_tables(store)
    updates_path = store.write_version(
        "not_empty_updates", chk.check_not_empty(t.feed_files, t.file_checks, t.feed_snapshots))
    updates = store.spark.read.parquet(updates_path)
    store.write_version("empty_files", updates.filter(~F.col("not_empty"))
                        .select("file_id", "file_name"))
    store.write_version("missing_files", updates.filter("missing").select("file_id", "file_name"))
    store.write_version("file_checks", chk.apply_not_empty(t.file_checks, updates))
    return updates


# -- load -------------------------------------------------------------------

def run_load_news(store: TableStore, checks: DataFrame | None = None) -> DataFrame:
    """Append the accepted entries of new files to news; quarantine rejected entries.

    A second run over the same input appends nothing: the marks have moved
    past every stored entry of the processed files.
    """
    t = store_tables(store)
    if checks is not None:
        t = t.replace(file_checks=checks)
    run = load.LoadRun(t.news, t.feed_files, t.file_checks, t.feed_snapshots, t.feed_sources)
    key = uuid.uuid4().hex
    batch_path = store.write_version(f"load_batch_{key}", loaded_news(run))
    batch = store.spark.read.parquet(batch_path)
    rejected = run.rejected_items()
    known = store.read("rejected_entries", rejected.schema).select("file_id", "pos")
    rejected = rejected.join(known, ["file_id", "pos"], "left_anti").select(*rejected.columns)
    store.append("rejected_entries", rejected, key)
    store.append("news", batch.select(*SCHEMAS["news"].fieldNames()), key)
    return batch.select(*NEWS_COLUMNS)


def run_rebuild_news(store: TableStore) -> DataFrame:
    """Rebuild all news from the stored snapshots, from an empty state, as a new version."""
    t = store_tables(store)
    run = load.LoadRun(empty_table(store.spark, "news"), t.feed_files, t.file_checks,
                       t.feed_snapshots, t.feed_sources)
    path = store.write_version("rebuilt_news", loaded_news(run))
    rebuilt = store.spark.read.parquet(path)
    store.write_version("rejected_entries", run.rejected_items())
    store.write_version("news", rebuilt.select(*SCHEMAS["news"].fieldNames()))
    return rebuilt.select(*NEWS_COLUMNS)


def run_quarantine(store: TableStore) -> DataFrame:
    t = store_tables(store)
    run = load.LoadRun(t.news, t.feed_files, t.file_checks, t.feed_snapshots, t.feed_sources)
    return store.spark.read.parquet(store.write_version("rejected_entries", run.rejected_items()))


# -- categories -------------------------------------------------------------

def run_register_categories(store: TableStore) -> DataFrame:
    """Append unmapped map rows for raw names not yet in the map; a re-run adds nothing."""
    t = store_tables(store)
    fresh = cat.new_map_rows(t.news, t.category_map, t.feed_sources)
    key = uuid.uuid4().hex
    path = store.write_version(f"new_map_rows_{key}", fresh)
    rows = store.spark.read.parquet(path)
    store.append("category_map", rows.select(*SCHEMAS["category_map"].fieldNames()), key)
    return rows.select("map_id", "source", "raw_category", "category_id")


def run_cascade_delete_categories(store: TableStore) -> DataFrame:
    t = store_tables(store)
    path = store.write_version("category_map",
                               cat.surviving_map_rows(t.category_map, t.news_categories))
    return store.spark.read.parquet(path)


# -- mart -------------------------------------------------------------------

def run_refresh_mart(store: TableStore, as_of: str) -> DataFrame:
    """Rebuild the mart, widen it for new sources, keep retired source columns as NULL."""
    t = store_tables(store)
    sources = source_list(t.feed_sources)
    cn = cat.category_news(t.news, t.category_map, t.news_categories, t.feed_sources)
    return publish_mart(store, mart.category_mart(store.spark, cn, t.news_categories, sources,
                                                  as_of))


def publish_mart(store: TableStore, wide: DataFrame) -> DataFrame:
    """Write ``wide`` as the mart's next version, with the columns of earlier ones."""
    previous = store.current_version_path("category_mart")
    if previous is not None:
        old = store.spark.read.parquet(previous)
        present = {name.lower() for name in wide.columns}
        wide = wide.select("*", *[F.lit(None).cast(field.dataType).alias(field.name)
                                  for field in old.schema if field.name.lower() not in present])
    path = store.write_version("category_mart", wide)
    return store.spark.read.parquet(path).select(*mart.MART_COLUMNS)


def mart_schema(store: TableStore) -> DataFrame:
    """Per-source columns of the stored mart: which source they belong to and whether it is live."""
    t = store_tables(store)
    sources = source_list(t.feed_sources)
    live = {f"{s.column_prefix}{suffix}": s.name for s in sources
            for suffix in ("_total_count", "_last_day_count")}
    path = store.current_version_path("category_mart")
    columns = store.spark.read.parquet(path).columns if path else []
    fixed = set(mart.MART_COLUMNS)
    rows = [(i, c, live.get(c), c in live) for i, c in enumerate(columns) if c not in fixed]
    return store.spark.createDataFrame(
        rows, "position int, column_name string, source string, live boolean")


def run_daily_refresh(store: TableStore, as_of: str = REFRESH_AS_OF) -> DataFrame:
    """Validate files, load news with the fresh checks, register categories, rebuild the mart.

    Steps run in order and each publishes only after its own write; if one
    fails, nothing downstream is published.
    """
    checks = run_validate_files(store)
    run_load_news(store, checks.select(*SCHEMAS["file_checks"].fieldNames()))
    run_register_categories(store)
    return run_refresh_mart(store, as_of)


# -- retention and constraints ---------------------------------------------

def run_cascade_delete_files(store: TableStore, cutoff: str) -> DataFrame:
    t = store_tables(store)
    news_path = store.write_version("news", health.surviving_news(t.news, t.feed_files, cutoff))
    store.write_version("feed_files", health.surviving_files(t.feed_files, cutoff))
    return store.spark.read.parquet(news_path).select(*SCHEMAS["news"].fieldNames())


def run_constraint_violations(store: TableStore) -> DataFrame:
    t = store_tables(store)
    bad = health.constraint_violations(t.news, t.category_map, t.feed_files, t.news_categories)
    return store.spark.read.parquet(store.write_version("constraint_rejects", bad))


# -- (spark, tables_dir) entry points ----------------------------------------

def validate_files(spark: SparkSession, tables_dir: str, store_root: str | None = None):
    return run_validate_files(_store(spark, tables_dir, store_root, "validate-files"))


def check_not_empty(spark: SparkSession, tables_dir: str, store_root: str | None = None):
    return run_check_not_empty(_store(spark, tables_dir, store_root, "check-not-empty"))


def load_news(spark: SparkSession, tables_dir: str, store_root: str | None = None):
    return run_load_news(_store(spark, tables_dir, store_root, "load-news"))


def rejected_items(spark: SparkSession, tables_dir: str, store_root: str | None = None):
    return run_quarantine(_store(spark, tables_dir, store_root, "rejected-items"))


def rebuild_news_from_snapshots(spark: SparkSession, tables_dir: str,
                                store_root: str | None = None):
    return run_rebuild_news(_store(spark, tables_dir, store_root, "rebuild-news"))


def register_categories(spark: SparkSession, tables_dir: str, store_root: str | None = None):
    return run_register_categories(_store(spark, tables_dir, store_root, "register-categories"))


def cascade_delete_categories(spark: SparkSession, tables_dir: str,
                              store_root: str | None = None):
    return run_cascade_delete_categories(_store(spark, tables_dir, store_root, "cascade-categories"))


def refresh_category_mart(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          as_of: str = MART_AS_OF):
    return run_refresh_mart(_store(spark, tables_dir, store_root, "refresh-mart"), as_of)


def evolve_mart_schema(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       as_of: str = MART_AS_OF):
    """Refresh the stored mart (widening it for new sources) and describe its source columns."""
    store = _store(spark, tables_dir, store_root, "evolve-mart")
    run_refresh_mart(store, as_of)
    return mart_schema(store)


def daily_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                  as_of: str = REFRESH_AS_OF):
    return run_daily_refresh(_store(spark, tables_dir, store_root, "daily-refresh"), as_of)


def cascade_delete_files(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                         cutoff: str = RETENTION_CUTOFF):
    return run_cascade_delete_files(_store(spark, tables_dir, store_root, "retention"), cutoff)


def constraint_violations(spark: SparkSession, tables_dir: str, store_root: str | None = None):
    return run_constraint_violations(_store(spark, tables_dir, store_root, "constraints"))



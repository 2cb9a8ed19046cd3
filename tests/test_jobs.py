"""Jobs that write: repeatable runs, published versions, schema evolution, updates."""

import os
import shutil

from pyspark.sql import functions as F
from feedmart.operators.registry import source_list
from feedmart.plans import daily
from feedmart.plans.store import open_store
from feedmart.sources.tables import SCHEMAS, read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_twice_appends_nothing(spark, sf001, scratch_dir):
    store = open_store(spark, scratch_dir, sf001)
    first = daily.run_load_news(store)
    assert first.count() > 0
    again = daily.run_load_news(store)
    assert again.count() == 0
    news = daily.store_tables(store).news
    assert news.count() == read_table(spark, sf001, "news").count() + first.count()
    assert news.select("news_id").distinct().count() == news.count()


def test_register_twice_adds_nothing(spark, sf001, scratch_dir):
    store = open_store(spark, scratch_dir, sf001)
    fresh = daily.run_register_categories(store)
    assert fresh.count() > 0 and fresh.filter(F.col("category_id").isNotNull()).count() == 0
    assert daily.run_register_categories(store).count() == 0


def test_daily_refresh_is_repeatable(spark, sf001, scratch_dir):
    store = open_store(spark, scratch_dir, sf001)
    first = rows(daily.run_daily_refresh(store))
    sizes = {n: daily.store_tables(store).__dict__[n].count() for n in ("news", "category_map")}
    second = rows(daily.run_daily_refresh(store))
    assert first == second
    assert sizes == {n: daily.store_tables(store).__dict__[n].count() for n in sizes}


def test_failed_step_publishes_nothing(spark, sf001, scratch_dir):
    store = open_store(spark, scratch_dir, sf001)
    before = store.paths("news")
    broken = spark.createDataFrame([(1,)], "x int").select(F.raise_error("boom").alias("x"))
    try:
        store.write_version("news", broken)
    except Exception:
        pass
    store = open_store(spark, scratch_dir)
    assert store.paths("news") == before


def test_mart_keeps_columns_of_removed_sources(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    shutil.copytree(sf001, folder)
    store = open_store(spark, os.path.join(scratch_dir, "store"), folder)
    daily.run_refresh_mart(store, "2025-06-01")
    names = [s.name for s in source_list(daily.store_tables(store).feed_sources)]
    reduced = daily.store_tables(store).feed_sources.filter(F.col("source") != names[-1])
    store.write_version("feed_sources", reduced)
    daily.run_refresh_mart(store, "2025-06-01")
    described = {r.column_name: r.live for r in daily.mart_schema(store).collect()}
    gone = [c for c, live in described.items() if not live]
    assert len(gone) == 2 and all(c.startswith(names[-1]) for c in gone)
    wide = spark.read.parquet(store.current_version_path("category_mart"))
    assert wide.filter(F.col(f"`{gone[0]}`").isNotNull()).count() == 0


def test_check_not_empty_updates_pending_rows_only(spark, sf001, scratch_dir):
    store = open_store(spark, scratch_dir, sf001)
    before = rows(read_table(spark, sf001, "file_checks"))
    updates = {r.file_id: r for r in daily.run_check_not_empty(store).collect()}
    after = rows(daily.store_tables(store).file_checks)
    assert len(before) == len(after)
    for old, new in zip(before, after):
        if old[0] in updates:
            assert new[2] == updates[old[0]].not_empty
        else:
            assert old == new


def test_a_name_that_differs_in_case_leaves_the_columns_of_the_first_one(spark):
    registry = spark.createDataFrame(
        [(1, "alpha", "u", 1, None), (2, "Alpha", "u", 2, None), (3, "beta", "u", 3, None)],
        SCHEMAS["feed_sources"])
    assert [s.column_prefix for s in source_list(registry)] == ["alpha", "Alpha_2", "beta"]

"""The mart from stored counts equals a full refresh after every kind of change."""

import pytest
from pyspark.sql import functions as F

from feedmart.plans import counted_mart, daily
from feedmart.plans.store import open_store
from feedmart.sources.tables import SCHEMAS
from tests.feedkit import tables, ts, write_tables

AS_OF = "2025-06-15"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def assert_current(store, as_of=AS_OF):
    counted = rows(counted_mart.run_update_mart(store, as_of))
    assert counted == rows(daily.run_refresh_mart(store, as_of))
    return counted


def test_equals_a_full_refresh_after_loads_deletions_and_new_mappings(spark, sf0001, scratch_dir):
    store = open_store(spark, scratch_dir, sf0001)
    start = assert_current(store)
    daily.run_load_news(store)
    segment = store.paths("news")[-1]
    assert counted_mart.catch_up(store) == [segment]
    assert counted_mart.catch_up(store) == []
    loaded = assert_current(store)
    for _ in range(2):  # the second deletion finds nothing to delete
        counted_mart.run_delete_files(store, daily.RETENTION_CUTOFF)
        assert counted_mart.catch_up(store) == []
        deleted = assert_current(store)
    old = store.read("category_map", SCHEMAS["category_map"])
    store.write_version("category_map", old.withColumn(
        "category_id", F.when(F.col("category_id") == 12, 11).otherwise(F.col("category_id"))
        .cast("long")))
    assert counted_mart.catch_up(store) == []
    remapped = assert_current(store)
    assert len({str(m) for m in (start, loaded, deleted, remapped)}) == 4


def small_store(spark, folder):
    """Made-up news around the two ends of the last day."""
    times = ["2025-06-13 23:59:59", "2025-06-14 00:00:00", "2025-06-14 12:00:00",
             "2025-06-15 00:00:00", "2025-06-15 00:00:01"]
    news = [(i, "a", 1, "x", "t", "l", None, ts(at)) for i, at in enumerate(times)]
    t = tables(spark, [(1, "a", "u", 1, None)], [(1, "f", "a", ts("2025-06-15 01:00:00"))], [],
               news, categories=[(1, "one"), (2, "two")], cmap=[(1, "a", "x", 1)])
    return open_store(spark, f"{folder}/store", write_tables(t, f"{folder}/tables"))


def test_last_day_has_both_of_its_ends(spark, scratch_dir):
    store = small_store(spark, scratch_dir)
    assert_current(store)
    found = {r.category_id: (r.total_count, r.last_day_count, r.peak_date)
             for r in counted_mart.run_update_mart(store, AS_OF).collect()}
    assert found[1][:2] == (5, 3) and found[2] == (0, 0, None)
    with pytest.raises(ValueError, match="midnight"):
        counted_mart.run_update_mart(store, "2025-06-15 08:00:00")


def test_news_replaced_by_another_job_is_counted_again(spark, scratch_dir):
    store = small_store(spark, scratch_dir)
    assert_current(store)
    news = store.read("news", SCHEMAS["news"])
    store.write_version("news", news.filter("news_id > 0"))
    assert_current(store)

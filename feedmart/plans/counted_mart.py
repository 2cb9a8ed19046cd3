"""Figures kept current from stored summaries, so that a change costs what it changes.

A summary table, such as ``news_counts``, follows the news table: its version carries the
path of the news version that it sums up, and each of its segments the key of the news
segment that it sums up.  Catching up therefore reads only segments without a summary,
counts none of them twice, and goes on where a stopped run left off.  Only when news was
replaced by a job that keeps no summary is all news read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.health import surviving_news
from feedmart.operators.mart import mart_of_grain
from feedmart.operators.news_counts import COUNTS_SCHEMA, count_news, grain_of_counts
from feedmart.operators.registry import source_list
from feedmart.operators.story_sketches import SKETCH_SCHEMA, distinct_stories, sketch_stories
from feedmart.plans.daily import publish_mart, run_cascade_delete_files
from feedmart.plans.store import TableStore, open_store
from feedmart.session import configure, run_dir
from feedmart.sources.tables import SCHEMAS, empty_table

COUNTS, SKETCHES = "news_counts", "story_sketches"
FIRST_DAY, LAST_DAY = "2025-01-01", "2025-05-31"


def stored_counts(store: TableStore) -> DataFrame:
    return store.read(COUNTS, store.spark.createDataFrame([], COUNTS_SCHEMA).schema)


def dimensions(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name, SCHEMAS[name])
            for name in ("category_map", "news_categories", "feed_sources")}


def catch_up(store: TableStore, table: str = COUNTS,
             summarise: Callable[[DataFrame], DataFrame] = count_news) -> list[str]:
    """Sum up the news that ``table`` lacks; return the folders that were read for it."""
    news, present = store.current("news"), store.current(table)
    base = next((r.path for r in news if r.kind == "version"), "")
    todo = [r for r in news if r.kind == "append"]
    read = []
    if not present or present[0].key != base:
        whole = (store.spark.read.schema(SCHEMAS["news"]).parquet(base) if base
                 else empty_table(store.spark, "news"))
        store.write_version(table, summarise(whole), base)
        read.append(base)
    else:
        known = {r.key for r in present[1:]}
        todo = [r for r in todo if r.key not in known]
    for segment in todo:
        rows = store.spark.read.schema(SCHEMAS["news"]).parquet(segment.path)
        store.append(table, summarise(rows), segment.key)
        read.append(segment.path)
    return read


def run_update_mart(store: TableStore, as_of: str | dt.datetime) -> DataFrame:
    """Publish the mart as of a midnight UTC, reading no news but what was added since last time.

    New, changed and removed mappings, categories and sources count from here on for all news.
    """
    catch_up(store)
    dims = dimensions(store)
    grain = grain_of_counts(stored_counts(store), as_of=as_of, **dims)
    return publish_mart(store, mart_of_grain(store.spark, grain, dims["news_categories"],
                                             source_list(dims["feed_sources"])))


def run_delete_files(store: TableStore, cutoff: str) -> None:
    """Delete files requested before ``cutoff`` with their news, and take their counts along.

    If the run stops between the two, the next one counts the news that is left.
    """
    catch_up(store)
    files = store.read("feed_files", SCHEMAS["feed_files"])
    left = surviving_news(stored_counts(store), files, cutoff)
    run_cascade_delete_files(store, cutoff)
    store.write_version(COUNTS, left, store.current_version_path("news"))


def run_distinct_stories(store: TableStore, first: str, last: str) -> DataFrame:
    """Different stories per category for the periods that end on each day, from stored sketches."""
    catch_up(store, SKETCHES, sketch_stories)
    sketches = store.read(SKETCHES, store.spark.createDataFrame([], SKETCH_SCHEMA).schema)
    return distinct_stories(sketches, first=dt.date.fromisoformat(first),
                            last=dt.date.fromisoformat(last), **dimensions(store))


def distinct_stories_by_period(spark: SparkSession, tables_dir: str,
                               store_root: str | None = None) -> DataFrame:
    configure(spark)
    store = open_store(spark, store_root or run_dir(spark, "story-sketches"), tables_dir)
    return run_distinct_stories(store, FIRST_DAY, LAST_DAY)

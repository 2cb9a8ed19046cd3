"""Fetching the registry with an injected transport (no network is used)."""

import os

from pyspark.sql import functions as F

from feedmart.plans import acquire, daily
from feedmart.plans.store import open_store
from feedmart.sources.tables import SCHEMAS
from tests.feedkit import rss, tables, ts


def test_fetch_stores_bodies_and_manifest_rows(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed.xml")
    with open(feed, "wb") as fh:
        fh.write(rss([{"title": "made-up item", "pub": "Mon, 02 Jun 2025 01:30:00 +0300"}]))
    sources = [(1, "alpha", f"file://{feed}", 1, ts("2025-01-01 00:00:00")),
               (2, "beta", f"file://{scratch_dir}/missing.xml", 2, ts("2025-01-01 00:00:00")),
               (3, "", "file:///nowhere", 3, ts("2025-01-01 00:00:00"))]
    t = tables(spark, sources, [(7, "old.xml", "alpha", ts("2025-05-01 00:00:00"))], [])
    folder = os.path.join(scratch_dir, "tables")
    for name in SCHEMAS:
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    store = open_store(spark, os.path.join(scratch_dir, "store"), folder)
    got = {r.source: r for r in acquire.run_fetch(store).collect()}
    assert set(got) == {"alpha", "beta"}
    assert got["alpha"].error is None and got["alpha"].byte_length > 0
    assert got["beta"].error is not None and got["beta"].byte_length is None
    assert sorted(r.file_id for r in got.values()) == [8, 9]
    assert got["alpha"].file_name.endswith("-alpha.xml")
    stored = daily.store_tables(store)
    assert stored.feed_files.count() == 3
    assert stored.feed_snapshots.filter(F.col("file_name") == got["alpha"].file_name).count() == 1

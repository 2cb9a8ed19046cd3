"""Acquisition jobs: fetch the registered feeds, import snapshot folders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.ids import dense_ids
from feedmart.plans.daily import run_daily_refresh, store_tables
from feedmart.plans.store import TableStore, open_store
from feedmart.session import configure, run_dir
from feedmart.sources.fetch import fetch_sources, http_get, snapshot_name
from feedmart.sources.snapshot_files import new_snapshots, read_snapshot_folder
from feedmart.sources.tables import SCHEMAS


def run_fetch(store: TableStore, get: Callable[[str, float], bytes] = http_get,
              timeout: float = 30.0, at: dt.datetime | None = None,
              list_failed: bool = True) -> DataFrame:
    """Fetch each named source once; store bodies, append manifest rows and pending checks.

    Failed fetches keep their error in ``fetch_runs``, and a manifest row unless
    ``list_failed`` is off.  A run repeated at the same instant stores nothing again.
    """
    t = store_tables(store)
    fetched_path = store.write_version("fetch_runs", fetch_sources(t.feed_sources, get, timeout, at))
    fetched = store.spark.read.parquet(fetched_path)
    base = t.feed_files.agg(F.max("file_id")).first()[0] or 0
    named = fetched.withColumn("file_name", snapshot_name(F.col("request_ts"), F.col("source")))
    named = named.join(t.feed_files.select("file_name"), "file_name", "left_anti")
    if not list_failed:
        named = named.where("error IS NULL")
    manifest = dense_ids(named, [F.col("request_ts"), F.col("source")], base, "file_id")
    manifest_path = store.write_version("fetch_manifest", manifest)
    manifest = store.spark.read.parquet(manifest_path)
    key = manifest_path.rsplit("/", 1)[-1]
    store.append("feed_snapshots", manifest.filter(F.col("body").isNotNull()).select(
        "file_name", F.current_timestamp().alias("stored_ts"), "body"), key)
    store.append("feed_files", manifest.select(*SCHEMAS["feed_files"].fieldNames()), key)
    store.append("file_checks", manifest.select(
        "file_id", F.lit(None).cast("boolean").alias("file_exists"),
        F.lit(False).alias("not_empty"), F.lit(None).cast("boolean").alias("format_ok")), key)
    return manifest.select("file_id", "file_name", "source", "request_ts",
                           F.octet_length("body").cast("long").alias("byte_length"), "error")


def fetch_feeds(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                get: Callable[[str, float], bytes] = http_get, timeout: float = 30.0) -> DataFrame:
    configure(spark)
    store = open_store(spark, store_root or run_dir(spark, "fetch"), tables_dir)
    return run_fetch(store, get, timeout)


def run_fetch_and_refresh(store: TableStore, get: Callable[[str, float], bytes] = http_get,
                          timeout: float = 30.0, now: str | None = None) -> DataFrame:
    """The whole scheduled run: fetch, check, load, register categories, publish the mart.

    ``now`` (UTC, ``YYYY-MM-DD HH:MM:SS``) dates the requests and the mart.  Sources fail
    one by one; a step that fails ends the run, and nothing after it is published.
    """
    at = (dt.datetime.fromisoformat(now).replace(tzinfo=dt.timezone.utc) if now
          else dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    run_fetch(store, get, timeout, at, list_failed=False)
    return run_daily_refresh(store, at.strftime("%Y-%m-%d %H:%M:%S"))


def run_import_folder(store: TableStore, folder: str) -> DataFrame:
    """Read every file of ``folder`` and append to the snapshot table those not stored yet."""
    spark = store.spark
    imported_path = store.write_version("imported_files", read_snapshot_folder(spark, folder))
    imported = spark.read.parquet(imported_path)
    stored = store.read("feed_snapshots", SCHEMAS["feed_snapshots"])
    store.append("feed_snapshots", new_snapshots(imported, stored),
                 imported_path.rsplit("/", 1)[-1])
    return imported.select("file_name", "stored_ts", "body")


def import_snapshot_folder(spark: SparkSession, folder: str, store_root: str | None = None,
                           tables_dir: str | None = None) -> DataFrame:
    configure(spark)
    store = open_store(spark, store_root or run_dir(spark, "import"), tables_dir,
                       ["feed_snapshots"] if tables_dir else None)
    return run_import_folder(store, folder)

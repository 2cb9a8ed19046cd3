"""Alerts for sources that fall silent, raised while news streams in.

After each micro-batch the clock stands at the latest publication time seen.  The state
is the ``publishing_spans`` table: few rows per source, joined with those of the batch.
Joining the same news again changes nothing, so neither a replayed batch nor news that
arrives out of order harms it.  A silence enters ``silence_alerts`` once, in the first
batch after it has become too long, and its end is read from the spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.calendar import ts_lit
from feedmart.operators.rhythm import SPAN_SCHEMA, join_spans, publishing_spans, silences
from feedmart.plans.store import TableStore, open_store
from feedmart.session import configure, run_dir
from feedmart.sources.tables import SCHEMAS
from feedmart.streaming.ingest import stream_id, table_source

SILENT_AFTER = 12 * 3600
WATCH_UNTIL = "2025-06-01 00:00:00"
SPANS, ALERTS = "publishing_spans", "silence_alerts"
ALERT_SCHEMA = "source string, silent_since timestamp, alert_ts timestamp"


def _read(store: TableStore, table: str, ddl: str) -> DataFrame:
    return store.read(table, store.spark.createDataFrame([], ddl).schema)


def raise_alerts(store: TableStore, now: dt.datetime | str, key: str, gap: int) -> None:
    """Add the silences that are too long at ``now`` and have no alert yet."""
    known = _read(store, ALERTS, ALERT_SCHEMA)
    found = silences(_read(store, SPANS, SPAN_SCHEMA), gap, now).drop("resumed_ts")
    store.append(ALERTS, found.join(known, ["source", "silent_since"], "left_anti")
                 .select(known.columns), key)


def watch_batch(store: TableStore, news: DataFrame, key: str, gap: int = SILENT_AFTER) -> None:
    """Take in one micro-batch of news and raise the alerts that are due."""
    sources = store.read("feed_sources", SCHEMAS["feed_sources"])
    both = _read(store, SPANS, SPAN_SCHEMA).unionByName(publishing_spans(news, sources, gap))
    # A replayed batch would count its news twice, and alerts need no counts.
    spans = join_spans(both.withColumn("news_count", F.lit(None).cast("long")), ["source"], gap)
    store.write_version(SPANS, spans)
    now = _read(store, SPANS, SPAN_SCHEMA).agg(F.max("end_ts").cast("string")).first()[0]
    if now is not None:
        raise_alerts(store, now, key, gap)


def silence_alerts(store: TableStore, gap: int = SILENT_AFTER) -> DataFrame:
    """Every alert raised so far, with the time at which its source published again.

    An alert is left out if news that arrived late shows that there was no such silence.
    """
    raised = _read(store, ALERTS, ALERT_SCHEMA)
    ends = silences(_read(store, SPANS, SPAN_SCHEMA), gap, dt.datetime(9999, 1, 1))
    return (raised.join(ends.select("source", "silent_since", "resumed_ts"),
                        ["source", "silent_since"])
            .select("source", "silent_since", "alert_ts", "resumed_ts"))


def run_watch(store: TableStore, folder: str, glob: str | None, checkpoint: str, until: str,
              gap: int = SILENT_AFTER, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the news files of ``folder`` up to ``until``, then set the clock to that time."""
    reader = store.spark.readStream.schema(SCHEMAS["news"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = stream_id(checkpoint)
    (reader.parquet(folder).filter(F.col("pub_ts") <= ts_lit(until)).writeStream
     .foreachBatch(lambda df, number: watch_batch(store, df, f"{name}-{number}", gap))
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    raise_alerts(store, until, f"{name}-until-{''.join(c for c in until if c.isdigit())}", gap)
    return silence_alerts(store, gap)


def silent_source_alerts(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                         until: str = WATCH_UNTIL) -> DataFrame:
    """One row for each time a registered source published nothing for more than 12 hours."""
    configure(spark)
    store = open_store(spark, store_root or run_dir(spark, "silence"), tables_dir,
                       ["feed_sources"])
    return run_watch(store, *table_source(spark, tables_dir, "news"), f"{store.root}/_checkpoint",
                     until)

"""When sources publish: bursts of news, the pauses between them, and long silences.

A *span* ``(source, start_ts, end_ts, news_count)`` is a run of news without a gap longer
than allowed.  Spans are first built within each UTC day, where a source has at most one
moment per second, and then joined across days, where few are left.  So not even a source
with a third of all news is sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.calendar import ts_lit, utc_day
from feedmart.operators.registry import registered_sources

SPAN_SCHEMA = "source string, start_ts timestamp, end_ts timestamp, news_count long"


def _longer(start: Column, end: Column, seconds: int) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > seconds * 1_000_000


def join_spans(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join the spans of each key that lie at most ``gap`` seconds apart, or overlap."""
    by_start = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    before = F.max("end_ts").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | _longer(before, F.col("start_ts"), gap)
    first = F.max("_begin").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("_begin", F.when(begins, F.col("start_ts")))
            .withColumn("_first", first)
            .groupBy(*keys, "_first")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("news_count").alias("news_count"))
            .drop("_first"))


def publishing_spans(news: DataFrame, feed_sources: DataFrame, gap: int) -> DataFrame:
    """The spans of all registered sources; news without a publication time has no place in them."""
    moments = (news.filter(F.col("pub_ts").isNotNull())
               .join(registered_sources(feed_sources).select("source"), "source", "left_semi")
               .groupBy("source", F.col("pub_ts").alias("start_ts"))
               .agg(F.count(F.lit(1)).alias("news_count"))
               .select("source", utc_day(F.col("start_ts")).alias("day"), "start_ts",
                       F.col("start_ts").alias("end_ts"), "news_count"))
    return (join_spans(join_spans(moments, ["source", "day"], gap).drop("day"), ["source"], gap)
            .select("source", "start_ts", "end_ts", "news_count"))


def publication_sessions(news: DataFrame, feed_sources: DataFrame, gap: int) -> DataFrame:
    """Each span with the whole seconds since the end of the one before it."""
    before = F.lag("end_ts").over(Window.partitionBy("source").orderBy("start_ts"))
    return publishing_spans(news, feed_sources, gap).withColumn(
        "pause_seconds", F.timestamp_diff("SECOND", before, F.col("start_ts")))


def silences(spans: DataFrame, gap: int, now: str | dt.datetime) -> DataFrame:
    """Silences of more than ``gap`` seconds up to ``now``, from spans built with that gap.

    ``resumed_ts`` is NULL while the silence lasts.
    """
    resumed = F.lead("start_ts").over(Window.partitionBy("source").orderBy("start_ts"))
    return (spans.withColumn("resumed_ts", resumed)
            .filter(F.col("resumed_ts").isNotNull() | _longer(F.col("end_ts"), ts_lit(now), gap))
            .select("source", F.col("end_ts").alias("silent_since"),
                    (F.col("end_ts") + F.make_dt_interval(secs=F.lit(gap))).alias("alert_ts"),
                    "resumed_ts"))

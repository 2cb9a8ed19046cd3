"""Counts of news that the mart can be built from without reading news again.

One row per ``(file_id, source, raw_category, day)``.  Raw names are kept, so that a
changed mapping needs no recount, and so are files, so that a deleted file takes its
counts along.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.calendar import as_instant, utc_day
from feedmart.operators.categories import live_mappings
from feedmart.operators.registry import registered_sources

COUNTS_SCHEMA = ("file_id long, source string, raw_category string, day date, n long, "
                 "n_midnight long")


def count_news(news: DataFrame) -> DataFrame:
    """News rows per file, source, raw category and UTC day.

    ``n_midnight`` counts those published at the very start of the day, which also belong
    to the 24 hours that end there.
    """
    day = utc_day(F.col("pub_ts"))
    return (news.groupBy("file_id", "source", "raw_category", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("pub_ts") == F.date_trunc("day", "pub_ts"))
                 .alias("n_midnight")))


def grain_of_counts(counts: DataFrame, category_map: DataFrame, news_categories: DataFrame,
                    feed_sources: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The mart's daily grain from stored counts.

    The counts have whole days, so ``as_of`` must be midnight UTC; any other time is an error.
    """
    end = as_instant(as_of)
    if end.time() != dt.time():
        raise ValueError(f"stored counts give the last day only as of midnight UTC, not {end}")
    last = F.lit(end.date())
    in_last_day = (F.when(F.col("day") == F.date_sub(last, 1), F.col("n"))
                   .when(F.col("day") == last, F.col("n_midnight")).otherwise(F.lit(0)))
    daily = (counts.groupBy("source", "raw_category", "day")
             .agg(F.sum("n").alias("n"), F.sum("n_midnight").alias("n_midnight")))
    return (daily.join(registered_sources(feed_sources), "source")
            .join(live_mappings(category_map, news_categories), ["source", "raw_category"])
            .groupBy("category_id", "source", "source_ord", "day")
            .agg(F.sum("n").alias("n"), F.sum(in_last_day).alias("n_last_day")))

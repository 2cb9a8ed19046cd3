"""Stored sketches that tell how many different stories any range of days had.

A story is a link.  One HyperLogLog sketch per ``(source, raw_category, day)`` is kept;
sketches of several days, sources or names merge into the one that all their links
together would have given, so a story counts once however often it appears.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.calendar import utc_day
from feedmart.operators.categories import live_mappings
from feedmart.operators.registry import registered_sources

SKETCH_SCHEMA = "source string, raw_category string, day date, stories binary"
LOG2_REGISTERS = 14  # a standard error of about 0.8 %

# Output columns and how many days each of their periods goes back from its last day.
PERIODS = {"day_stories": 0, "week_stories": 6, "month_stories": 29, "all_stories": None}


def sketch_stories(news: DataFrame) -> DataFrame:
    # Sketches ignore empty strings, but an empty link is a value like any other.
    link = F.concat(F.lit("="), F.col("link"))
    return (news.groupBy("source", "raw_category", utc_day(F.col("pub_ts")).alias("day"))
            .agg(F.hll_sketch_agg(link, LOG2_REGISTERS).alias("stories")))


def _estimate(days_back: int | None) -> Column:
    start = Window.unboundedPreceding if days_back is None else -days_back
    period = (Window.partitionBy("category_id").orderBy(F.unix_date("day"))
              .rangeBetween(start, Window.currentRow))
    return F.hll_sketch_estimate(F.hll_union_agg("stories").over(period)).cast("double")


def distinct_stories(sketches: DataFrame, category_map: DataFrame, news_categories: DataFrame,
                     feed_sources: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated stories per category in the periods that end on each day, ``first`` to ``last``.

    Days without news have rows as well.  ``all_stories`` reaches back to the earliest news.
    """
    daily = (sketches.filter(F.col("day") <= F.lit(last))
             .join(registered_sources(feed_sources).select("source"), "source", "left_semi")
             .join(live_mappings(category_map, news_categories), ["source", "raw_category"])
             .groupBy("category_id", "day").agg(F.hll_union_agg("stories").alias("stories")))
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = news_categories.select("category_id", days.alias("day"))
    return (grid.join(daily, ["category_id", "day"], "full")
            .select("category_id", "day",
                    *[F.coalesce(_estimate(back), F.lit(0.0)).alias(name)
                      for name, back in PERIODS.items()])
            .filter(F.col("day") >= F.lit(first)))

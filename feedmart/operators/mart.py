"""The per-category data mart and the figures it is built from.

Everything derives from one fact-sized aggregation, the *daily grain*
``(category_id, source, day) -> n, n_last_day``.  Map-side partial
aggregation shrinks a hot source to one row per key and map task before the
shuffle, and the grain itself has at most categories x sources x days rows,
so all later steps work on small data.  Within one query the grain's
exchange is reused by every branch, so ``news`` is scanned once per refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.calendar import WEEKDAY_COLUMNS, in_last_day, iso_weekday
from feedmart.functions.numeric import ratio_round_half_up, round_half_even_double
from feedmart.operators.registry import Source
from feedmart.session import shared_dir

MART_COLUMNS = [
    "mart_id", "category_id", "category_name", "total_count", "last_day_count",
    "mean_daily_count", "peak_date", *WEEKDAY_COLUMNS,
]


def daily_grain(category_news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """``category_id, source, source_ord, day, n, n_last_day``; only days with news."""
    return (category_news
            .groupBy("category_id", "source", "source_ord", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(in_last_day(F.col("pub_ts"), as_of)).alias("n_last_day")))


def category_source_grid(spark: SparkSession, news_categories: DataFrame,
                         sources: list[Source]) -> DataFrame:
    """Every (category, registered source) pair.

    The registry is collected once (it also names the per-source columns) and is
    small, so every task gets all of it.
    """
    registry = spark.createDataFrame([(s.name, s.ord) for s in sources],
                                     "source string, source_ord int")
    return news_categories.select("category_id").crossJoin(F.broadcast(registry))


def category_source_counts(spark: SparkSession, grain: DataFrame, news_categories: DataFrame,
                           sources: list[Source]) -> DataFrame:
    """All-time and last-day counts for every category and registered source, zeros kept."""
    pair = (grain.groupBy("category_id", "source")
            .agg(F.sum("n").alias("total_count"), F.sum("n_last_day").alias("last_day_count"),
                 F.count(F.lit(1)).alias("active_days")))
    grid = category_source_grid(spark, news_categories, sources)
    return (grid.join(pair, ["category_id", "source"], "left")
            .select("category_id", "source", "source_ord",
                    F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count"),
                    F.coalesce("last_day_count", F.lit(0)).cast("long").alias("last_day_count"),
                    F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days")))


def category_totals(grain: DataFrame, news_categories: DataFrame) -> DataFrame:
    """All-time and last-day counts per category over all registered sources."""
    sums = grain.groupBy("category_id").agg(F.sum("n").alias("total_count"),
                                            F.sum("n_last_day").alias("last_day_count"))
    return (news_categories.join(sums, "category_id", "left")
            .select("category_id", "category_name",
                    F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count"),
                    F.coalesce("last_day_count", F.lit(0)).cast("long").alias("last_day_count")))


def last_day_news(category_news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    return (category_news.filter(in_last_day(F.col("pub_ts"), as_of))
            .select("news_id", "source", "category_id", "pub_ts"))


def daily_counts(grain: DataFrame) -> DataFrame:
    return grain.select("category_id", "source", "day", "n")


def source_daily_mean(pair_counts: DataFrame) -> DataFrame:
    """Per category and source: total / active days, rounded half away from zero."""
    return pair_counts.select(
        "category_id", "source", "source_ord", "active_days", "total_count",
        ratio_round_half_up(F.col("total_count"), F.col("active_days")).alias("mean_per_day"))


def category_daily_mean(source_means: DataFrame, source_count: int) -> DataFrame:
    """Mean of the per-source means over all registered sources.

    The doubles are added in registry order (the sum of floating-point values
    depends on order) and the result is rounded half to even.  Each category
    holds one value per registered source, a registry-sized list.
    """
    ordered = F.array_sort(F.collect_list(F.struct("source_ord", "mean_per_day")))
    total = F.aggregate(ordered, F.lit(0.0), lambda acc, x: acc + x["mean_per_day"])
    divisor = F.lit(float(max(source_count, 1)))
    mean = round_half_even_double(total / divisor)
    return (source_means.groupBy("category_id")
            .agg(F.when(F.lit(source_count) > 0, mean).otherwise(F.lit(0.0))
                 .alias("mean_daily_count")))


def daily_counts_all_sources(grain: DataFrame) -> DataFrame:
    """Per category and day: rows over all sources and the earliest source with that day."""
    return (grain.groupBy("category_id", "day")
            .agg(F.sum("n").cast("long").alias("n"),
                 F.min("source_ord").cast("int").alias("min_source_ord")))


def weekday_counts(grain: DataFrame) -> DataFrame:
    return (grain.groupBy("category_id", "source", iso_weekday(F.col("day")).alias("iso_dow"))
            .agg(F.sum("n").cast("long").alias("n")))


def weekday_pivot(grain: DataFrame, news_categories: DataFrame) -> DataFrame:
    """Seven zero-filled weekday columns per category (conditional sums, one pass)."""
    dow = iso_weekday(F.col("day"))
    sums = grain.groupBy("category_id").agg(*[
        F.sum(F.when(dow == k, F.col("n")).otherwise(F.lit(0))).alias(name)
        for k, name in enumerate(WEEKDAY_COLUMNS, start=1)])
    return (news_categories.select("category_id").join(sums, "category_id", "left")
            .select("category_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in WEEKDAY_COLUMNS]))


def peak_day(all_sources_daily: DataFrame, news_categories: DataFrame) -> DataFrame:
    """Day with most news per category; ties to the earliest source, then the earliest day."""
    rank = F.struct(F.col("n"), (-F.col("min_source_ord")).alias("o"),
                    (-F.unix_date("day")).alias("d"))
    peaks = (all_sources_daily.groupBy("category_id")
             .agg(F.max_by("day", rank).alias("peak_date"), F.max("n").alias("peak_count")))
    return (news_categories.select("category_id").join(peaks, "category_id", "left")
            .select("category_id", "peak_date",
                    F.coalesce("peak_count", F.lit(0)).cast("long").alias("peak_count")))


def source_lists(pair_counts: DataFrame) -> DataFrame:
    """Per category one array, ``by_source``: both counts of every registered source, by name."""
    pair = pair_counts.groupBy("category_id", "source").agg(
        F.sum("total_count").alias("total_count"), F.sum("last_day_count").alias("last_day_count"))
    ordered = F.array_sort(F.collect_list(
        F.struct("source", F.array("total_count", "last_day_count").alias("counts"))))
    return pair.groupBy("category_id").agg(F.flatten(ordered["counts"]).alias("by_source"))


def spread_sources(lists: DataFrame, sources: list[Source]) -> DataFrame:
    """Replace ``by_source`` by two columns per registered source.

    This comes last, so that with thousands of sources only one step has to be
    planned with thousands of columns.
    """
    position = {name: i for i, name in enumerate(sorted({s.name for s in sources}))}
    suffixes = ("total_count", "last_day_count")
    kept = [c for c in lists.columns if c != "by_source"]
    return (lists.selectExpr(*kept, *[f"coalesce(by_source[{2 * position[s.name] + i}], 0L)"
                                      for s in sources for i in range(2)])
            .toDF(*kept, *[f"{s.column_prefix}_{c}" for s in sources for c in suffixes]))


def source_pivot(pair_counts: DataFrame, news_categories: DataFrame,
                 sources: list[Source]) -> DataFrame:
    """Two columns per registered source, ``{source}_total_count`` and ``_last_day_count``.

    Names that differ only in case get their registry position appended, so every
    column is distinct.
    """
    lists = news_categories.select("category_id").join(source_lists(pair_counts), "category_id",
                                                       "left")
    return spread_sources(lists, sources)


def category_mart(spark: SparkSession, category_news: DataFrame, news_categories: DataFrame,
                  sources: list[Source], as_of: str | dt.datetime,
                  with_source_columns: bool = True) -> DataFrame:
    """The mart over mapped news: ``news`` is scanned exactly once per refresh."""
    return mart_of_grain(spark, daily_grain(category_news, as_of), news_categories, sources,
                         with_source_columns)


def mart_of_grain(spark: SparkSession, grain: DataFrame, news_categories: DataFrame,
                  sources: list[Source], with_source_columns: bool = True) -> DataFrame:
    """One row per canonical category: the mart.

    ``mart_id`` is the rank by ``category_id``; the stable key is
    ``category_id``.  A category without news gets zeros and a NULL peak day.
    The daily grain feeds every figure, so it is checkpointed once to the
    shared checkpoint folder.
    """
    shared_dir(spark)
    grain = grain.checkpoint(eager=True)
    pairs = category_source_counts(spark, grain, news_categories, sources)
    totals = category_totals(grain, news_categories)
    means = category_daily_mean(source_daily_mean(pairs), len(sources))
    peaks = peak_day(daily_counts_all_sources(grain), news_categories)
    weekdays = weekday_pivot(grain, news_categories)
    mart = (totals.join(means, "category_id", "left")
            .join(peaks.select("category_id", "peak_date"), "category_id", "left")
            .join(weekdays, "category_id", "left"))
    by_id = Window.orderBy("category_id")
    mart = mart.select(
        F.row_number().over(by_id).cast("long").alias("mart_id"),
        "category_id", "category_name", "total_count", "last_day_count",
        F.coalesce("mean_daily_count", F.lit(0.0)).alias("mean_daily_count"),
        "peak_date", *WEEKDAY_COLUMNS)
    if with_source_columns:
        mart = spread_sources(mart.join(source_lists(pairs), "category_id", "left")
                              .select(*MART_COLUMNS, "by_source"), sources)
    return mart

"""Raw category names -> canonical categories, and the category map's upkeep.

A news row is in category k when its source is registered and the source's
own map holds exactly its raw name (no case, space or Unicode folding) with
category_id k, and k still exists.  Both the map and the categories are
dimension tables: the joins against ``news`` are planned as broadcast hash
joins from their size statistics, with a shuffle join when they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.calendar import utc_day
from feedmart.operators.ids import dense_ids
from feedmart.operators.registry import registered_sources


def live_mappings(category_map: DataFrame, news_categories: DataFrame) -> DataFrame:
    """``(source, raw_category) -> category_id`` for mappings that reach a category.

    A pair listed twice keeps its smallest category so a news row never fans out.
    """
    existing = news_categories.select("category_id")
    return (category_map
            .filter(F.col("category_id").isNotNull())
            .join(existing, "category_id", "left_semi")
            .groupBy("source", "raw_category")
            .agg(F.min("category_id").alias("category_id")))


def category_news(news: DataFrame, category_map: DataFrame, news_categories: DataFrame,
                  feed_sources: DataFrame) -> DataFrame:
    """Every mapped news row: ``news_id, source, category_id, pub_ts, day, source_ord``.

    Duplicate stories in several sources stay separate rows.
    """
    return (news.select("news_id", "source", "raw_category", "pub_ts")
            .join(registered_sources(feed_sources), "source")
            .join(live_mappings(category_map, news_categories), ["source", "raw_category"])
            .select("news_id", "source", "category_id", "pub_ts",
                    utc_day(F.col("pub_ts")).alias("day"), "source_ord"))


def raw_categories(news: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Distinct raw names per registered source, ``''`` included, with counts."""
    return (news.join(registered_sources(feed_sources).select("source"), "source", "left_semi")
            .groupBy("source", "raw_category")
            .agg(F.count(F.lit(1)).alias("news_count"),
                 F.min("pub_ts").alias("first_pub_ts"),
                 F.max("pub_ts").alias("last_pub_ts")))


def unmapped_categories(news: DataFrame, category_map: DataFrame, news_categories: DataFrame,
                        feed_sources: DataFrame) -> DataFrame:
    """Raw names of registered sources' news that reach no category, and why."""
    used = raw_categories(news, feed_sources)
    known = news_categories.select("category_id", F.lit(True).alias("_known"))
    pairs = (category_map
             .join(F.broadcast(known), "category_id", "left")
             .groupBy("source", "raw_category")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.max(F.col("category_id").isNotNull() & F.col("_known").isNotNull())
                  .alias("_live"),
                  F.max(F.col("category_id").isNotNull()).alias("_has_id")))
    reason = (F.when(F.col("_rows").isNull(), F.lit("no_map_row"))
              .when(~F.col("_has_id"), F.lit("null_category"))
              .otherwise(F.lit("retired_category")))
    return (used.join(pairs, ["source", "raw_category"], "left")
            .filter(F.col("_live").isNull() | ~F.col("_live"))
            .select("source", "raw_category", reason.alias("reason"), "news_count",
                    "last_pub_ts"))


def new_map_rows(news: DataFrame, category_map: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Unmapped map rows for raw names seen in news but absent from the map.

    ``map_id`` continues after the largest existing id; ids are dense and
    follow ``(source, raw_category)`` order.
    """
    seen = (news.join(registered_sources(feed_sources).select("source"), "source", "left_semi")
            .select("source", "raw_category").distinct())
    fresh = seen.join(category_map.select("source", "raw_category"),
                      ["source", "raw_category"], "left_anti")
    base = category_map.agg(F.max("map_id")).first()[0] or 0
    return dense_ids(fresh, ["source", "raw_category"], base, "map_id").select(
        "map_id", "source", "raw_category", F.lit(None).cast("long").alias("category_id"))


def category_map_conflicts(category_map: DataFrame) -> DataFrame:
    """Raw names that different sources map to different canonical categories."""
    mapped = category_map.filter(F.col("category_id").isNotNull())
    return (mapped.groupBy("raw_category")
            .agg(F.countDistinct("source").alias("source_count"),
                 F.array_sort(F.collect_set("category_id")).alias("category_ids"))
            .filter((F.col("source_count") >= 2) & (F.size("category_ids") >= 2)))


def surviving_map_rows(category_map: DataFrame, news_categories: DataFrame) -> DataFrame:
    """Map rows left after the cascade from deleted categories."""
    live = category_map.join(news_categories.select("category_id"), "category_id", "left_semi")
    unmapped = category_map.filter(F.col("category_id").isNull())
    return live.unionByName(unmapped).select("map_id", "source", "raw_category", "category_id")

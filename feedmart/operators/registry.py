"""The source registry as the jobs use it.

A source named ``''`` is never fetched and is skipped by every job.  Names
are case-sensitive values; they become column names only in the mart's
per-source columns, where names equal up to case would collide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def registered_sources(feed_sources: DataFrame) -> DataFrame:
    """Named sources with their registry position: ``source, source_ord``."""
    return feed_sources.filter(F.length("source") > 0).select("source", "source_ord")


def active_sources(feed_sources: DataFrame) -> DataFrame:
    """Named sources in registry order, flagging names that clash as column names.

    The registry is a small dimension table (one row per feed), so the
    unpartitioned rank window is cheap.
    """
    named = feed_sources.filter(F.length("source") > 0)
    by_ord = Window.orderBy("source_ord", "source_id")
    by_lower = Window.partitionBy(F.lower("source"))
    return named.select(
        "source_id", "source", "url", "source_ord",
        F.row_number().over(by_ord).cast("int").alias("ord_rank"),
        (F.count(F.lit(1)).over(by_lower) > 1).alias("alias_clash"),
    )


@dataclass(frozen=True)
class Source:
    name: str
    ord: int
    column_prefix: str


def source_list(feed_sources: DataFrame) -> list[Source]:
    """Registered sources in registry order, with clash-free column prefixes.

    Of names that differ only in case, the one registered first keeps its plain
    name, so a newcomer never renames the columns of a source already in the mart.
    Bounded by the number of registered feeds; used for per-source column
    names and for the category x source grid.
    """
    rows = registered_sources(feed_sources).orderBy("source_ord", "source").collect()
    taken: set[str] = set()
    result = []
    for row in rows:
        prefix = row.source
        if prefix.lower() in taken:
            prefix = f"{row.source}_{row.source_ord}"
        taken.add(prefix.lower())
        result.append(Source(row.source, int(row.source_ord), prefix))
    return result

"""Builders for small, made-up feed tables used by the tests."""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import escape

from feedmart.sources.tables import SCHEMAS, FeedTables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def rfc822(value: dt.datetime) -> str:
    return value.strftime("%a, %d %b %Y %H:%M:%S +0000")


def rss(items: list[dict]) -> bytes:
    """An RSS 2.0 document; each item dict may hold title, link, category, description, pub."""
    parts = ['<?xml version="1.0" encoding="UTF-8"?><rss version="2.0"><channel><title>t</title>']
    for it in items:
        parts.append("<item>")
        for key, tag in (("title", "title"), ("link", "link"), ("category", "category"),
                         ("description", "description"), ("pub", "pubDate")):
            if key in it:
                value = it[key]
                parts.append(f"<{tag}/>" if value == "" else f"<{tag}>{escape(value)}</{tag}>")
        parts.append("</item>")
    parts.append("</channel></rss>")
    return "".join(parts).encode("utf-8")


def tables(spark, sources, files, snapshots, news=(), checks=None, categories=(), cmap=()):
    """FeedTables from plain tuples; every file gets an all-true check row unless given."""
    if checks is None:
        checks = [(f[0], True, True, True) for f in files]
    return FeedTables(
        feed_sources=spark.createDataFrame(list(sources), SCHEMAS["feed_sources"]),
        feed_files=spark.createDataFrame(list(files), SCHEMAS["feed_files"]),
        file_checks=spark.createDataFrame(list(checks), SCHEMAS["file_checks"]),
        feed_snapshots=spark.createDataFrame(list(snapshots), SCHEMAS["feed_snapshots"]),
        news=spark.createDataFrame(list(news), SCHEMAS["news"]),
        news_categories=spark.createDataFrame(list(categories), SCHEMAS["news_categories"]),
        category_map=spark.createDataFrame(list(cmap), SCHEMAS["category_map"]),
    )


def write_tables(t: FeedTables, folder: str) -> str:
    for name in SCHEMAS:
        getattr(t, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder

"""Stored snapshot bodies -> decoded text, a format class and feed entries.

Parsing runs in the JVM with ``from_xml`` and one declared schema that
covers both RSS 2.0 (``rss/channel/item``) and Atom (``feed/entry``), so
every body is parsed once and only the fields the load reads are built.
``posexplode`` keeps each entry's document position, which the load's
ordering rules need.  One snapshot is one row, so a file is parsed by one
task; files are spread over tasks by the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import parse_feed_date
from feedmart.functions.text import decode_utf8, is_valid_utf8

ATOM_NS = "http://www.w3.org/2005/Atom"

ITEM = ("STRUCT<title: STRING, link: STRING, description: STRING, pubDate: STRING, "
        "category: ARRAY<STRUCT<_VALUE: STRING, _domain: STRING>>>")
ENTRY = ("STRUCT<title: STRING, summary: STRING, published: STRING, "
         "link: ARRAY<STRUCT<_href: STRING, _rel: STRING>>, category: ARRAY<STRUCT<_term: STRING>>>")
# Whatever stands at the top of a document: a well-formed one has a single element there.
TOP_SCHEMA = (f"rss ARRAY<STRUCT<channel: STRUCT<item: ARRAY<{ITEM}>>>>, "
              f"feed ARRAY<STRUCT<_xmlns: STRING, entry: ARRAY<{ENTRY}>>>, "
              "xs_any ARRAY<STRING>, _corrupt_record STRING")
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Declaration, comments, processing instructions and document type.  Possessive repeats
# take any number of them without recursion.
PROLOG = (r"^\s*+(?:<\?(?s:.*?)\?>\s*+|<!--(?s:.*?)-->\s*+"
          r"|<!DOCTYPE[^>\[]*+(?:\[(?s:.*?)\]\s*+)?+>\s*+)*+")
ROOT_TAG = PROLOG + r"<(?:([A-Za-z_][\w.\-]*):)?([A-Za-z_][\w.\-]*)[^<>]*"
# A tag ends the document; only white space, comments and instructions may follow.
LAST_TAG = r"<[^<>!?]*>(?:\s++|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)*+$"
HTML_START = r"^(?i)\s*<(!DOCTYPE\s+html|html)"
FORMATS = ["empty", "blank", "rss", "atom", "html", "broken", "other"]


def decoded_snapshots(snapshots: DataFrame) -> DataFrame:
    """``file_name, stored_ts, byte_length, char_length, valid_utf8, text``."""
    text = decode_utf8(F.col("body"))
    return snapshots.select(
        "file_name", "stored_ts",
        F.octet_length("body").cast("long").alias("byte_length"),
        text.alias("text"),
        is_valid_utf8(F.col("body")).alias("valid_utf8"),
    ).withColumn("char_length", F.char_length("text").cast("long"))


def _without_prefix(text: Column, prefix: Column) -> Column:
    """The elements of one namespace under their plain names."""
    return F.when(prefix != "", F.regexp_replace(text, F.concat(F.lit("(</?)"), prefix, F.lit(":")),
                                                 F.lit("$1"))).otherwise(text)


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``parsed`` (channel and entries) and ``format`` to decoded snapshots.

    The document is parsed inside one more element, so that anything beside its root
    shows up there.
    """
    text = F.col("text")
    prefix, root = (F.regexp_extract(text, ROOT_TAG, i) for i in (1, 2))
    tag = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, ROOT_TAG, 0), r"\s*=\s*", "="),
                           "'", '"')
    prefixed_atom = ((prefix != "") & (root == "feed")
                     & F.contains(tag, F.concat(F.lit("xmlns:"), prefix, F.lit(f'="{ATOM_NS}"'))))
    plain = _without_prefix(text, F.when(prefixed_atom, prefix).otherwise(F.lit("")))
    wrapped = F.concat(F.regexp_replace(plain, PROLOG + "(?=<)", "$0<all>"), F.lit("</all>"))
    out = (decoded.withColumn("_root", root).withColumn("_prefixed_atom", prefixed_atom)
           .withColumn("_top", F.from_xml(wrapped, TOP_SCHEMA, XML_OPTIONS)))
    roots = sum((F.coalesce(F.size(f"_top.{name}"), F.lit(0)) for name in ("feed", "xs_any")),
                F.coalesce(F.size("_top.rss"), F.lit(0)))
    well_formed = F.col("_top._corrupt_record").isNull() & (roots == 1) & text.rlike(LAST_TAG)
    rss, feed = F.get("_top.rss", 0), F.get("_top.feed", 0)
    is_html = text.rlike(HTML_START) | (F.lower("_root") == "html")
    fmt = (F.when(F.col("byte_length") == 0, F.lit("empty"))
           .when(text.rlike(r"^\s+$"), F.lit("blank"))
           .when(well_formed & rss["channel"].isNotNull(), F.lit("rss"))
           .when(well_formed & feed.isNotNull()
                 & (F.col("_prefixed_atom") | (feed["_xmlns"] == ATOM_NS)), F.lit("atom"))
           .when(is_html, F.lit("html"))
           .when(~well_formed, F.lit("broken"))
           .otherwise(F.lit("other")))
    parsed = F.struct(rss["channel"].alias("channel"), feed["entry"].alias("entry"))
    return out.withColumn("format", fmt).withColumn("parsed", parsed).drop("_top", "_prefixed_atom")


def entry_count() -> Column:
    """Items of an RSS body or entries of an Atom body; 0 for every other format."""
    return (F.when(F.col("format") == "rss", F.coalesce(F.size("parsed.channel.item"), F.lit(0)))
            .when(F.col("format") == "atom", F.coalesce(F.size("parsed.entry"), F.lit(0)))
            .otherwise(F.lit(0))).cast("long")


def detect_feed_format(snapshots: DataFrame) -> DataFrame:
    """``file_name, format, entry_count`` for every stored file."""
    c = classify(decoded_snapshots(snapshots))
    return c.select("file_name", "format", entry_count().alias("entry_count"))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _first_category(categories: Column, value_field: str) -> Column:
    """The first tag's text; NULL without tags, ``''`` for an empty first tag."""
    first = _first(categories)
    return F.when(first.isNotNull(), F.coalesce(first[value_field], F.lit("")))


def _rss_item(it: Column) -> Column:
    return F.struct(_first_category(it["category"], "_VALUE").alias("raw_category"),
                    it["title"].alias("title"), it["link"].alias("link"),
                    it["description"].alias("description"), it["pubDate"].alias("pub_raw"))


def _atom_entry(it: Column) -> Column:
    alternate = F.filter(it["link"], lambda l: l["_rel"].isNull() | (l["_rel"] == "alternate"))
    return F.struct(_first_category(it["category"], "_term").alias("raw_category"),
                    it["title"].alias("title"), _first(alternate)["_href"].alias("link"),
                    it["summary"].alias("description"), it["published"].alias("pub_raw"))


def _entries(c: DataFrame) -> DataFrame:
    """RSS items and Atom entries as one array of common rows, exploded in one pass.

    Choosing the array per row (rather than a union of an RSS and an Atom
    branch) keeps it to one scan and one parse of every body.
    """
    entries = (F.when(F.col("format") == "rss", F.transform("parsed.channel.item", _rss_item))
               .when(F.col("format") == "atom", F.transform("parsed.entry", _atom_entry)))
    # A filter on the format would be pushed below the join that picks the files,
    # and with it the parsing of every stored body.
    return (c.select("file_id", "source", F.posexplode_outer(entries).alias("pos", "e"))
            .filter(F.col("pos").isNotNull())
            .select("file_id", "source", F.col("pos").cast("int").alias("pos"),
                    "e.raw_category", "e.title", "e.link", "e.description", "e.pub_raw"))


def feed_entries(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Every RSS item and Atom entry of the stored files that have a manifest row.

    ``file_id, source, pos, raw_category, title, link, description, pub_raw,
    pub_ts``; absent elements are NULL, empty ones ``''``.  Restrict
    ``files`` first to parse only the files needed.
    """
    stored = decoded_snapshots(snapshots.join(files.select("file_name"), "file_name", "left_semi"))
    c = classify(stored).join(files.select("file_name", "file_id", "source"), "file_name")
    entries = _entries(c)
    pub_raw = F.regexp_replace(F.col("pub_raw"), r"^\s+|\s+$", "")
    return (entries.withColumn("pub_raw", pub_raw)
            .withColumn("pub_ts", parse_feed_date(F.col("pub_raw"))))


def distinct_pub_dates(entries: DataFrame) -> DataFrame:
    """Each distinct feed date string once, with its UTC instant (NULL if unreadable)."""
    return (entries.filter(F.col("pub_raw").isNotNull()).select("pub_raw").distinct()
            .withColumn("pub_ts", parse_feed_date(F.col("pub_raw"))))

"""Feed parsing against a strict XML parser, and the format classes."""

import xml.etree.ElementTree as ET

from feedmart.operators.feeds import detect_feed_format, feed_entries
from feedmart.sources.tables import SCHEMAS, load_tables
from tests.feedkit import ts

ATOM = "{http://www.w3.org/2005/Atom}"


def inner(el):
    if el is None:
        return None
    text = (el.text or "") + "".join(ET.tostring(c, encoding="unicode") for c in el)
    return text.strip()


def reference_entries(file_id, body: bytes):
    text = body.decode("utf-8", errors="replace").removeprefix("﻿")
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return []
    out = []
    if root.tag == "rss" and root.find("channel") is not None:
        for pos, it in enumerate(root.find("channel").findall("item")):
            cat = it.find("category")
            out.append((file_id, pos, None if cat is None else (cat.text or "").strip(),
                        inner(it.find("title")), inner(it.find("link")),
                        inner(it.find("description")), inner(it.find("pubDate"))))
    elif root.tag == ATOM + "feed":
        for pos, it in enumerate(root.findall(ATOM + "entry")):
            cat = it.find(ATOM + "category")
            links = [link for link in it.findall(ATOM + "link")
                     if link.get("rel") in (None, "alternate")]
            out.append((file_id, pos, None if cat is None else cat.get("term", ""),
                        inner(it.find(ATOM + "title")), links[0].get("href") if links else None,
                        inner(it.find(ATOM + "summary")), inner(it.find(ATOM + "published"))))
    return out


def test_entries_match_a_strict_parser(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        t = load_tables(spark, d)
        ids = {r.file_name: r.file_id for r in t.feed_files.collect()}
        expected = []
        for r in t.feed_snapshots.collect():
            if r.file_name in ids:
                expected += reference_entries(ids[r.file_name], bytes(r.body))
        got = [(r.file_id, r.pos, r.raw_category, r.title, r.link, r.description, r.pub_raw)
               for r in feed_entries(t.feed_snapshots, t.feed_files).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_format_classes(spark):
    # Made-up bodies, one per class.
    bodies = {
        "a.xml": b"",
        "b.xml": b" \n\t ",
        "c.xml": b'\xef\xbb\xbf<?xml version="1.0"?><rss version="2.0"><channel><item><title>x</title></item></channel></rss>',
        "d.xml": b'<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>x</title></entry><entry/></feed>',
        "e.xml": b"<!DOCTYPE html><html><body><p>502 Bad Gateway</body></html>",
        "f.xml": b"<rss><channel><item><title>cut",
        "g.xml": b"<opml><body/></opml>",
        "h.xml": b"<rss><channel><item><title>A & B</title></item></channel></rss>",
        "i.xml": b"<feed><entry/></feed>",
    }
    df = spark.createDataFrame([(k, ts("2025-06-01 00:00:00"), v) for k, v in bodies.items()],
                               "file_name string, stored_ts timestamp, body binary")
    got = {r.file_name: (r.format, r.entry_count) for r in detect_feed_format(df).collect()}
    assert got == {"a.xml": ("empty", 0), "b.xml": ("blank", 0), "c.xml": ("rss", 1),
                   "d.xml": ("atom", 2), "e.xml": ("html", 0), "f.xml": ("broken", 0),
                   "g.xml": ("other", 0), "h.xml": ("broken", 0), "i.xml": ("other", 0)}


def test_much_white_space_after_the_root_is_read(spark):
    feed = b"<rss><channel><item/></channel></rss>"
    bodies = {"blank": feed + b" " * 200_000, "text": feed + b" " * 200_000 + b"x"}
    assert formats_of(spark, bodies) == {"blank": ("rss", 1), "text": ("broken", 0)}


def test_documents_with_unusual_ends_and_doctypes(spark):
    """Made-up feeds that are well-formed in ways that few feeds use."""
    item = "<rss><channel><item><title>t</title></item></channel></rss>"
    bodies = {
        "instruction after the root": (item + "<?end of feed?>", ("rss", 1)),
        "doctype with declarations": ("<!DOCTYPE rss [<!ELEMENT rss ANY>]>" + item, ("rss", 1)),
        "empty tag as root": ('<feed xmlns="http://www.w3.org/2005/Atom"/>', ("atom", 0)),
    }
    df = spark.createDataFrame([(name, None, body.encode()) for name, (body, _) in bodies.items()],
                               SCHEMAS["feed_snapshots"])
    got = {r.file_name: (r.format, r.entry_count) for r in detect_feed_format(df).collect()}
    assert got == {name: expected for name, (_, expected) in bodies.items()}


def formats_of(spark, bodies):
    rows = [(name, ts("2025-06-01 00:00:00"), body) for name, body in bodies.items()]
    found = detect_feed_format(spark.createDataFrame(rows, SCHEMAS["feed_snapshots"])).collect()
    return {r["file_name"]: (r["format"], r["entry_count"]) for r in found}


def test_only_one_root_and_nothing_beside_it(spark):
    feed = b"<rss><channel><item/><item/></channel></rss>"
    atom = b'<a:feed xmlns:a = \'http://www.w3.org/2005/Atom\'><a:entry/></a:feed>'
    bodies = {
        "one": (feed, ("rss", 2)),
        "two roots": (feed + feed, ("broken", 0)),
        "empty tag after": (feed + b"<br/>", ("broken", 0)),
        "text after": (feed + b" junk", ("broken", 0)),
        "junk that looks like a tag": (feed + b"junk/>", ("broken", 0)),
        "open tag after": (feed + b"<br>", ("broken", 0)),
        "comment after": (feed + b"<!-- x --> \n", ("rss", 2)),
        "other twice": (b"<x/><x/>", ("broken", 0)),
        "other": (b"<x><rss><channel/></rss></x>", ("other", 0)),
        "empty root": (b"<rss/>", ("other", 0)),
        "prefixed": (atom, ("atom", 1)),
        "prefixed elsewhere": (atom.replace(b"2005", b"2004"), ("other", 0)),
        "page after a feed": (feed + b"<html></html>", ("broken", 0)),
        "text only": (b"Service unavailable", ("broken", 0)),
        "close tag in text": (b"<rss><channel><item><title><![CDATA[</rss>]]></title></item></channel></rss>",
                              ("rss", 1)),
    }
    assert formats_of(spark, {k: v[0] for k, v in bodies.items()}) == {k: v[1] for k, v in bodies.items()}


def test_many_comments_before_the_root(spark):
    feed = b"<rss><channel><item/></channel></rss>"
    bodies = {"before": b"<!-- a -->\n" * 50_000 + feed, "after": feed + b"\n<!-- a -->" * 50_000,
              "instructions": b"<?a b?>" * 50_000 + feed}
    assert formats_of(spark, bodies) == dict.fromkeys(bodies, ("rss", 1))

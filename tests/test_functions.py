"""Column functions: feed dates, UTF-8 repair, the two roundings and ISO weekdays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmart.functions.calendar import in_last_day, iso_weekday
from feedmart.functions.dates import parse_feed_date
from feedmart.functions.text import decode_utf8, is_valid_utf8

DATES = [
    ("Mon, 02 Jun 2025 01:30:00 +0300", dt.datetime(2025, 6, 1, 22, 30)),
    ("2025-06-02T01:30:00+03:00", dt.datetime(2025, 6, 1, 22, 30)),
    ("02 Jan 2023 01:30 +0300", dt.datetime(2023, 1, 1, 22, 30)),
    ("2023-01-02T01:30:00+03:00", dt.datetime(2023, 1, 1, 22, 30)),
    ("02 Jul 2023 01:30:00 EST", dt.datetime(2023, 7, 2, 6, 30)),
    ("Sun, 1 jun 2025 10:00:00 GMT", dt.datetime(2025, 6, 1, 10, 0)),
    ("  Sun, 01 JUN 2025 10:00:00 PDT  ", dt.datetime(2025, 6, 1, 17, 0)),
    ("01 Jun 2025 10:00:00 UT", dt.datetime(2025, 6, 1, 10, 0)),
    ("01 Jun 2025 10:00:00 Z", dt.datetime(2025, 6, 1, 10, 0)),
    ("2025-06-01T10:00:00Z", dt.datetime(2025, 6, 1, 10, 0)),
    ("2025-06-01T10:00:00-05:30", dt.datetime(2025, 6, 1, 15, 30)),
    ("32 Jun 2025 10:00:00 +0000", None),
    ("01 Jun 2025 25:00:00 +0000", None),
    ("2025-13-45", None),
    ("2025-02-30T10:00:00Z", None),
    ("", None),
    ("soon", None),
    ("01 Foo 2025 10:00:00 GMT", None),
    ("2025-06-01 10:00:00", None),
    ("01 Jun 2025 10:00:00 +9900", None),
    ("2025-06-01T10:00:00+25:00", None),
    ("01 Jun 2025 10:00:60 GMT", None),
]


def test_feed_dates(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATES] + [(None,)], "raw string")
    got = {r.raw: r.ts for r in df.select("raw", parse_feed_date(F.col("raw")).alias("ts")).collect()}
    for raw, expected in DATES:
        assert got[raw] == expected, raw
    assert got[None] is None


def test_utf8_repair(spark):
    cases = [b"A\xffB", b"\xef\xbb\xbfabc", b"", b"ok\xd0", b"\xe2\x82", "Мир".encode()]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    rows = df.select("b", decode_utf8(F.col("b")).alias("t"), is_valid_utf8(F.col("b")).alias("v")).collect()
    for r in rows:
        expected = bytes(r.b).decode("utf-8", errors="replace")
        assert r.t == expected.removeprefix("﻿")
        assert r.v == (expected == bytes(r.b).decode("utf-8", errors="ignore"))


def test_iso_weekday_and_window(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),)], "d date")
    assert [r.w for r in df.select(iso_weekday(F.col("d")).alias("w")).collect()] == [7, 1]
    edge = spark.createDataFrame([(dt.datetime(2025, 5, 31, 0, 0, 0),), (dt.datetime(2025, 6, 1),),
                                  (dt.datetime(2025, 5, 30, 23, 59, 59),),
                                  (dt.datetime(2025, 6, 1, 0, 0, 1),)], "t timestamp")
    flags = [r.f for r in edge.select(in_last_day(F.col("t"), "2025-06-01").alias("f")).collect()]
    assert flags == [True, True, False, False]

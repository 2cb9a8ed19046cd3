"""Report checks: first-seen stories, per-source latency and repeated snapshot bodies."""

from collections import defaultdict

import numpy as np
import pytest
from feedmart.operators.feeds import feed_entries
from feedmart.plans import report_jobs
from feedmart.sources.tables import load_tables
from tests.feedkit import rss, tables, ts


def case(spark):
    """Two made-up sources; repeats, an undated story, a future date and a link twice in a file."""
    a1 = rss([
        {"title": "x", "link": "a/x", "pub": "Mon, 02 Jan 2023 10:00:00 +0000"},
        {"title": "y", "link": "a/y"},
        {"title": "x again", "link": "a/x", "pub": "Mon, 02 Jan 2023 08:00:00 +0000"},
    ])
    a2 = rss([
        {"title": "z", "link": "a/z", "pub": "Mon, 02 Jan 2023 13:00:00 +0000"},
        {"title": "x", "link": "a/x", "pub": "Mon, 02 Jan 2023 10:00:00 +0000"},
        {"title": "no link", "pub": "Mon, 02 Jan 2023 11:00:00 +0000"},
    ])
    b1 = rss([{"title": "w", "link": "b/w", "pub": "Sun, 01 Jan 2023 12:00:00 +0000"}])
    req = {1: ("alpha", "2023-01-02 12:00:00", a1), 2: ("alpha", "2023-01-02 14:00:00", a2),
           3: ("beta", "2023-01-02 12:00:00", b1)}
    files = [(i, f"f{i}.xml", s, ts(r)) for i, (s, r, _) in req.items()]
    snaps = [(f"f{i}.xml", ts(r), body) for i, (_, r, body) in req.items()]
    sources = [(1, "alpha", "u1", 1, ts("2023-01-01 00:00:00")),
               (2, "beta", "u2", 2, ts("2023-01-01 00:00:00"))]
    return tables(spark, sources, files, snaps)


def brute_first_seen(entries):
    """(source, link) -> (first file, delay of its lowest-pos entry there, appearances)."""
    rows = defaultdict(list)
    for e in entries:
        if e.link is not None:
            rows[(e.source, e.link)].append(e)
    out = {}
    for key, es in rows.items():
        first = min(es, key=lambda e: (e.file_id, e.pos))
        out[key] = (first.file_id, first.pub_ts, len(es))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_latency_matches_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    t = load_tables(spark, tables_dir)
    entries = feed_entries(t.feed_snapshots, t.feed_files).select(
        "source", "file_id", "pos", "link", "pub_ts").collect()
    expected = brute_first_seen(entries)
    seen = report_jobs.item_first_seen(spark, tables_dir)
    got = {(r.source, r.link): (r.first_file_id, r.pub_ts, r.appearances) for r in seen.collect()}
    assert got == expected

    requests = {r.file_id: r.request_ts for r in t.feed_files.select("file_id", "request_ts").collect()}
    delays = defaultdict(list)
    for (source, _), (file_id, pub_ts, _) in expected.items():
        delays[source].append(None if pub_ts is None
                              else int((requests[file_id] - pub_ts).total_seconds()))
    lat = {r.source: r for r in report_jobs.source_latency(spark, tables_dir).collect()}
    assert set(lat) == set(delays)
    for source, values in delays.items():
        dated = np.array([v for v in values if v is not None])
        r = lat[source]
        assert (r.stories, r.undated, r.future_dated) == \
            (len(values), len(values) - len(dated), int((dated < 0).sum()))
        if len(dated):
            # Spark's percentile is the smallest value whose cumulative share reaches q.
            qs = np.percentile(dated, [50, 90, 99], method="inverted_cdf")
            assert [r.p50_delay_seconds, r.p90_delay_seconds, r.p99_delay_seconds] == \
                [int(q) for q in qs]
            assert (r.min_delay_seconds, r.max_delay_seconds) == (dated.min(), dated.max())
            assert abs(r.mean_delay_seconds - dated.mean()) < 1e-6


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_health_counts_entries_of_recent_files(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    t = load_tables(spark, tables_dir)
    start, end = ts(report_jobs.RECENT_START), ts(report_jobs.RECENT_END)
    recent = {r.file_id for r in t.feed_files.collect() if start <= r.request_ts < end}
    want = defaultdict(int)
    for e in feed_entries(t.feed_snapshots, t.feed_files).select("source", "file_id").collect():
        if e.file_id in recent:
            want[e.source] += 1
    got = {r.source: r.entries for r in report_jobs.source_health(spark, tables_dir).collect()}
    assert {s: n for s, n in got.items() if n} == dict(want)

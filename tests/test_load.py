"""The incremental load: a worked scenario, and a sequential model over real snapshots."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from feedmart.operators import load
from feedmart.operators.feeds import feed_entries
from feedmart.plans import load_jobs
from feedmart.sources.tables import load_tables
from tests.feedkit import rss, tables, ts

EPOCH = ts("1970-01-01 00:00:00")


def scenario(spark):
    """One made-up source, four files; every rule of the load shows up once."""
    f1 = rss([  # document order: pos 0 first
        {"title": "E", "link": "l/e", "pub": "Mon, 02 Jan 2023 11:00:00 +0000"},
        {"title": "D", "link": "l/d", "category": "Sport", "pub": "Mon, 02 Jan 2023 09:30:00 +0000"},
        {"title": "C", "link": "l/c", "category": "World", "pub": "Mon, 02 Jan 2023 10:00:00 +0000"},
        {"title": "B", "link": "l/b", "category": "World", "pub": "Mon, 02 Jan 2023 10:00:00 +0000"},
        {"title": "A", "link": "l/a", "pub": "Mon, 02 Jan 2023 09:00:00 +0000"},
    ])
    f2 = rss([
        {"title": "G", "link": "l/g", "category": "Sport", "pub": "Thu, 05 Jan 2023 00:00:00 +0000"},
        {"title": "F", "link": "l/f", "pub": "Tue, 03 Jan 2023 08:00:00 +0000"},
        {"title": "E", "link": "l/e", "pub": "Mon, 02 Jan 2023 11:00:00 +0000"},
    ])
    f3 = rss([{"title": "H", "link": "l/h", "category": "World", "pub": "Sat, 07 Jan 2023 00:00:00 +0000"}])
    f4 = rss([{"title": "I", "link": "l/i", "category": "Мир", "pub": "Fri, 06 Jan 2023 09:00:00 +0000"}])
    req = {1: "2023-01-02 12:00:00", 2: "2023-01-03 12:00:00", 3: "2023-01-04 12:00:00",
           4: "2023-01-06 12:00:00"}
    files = [(i, f"f{i}.xml", "alpha", ts(r)) for i, r in req.items()]
    bodies = {1: f1, 2: f2, 3: f3, 4: f4}
    snaps = [(f"f{i}.xml", ts(r), bodies[i]) for i, r in req.items()]
    sources = [(1, "alpha", "u", 1, ts("2023-01-01 00:00:00")), (2, "", "u2", 2, ts("2023-01-01 00:00:00"))]
    return tables(spark, sources, files, snaps)


def run(t):
    return load.LoadRun(t.news, t.feed_files, t.file_checks, t.feed_snapshots, t.feed_sources)


def test_scenario_keeps_the_expected_items(spark):
    r = run(scenario(spark))
    accepted = {(x.title, x.raw_category) for x in r.accepted().collect()}
    assert accepted == {("A", ""), ("B", "World"), ("E", "Sport"), ("F", ""), ("G", "Sport"),
                        ("I", "Мир")}
    gate = {x.file_id: (x.processed, x.mark_after) for x in r.gate.collect()}
    assert gate[3] == (False, ts("2023-01-05 00:00:00"))
    assert gate[4] == (True, ts("2023-01-06 09:00:00"))
    reasons = {x.pos: x.reason for x in r.dropped_items().filter("file_id = 1").collect()}
    assert reasons == {2: "same_second", 1: "out_of_order"}
    assert [x.reason for x in r.dropped_items().filter("file_id = 2").collect()] == ["repeat"]


def test_ids_follow_stored_ones_in_load_order(spark):
    t = scenario(spark)
    t = t.replace(news=spark.createDataFrame(
        [(41, "other", 9, "", "x", "y", None, ts("2020-01-01 00:00:00"))], t.news.schema))
    ids = load_jobs.loaded_news(run(t)).orderBy("news_id").collect()
    assert [x.news_id for x in ids] == list(range(42, 48))
    assert [x.title for x in ids] == ["A", "B", "E", "F", "G", "I"]


def test_second_run_adds_nothing(spark):
    t = scenario(spark)
    first = load_jobs.loaded_news(run(t))
    stored = first.select(*t.news.columns)
    again = run(t.replace(news=stored)).accepted()
    assert again.count() == 0


def sequential_model(entries, files, checks, news, sources):
    """The load rules written as one plain loop per source."""
    valid = {c.file_id for c in checks if c.file_exists and c.not_empty and c.format_ok}
    marks = defaultdict(lambda: EPOCH)
    for n in news:
        if n.pub_ts is not None and n.pub_ts > marks[n.source]:
            marks[n.source] = n.pub_ts
    by_file = defaultdict(list)
    for e in entries:
        by_file[e.file_id].append(e)
    status = {}
    for source in sources:
        mark = marks[source]
        start = mark
        todo = sorted((f for f in files if f.source == source and f.file_id in valid
                       and f.request_ts > start), key=lambda f: f.file_id)
        for f in todo:
            if not f.request_ts > mark:
                continue
            run_vals = {"raw_category": "", "title": "", "link": "", "description": ""}
            raw, pub = None, None
            for e in sorted(by_file[f.file_id], key=lambda e: -e.pos):
                for k in run_vals:
                    if getattr(e, k) is not None:
                        run_vals[k] = getattr(e, k)
                if e.pub_raw is not None:
                    raw, pub = e.pub_raw, e.pub_ts
                bad = (raw is None or pub is None or len(run_vals["raw_category"]) > 50
                       or len(run_vals["title"]) > 500 or len(run_vals["link"]) > 300)
                if bad:
                    status[(f.file_id, e.pos)] = "rejected"
                elif pub > mark:
                    status[(f.file_id, e.pos)] = "accepted"
                    mark = pub
                else:
                    status[(f.file_id, e.pos)] = "dropped"
    return status


def test_load_matches_a_sequential_model(spark, sf001, odd_dir):
    import os

    for tables_dir in (os.path.join(os.path.dirname(sf001), "sf0.1"), odd_dir):
        t = load_tables(spark, tables_dir)
        entries = feed_entries(t.feed_snapshots, t.feed_files).collect()
        sources = [r.source for r in t.feed_sources.filter(F.length("source") > 0).collect()]
        expected = sequential_model(entries, t.feed_files.collect(), t.file_checks.collect(),
                                    t.news.select("source", "pub_ts").collect(), sources)
        got = {(r.file_id, r.pos): r.status for r in load_jobs.load_run(t).accept_items().collect()}
        assert got == expected

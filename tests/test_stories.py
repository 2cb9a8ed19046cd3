"""Lost stories, revisions, imported tables and the scheduled run, on made-up feeds."""

import datetime as dt
import random

from feedmart.operators.feeds import feed_entries
from feedmart.operators.stories import story_revisions
from feedmart.plans import daily, recovery
from feedmart.plans.acquire import run_fetch_and_refresh
from feedmart.plans.store import open_store
from tests.feedkit import rfc822, rss, tables, ts, write_tables

CATEGORIES = [(1, "World")]
MAP = [(1, "a", "w", 1), (2, "A", "w", 1)]


def source(name, place, url="u"):
    return (place, name, url, place, ts("2025-01-01 00:00:00"))


def item(link, minute, title="t", **more):
    when = dt.datetime(2025, 6, 1) + dt.timedelta(minutes=minute)
    return {"title": title, "link": link, "category": "w", "pub": rfc822(when)} | more


def feeds(bodies, name="a"):
    """Manifest and snapshot rows for one file each day."""
    days = [dt.datetime(2025, 6, 2 + i) for i in range(len(bodies))]
    names = [f"{day:%Y-%m-%dT%H:%M:%S}-{name}.xml" for day in days]
    return ([(i + 1, n, name, day) for i, (n, day) in enumerate(zip(names, days))],
            [(n, day, body) for n, day, body in zip(names, days, bodies)])


def test_lost_stories_come_back_once(spark, scratch_dir):
    # Highest position first: "late" comes after a newer story, "same" in its second.
    files, snapshots = feeds([
        rss([item("late", 1), item("same", 5), item("new", 5), item("old", 2)]),
        rss([item("late", 1, "again"), item("", 3), item("future", 99_999), item("next", 9)])])
    t = tables(spark, [source("a", 1), source("A", 2)], files, snapshots, categories=CATEGORIES,
               cmap=MAP, news=[(7, "A", 1, "w", "t", "late", None, ts("2025-06-01 09:00:00"))])
    store = open_store(spark, f"{scratch_dir}/store", write_tables(t, f"{scratch_dir}/tables"))
    daily.run_validate_files(store)
    loaded = daily.run_load_news(store)
    assert {r["link"] for r in loaded.collect()} == {"old", "new", "next", "future"}
    marks = {r["source"]: r["t"] for r in daily.store_tables(store).news.groupBy("source")
             .agg({"pub_ts": "max"}).toDF("source", "t").collect()}

    rows = recovery.run_recover_lost_stories(store).collect()
    # Each from the file with the lowest id; the same link in another source doesn't count.
    assert {(r["source"], r["link"], r["file_id"], r["pos"]) for r in rows} == {
        ("a", "late", 1, 0), ("a", "same", 1, 1)}
    news = daily.store_tables(store).news
    assert news.select("news_id").distinct().count() == news.count() == 7
    assert marks == {r["source"]: r["t"] for r in news.groupBy("source")
                     .agg({"pub_ts": "max"}).toDF("source", "t").collect()}
    mart = spark.read.parquet(store.current_version_path("category_mart")).first()
    assert mart["total_count"] == 7
    assert recovery.run_recover_lost_stories(store).count() == 0


def test_revisions_equal_a_plain_loop(spark):
    rng = random.Random(3)
    bodies = []
    for _ in range(12):
        items = [item(link, 1, title=rng.choice("xy"), **rng.choice([{}, {"description": ""},
                                                                     {"description": "d"}]))
                 for link in "pqr" if rng.random() < 0.8]
        bodies.append(rss(items + items[:1]))
    files, snapshots = feeds(bodies)
    t = tables(spark, [source("a", 1)], files, snapshots)
    entries = feed_entries(t.feed_snapshots, t.feed_files)
    shown = {}
    for r in sorted(entries.collect(), key=lambda r: (r["file_id"], r["pos"])):
        shown.setdefault((r["link"], r["file_id"]), (r["title"], r["description"]))
    want = []
    for link in "pqr":
        rows = []
        for (other, file_id), text in shown.items():
            if other == link:
                if not rows or rows[-1][2] != text:
                    rows.append([link, len(rows) + 1, text, file_id, file_id])
                rows[-1][4] = file_id
        for row, later in zip(rows, [*rows[1:], None]):
            want.append((*row, files[row[3] - 1][3], later and files[later[3] - 1][3]))
    got = [(r["link"], r["revision"], (r["title"], r["description"]), r["first_file_id"],
            r["last_file_id"], r["valid_from"], r["valid_to"])
           for r in story_revisions(entries, t.feed_files).collect()]
    assert sorted(got, key=lambda r: r[:2]) == want
    texts = [r[2] for r in want if r[0] == "p"]
    assert len(texts) > len(set(texts))  # a wording comes back


def test_tables_are_imported_once(spark, scratch_dir):
    names = ["a", "A", "b 50%+:ü"]
    rows = [(i, 1, "w", 'li"ne\nbreak', f"l{i}", [None, "", "d"][i % 3], 1_750_000_000 + i, name)
            for name in names for i in range(1, 5)]
    columns = ("NewsId long, FileId long, NewsCategory string, NewsTitle string, NewsGuid string, "
               "NewsDescription string, NewsPubDate long, source string")
    exports = spark.createDataFrame(rows, columns)
    exports.selectExpr("*", "concat(source, '_news') AS table").drop("source") \
        .write.partitionBy("table").parquet(f"{scratch_dir}/exports")
    store = open_store(spark, f"{scratch_dir}/store")
    got = recovery.run_import_source_tables(store, f"{scratch_dir}/exports").collect()
    assert sorted((r["old_news_id"], r["file_id"], r["raw_category"], r["title"], r["link"],
                   r["description"], int(r["pub_ts"].replace(tzinfo=dt.timezone.utc).timestamp()),
                   r["source"]) for r in got) == sorted(rows)
    for name in names:
        ids = [r["news_id"] for r in sorted(got, key=lambda r: r["old_news_id"])
               if r["source"] == name]
        assert ids == sorted(ids)
    assert {r["news_id"] for r in got} == set(range(1, 13))
    assert recovery.run_import_source_tables(store, f"{scratch_dir}/exports").count() == 0
    assert daily.store_tables(store).news.count() == 12


def test_one_run_from_fetch_to_mart(spark, scratch_dir, tmp_path):
    now = "2025-06-02 00:00:00"
    (tmp_path / "good").write_bytes(rss([item("x", 1), item("y", 0, category="unseen")]))
    (tmp_path / "broken").write_bytes(b"<rss><channel>")
    (tmp_path / "empty").write_bytes(b"")
    sources = [source(name, i, f"file://{tmp_path}/{name}")
               for i, name in enumerate(["missing", "broken", "good", "empty", ""])]
    t = tables(spark, sources, [], [], categories=CATEGORIES, cmap=[(1, "good", "w", 1)])
    store = open_store(spark, f"{scratch_dir}/store", write_tables(t, f"{scratch_dir}/tables"))
    first = run_fetch_and_refresh(store, now=now).collect()
    assert [(r["total_count"], r["last_day_count"]) for r in first] == [(1, 1)]
    stored = daily.store_tables(store)
    assert {r["source"] for r in stored.feed_files.collect()} == {"good", "broken", "empty"}
    assert {r["raw_category"] for r in stored.category_map.collect()} == {"w", "unseen"}
    runs = spark.read.parquet(store.current_version_path("fetch_runs"))
    assert [r["source"] for r in runs.where("error IS NOT NULL").collect()] == ["missing"]
    assert run_fetch_and_refresh(store, now=now).collect() == first
    again = daily.store_tables(store)
    assert again.news.count() == 2 and again.feed_files.count() == 3

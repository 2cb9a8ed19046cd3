"""Publication sessions and silence alerts against plain loops over the stored news."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedmart.operators import rhythm
from feedmart.plans import report_jobs
from feedmart.plans.store import open_store
from feedmart.sources.tables import SCHEMAS, read_table
from feedmart.streaming import silence
from tests.feedkit import ts

HOUR = dt.timedelta(hours=1)


def times_of_sources(spark, folder, until=dt.datetime.max):
    names = {r.source for r in read_table(spark, folder, "feed_sources").collect() if r.source}
    times = defaultdict(list)
    for r in read_table(spark, folder, "news").select("source", "pub_ts").collect():
        if r.source in names and r.pub_ts <= until:
            times[r.source].append(r.pub_ts)
    return {source: sorted(found) for source, found in times.items()}


def plain_sessions(times, gap):
    for source, found in times.items():
        start, last, n, pause = found[0], found[0], 0, None
        for at in found:
            if at - last > gap:
                yield source, start, last, n, pause
                start, n, pause = at, 0, int((at - last).total_seconds())
            last, n = at, n + 1
        yield source, start, last, n, pause


def plain_silences(times, gap, now):
    for source, found in times.items():
        for last, following in zip(found, [*found[1:], None]):
            if (following or now) - last > gap:
                yield source, last, last + gap, following


def news(spark, rows):
    """Made-up news of ``(source, time)``."""
    return spark.createDataFrame(
        [(i, source, 1, "", "t", "l", None, ts(at)) for i, (source, at) in enumerate(rows)],
        SCHEMAS["news"])


def registry(spark):
    return spark.createDataFrame([(i, s, "u", i, None) for i, s in enumerate(["a", "A", ""])],
                                 SCHEMAS["feed_sources"])


def test_sessions_equal_a_plain_loop(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        found = {tuple(r) for r in report_jobs.publication_sessions(spark, folder).collect()}
        assert found == set(plain_sessions(times_of_sources(spark, folder), 2 * HOUR))


def test_a_gap_of_exactly_the_limit_joins_also_across_midnight(spark):
    rows = [("a", "2025-01-01 22:30:00"), ("a", "2025-01-02 00:30:00"), ("a", "2025-01-02 00:30:00"),
            ("a", "2025-01-02 02:30:01"), ("A", "2025-01-02 01:00:00"), ("", "2025-01-02 01:00:00")]
    found = rhythm.publication_sessions(news(spark, rows), registry(spark), 7200).collect()
    assert {tuple(r) for r in found} == {
        ("a", ts(rows[0][1]), ts(rows[1][1]), 3, None), ("a", ts(rows[3][1]), ts(rows[3][1]), 1, 7201),
        ("A", ts(rows[4][1]), ts(rows[4][1]), 1, None)}


def test_alerts_equal_a_plain_loop(spark, sf0001):
    now = ts(silence.WATCH_UNTIL)
    found = [tuple(r) for r in silence.silent_source_alerts(spark, sf0001).collect()]
    expected = set(plain_silences(times_of_sources(spark, sf0001, now), 12 * HOUR, now))
    assert set(found) == expected and len(found) == len(expected) > 0


@pytest.mark.parametrize("order", [[0, 1, 2], [0, 1, 1, 2], [1, 0, 2]])
def test_one_alert_per_silence_however_batches_arrive(spark, scratch_dir, order):
    store = open_store(spark, scratch_dir)
    store.write_version("feed_sources", registry(spark))
    batches = [[("a", "2025-01-01 00:00:00"), ("A", "2025-01-01 01:00:00")],
               [("A", "2025-01-01 12:00:01")],
               [("a", "2025-01-02 00:00:00"), ("A", "2025-01-02 00:00:01")]]
    for number in order:
        silence.watch_batch(store, news(spark, batches[number]), f"s-{number}")
        if order == [0, 1, 2] and number == 1:  # raised before the source publishes again
            assert [tuple(r) for r in silence.silence_alerts(store).collect()] == [
                ("a", ts("2025-01-01 00:00:00"), ts("2025-01-01 12:00:00"), None)]
    assert [tuple(r) for r in silence.silence_alerts(store).collect()] == [
        ("a", ts("2025-01-01 00:00:00"), ts("2025-01-01 12:00:00"), ts("2025-01-02 00:00:00"))]


def test_a_stopped_watch_goes_on_where_it_was(spark, scratch_dir):
    store = open_store(spark, f"{scratch_dir}/store")
    store.write_version("feed_sources", registry(spark))
    folder, checkpoint = f"{scratch_dir}/news", f"{scratch_dir}/checkpoint"
    for day, until in ((1, "2025-01-01 20:00:00"), (2, "2025-01-02 20:00:00")):
        news(spark, [("a", f"2025-01-0{day} 03:00:00")]).coalesce(1).write.mode("append").parquet(folder)
        found = silence.run_watch(store, folder, None, checkpoint, until)
    rows = found.orderBy(F.col("silent_since")).collect()
    assert [(r.silent_since.day, r.resumed_ts) for r in rows] == [
        (1, ts("2025-01-02 03:00:00")), (2, None)]

"""The incremental load: marks, candidate files, carry-forward, gate, acceptance.

Per registered source the load keeps one mark, the latest stored
publication time.  Candidate files are the valid files requested after the
mark; they are parsed (and only they), their entries are taken highest
position first, absent fields are inherited within the file, and an entry
is kept only when strictly newer than the running mark.

Entry-level rules are windows partitioned by ``file_id`` (a file is one
document, parsed by one task); only per-file summaries cross files, in the
gate scan of :mod:`feedmart.operators.gate`.  The carried entries and the
gate are checkpointed (the session needs a checkpoint folder), so each file
is parsed once and a lost executor recomputes nothing before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.calendar import epoch_ts
from feedmart.functions.text import code_points
from feedmart.operators.checks import valid_files
from feedmart.operators.feeds import feed_entries
from feedmart.operators.gate import gate_files
from feedmart.operators.ids import dense_ids
from feedmart.operators.registry import registered_sources

# Longest values the news table stores, in code points.
MAX_CATEGORY, MAX_TITLE, MAX_LINK = 50, 500, 300

TEXT_FIELDS = ["raw_category", "title", "link", "description"]


def load_order() -> Window:
    """Entries of one file, highest position first."""
    return Window.partitionBy("file_id").orderBy(F.desc("pos"))


def high_water_marks(news: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """``source, mark, news_count`` per registered source (epoch when it has no news)."""
    stats = news.groupBy("source").agg(F.max("pub_ts").alias("mark"),
                                       F.count(F.lit(1)).alias("news_count"))
    return (registered_sources(feed_sources).select("source").join(stats, "source", "left")
            .select("source", F.coalesce("mark", epoch_ts()).alias("mark"),
                    F.coalesce("news_count", F.lit(0)).cast("long").alias("news_count")))


def candidate_files(files: DataFrame, checks: DataFrame, marks: DataFrame) -> DataFrame:
    """Valid files of registered sources requested strictly after the source's mark."""
    return (valid_files(files, checks).join(marks.select("source", "mark"), "source")
            .filter(F.col("request_ts") > F.col("mark"))
            .select("source", "file_id", "file_name", "request_ts", "mark"))


def new_files(files: DataFrame, checks: DataFrame, marks: DataFrame) -> DataFrame:
    """Candidate files with their 1-based rank by ``file_id`` within the source.

    Files are numbered over all sources, then each source counts from its first
    number, so no task holds all files of a source.
    """
    numbered = dense_ids(candidate_files(files, checks, marks), ["source", "file_id"], 0, "_n")
    first = numbered.groupBy("source").agg(F.min("_n").alias("_first"))
    return (numbered.join(first, "source")
            .withColumn("file_rank", (F.col("_n") - F.col("_first") + 1).cast("int"))
            .select("source", "file_id", "file_name", "request_ts", "mark", "file_rank"))


def carry_forward(entries: DataFrame) -> DataFrame:
    """Running field values per file in load order (highest ``pos`` first).

    A present element (even empty) replaces the running value; an absent one
    keeps it.  Values start as ``''`` and no date at the start of each file.
    """
    upto = load_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [F.coalesce(F.last(c, ignorenulls=True).over(upto), F.lit("")).alias(c)
               for c in TEXT_FIELDS]
    date = F.last(F.when(F.col("pub_raw").isNotNull(), F.struct("pub_raw", "pub_ts")),
                  ignorenulls=True).over(upto)
    return (entries.select("file_id", "source", "pos", *carried, date.alias("_d"))
            .select("file_id", "source", "pos", *TEXT_FIELDS,
                    F.col("_d.pub_raw").alias("pub_raw"), F.col("_d.pub_ts").alias("pub_ts")))


def reject_reason(entry: DataFrame | None = None) -> Column:
    """First failed storage rule of a carried entry, or NULL."""
    return (F.when(F.col("pub_raw").isNull(), F.lit("no_date"))
            .when(F.col("pub_ts").isNull(), F.lit("bad_date"))
            .when(code_points(F.col("raw_category")) > MAX_CATEGORY, F.lit("category_too_long"))
            .when(code_points(F.col("title")) > MAX_TITLE, F.lit("title_too_long"))
            .when(code_points(F.col("link")) > MAX_LINK, F.lit("link_too_long")))


def file_summaries(candidates: DataFrame, carried: DataFrame) -> DataFrame:
    """Per candidate file: latest date among its storable entries (NULL if none)."""
    latest = (carried.filter(reject_reason().isNull())
              .groupBy("file_id").agg(F.max("pub_ts").alias("max_pub")))
    return (candidates.select("source", "file_id", "request_ts")
            .join(latest, "file_id", "left"))


def judge_entries(carried: DataFrame, gate: DataFrame) -> DataFrame:
    """Status of every entry of a processed file: accepted, dropped or rejected.

    The running mark at an entry is the file's entry mark raised by every
    earlier storable entry of the file; accepted entries are exactly those
    above it.
    """
    before = load_order().rowsBetween(Window.unboundedPreceding, -1)
    processed = gate.filter("processed").select("file_id", F.col("mark_before").alias("_fm"))
    reason = reject_reason()
    with_reason = carried.join(processed, "file_id").withColumn("reason", reason)
    prev = F.max(F.when(F.col("reason").isNull(), F.col("pub_ts"))).over(before)
    running = F.greatest(F.col("_fm"), prev)
    status = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
              .when(F.col("pub_ts") > F.col("mark_before"), F.lit("accepted"))
              .otherwise(F.lit("dropped")))
    return (with_reason.withColumn("mark_before", running)
            .withColumn("status", status).drop("_fm"))


class LoadRun:
    """One load over a set of tables: every intermediate result of the rules."""

    def __init__(self, news: DataFrame, files: DataFrame, checks: DataFrame,
                 snapshots: DataFrame, feed_sources: DataFrame):
        self.news = news
        self.marks = high_water_marks(news, feed_sources)
        self.candidates = candidate_files(files, checks, self.marks)
        self.entries = feed_entries(snapshots, self.candidates.select(
            "file_id", "file_name", "source"))
        # Parsed once: the carried entries feed both the gate and the verdicts.
        self.carried = carry_forward(self.entries).checkpoint(eager=True)
        self.summaries = file_summaries(self.candidates, self.carried)
        self.gate = gate_files(self.summaries, self.marks).checkpoint(eager=True)
        self.judged = judge_entries(self.carried, self.gate)

    def accept_items(self) -> DataFrame:
        return self.judged.select("source", "file_id", "pos", "pub_ts", "status", "mark_before")

    def rejected_items(self) -> DataFrame:
        return (self.judged.filter(F.col("status") == "rejected")
                .select("source", "file_id", "pos", "reason", "pub_raw", "title"))

    def accepted(self) -> DataFrame:
        return self.judged.filter(F.col("status") == "accepted")

    def dropped_items(self) -> DataFrame:
        dropped = self.judged.filter(F.col("status") == "dropped")
        key = ["source", "link", "pub_ts"]
        earliest = dropped.agg(F.min("pub_ts")).first()[0]
        stored = self.news.select(*key)
        if earliest is not None:
            stored = stored.filter(F.col("pub_ts") >= F.lit(earliest))
        seen = stored.unionByName(self.accepted().select(*key)).distinct() \
            .withColumn("_repeat", F.lit(True))
        reason = (F.when(F.col("_repeat"), F.lit("repeat"))
                  .when(F.col("pub_ts") == F.col("mark_before"), F.lit("same_second"))
                  .otherwise(F.lit("out_of_order")))
        lag = (F.unix_seconds("mark_before") - F.unix_seconds("pub_ts")).cast("long")
        return (dropped.join(seen, key, "left")
                .select("source", "file_id", "pos", "link", "pub_ts", "mark_before",
                        reason.alias("reason"), lag.alias("lag_seconds")))

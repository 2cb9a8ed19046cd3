"""Passages of ``min_words`` words or more that stand word for word in an earlier place.

A passage may begin and end anywhere.  Words are compared with A-Z in lower case,
whatever white space stands between them.  The document with the smallest id keeps
a passage; in the others it is repeated.  So is a later copy within one document,
which is marked as such.

What counts are windows of ``min_words`` words.  To compare them all without a row
for each, neighbouring windows whose smallest hash of a few words lies in the same
place (their key) form a segment.  Equal windows have equal keys, so:

* a segment that an earlier document holds as well is repeated as a whole;
* only where a key occurs in different segments, at the edges of copies and around
  edits, are single windows compared.

Repeated windows in a row form a passage.  Each ``min_words`` words in a row of it
thus stand in a row in one earlier document too, or earlier in the same one.

A null text has no words.  Rows that share an id are taken as one document, and
rows without an id are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.components import stored

SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
BATCH_CHARS = 2_000_000
# ``at`` is the number of the first window and ``n`` how many there are.  With ``own``,
# the same document holds them before.
SEGMENTS = ("doc_id long, at int, n int, start int, end int, a long, b long, key long, "
            "own boolean")


def mix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes; the order matters."""
    z = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + y
    z = (z ^ (z >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(32))


def in_a_row(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` neighbours, from overlapping halves."""
    length = 1
    while length < n:
        step = min(length, n - length)
        hashes = mix(hashes[:, :-step], hashes[:, step:])
        length += step
    return hashes


def text_windows(texts: list[str], min_words: int) -> pd.DataFrame:
    """Every window: its text, number, span, 128-bit hash (``a``, ``b``), key and key's place."""
    data = "\n".join(texts).encode().lower()
    codes, words = pd.factorize(np.array(data.split(), object))
    if len(codes) < min_words:
        return pd.DataFrame(columns=["text", "at", "start", "end", "a", "b", "key", "place"])
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64)
    hashes = np.ascontiguousarray(digests.reshape(-1, 2)[codes].T)

    raw = np.frombuffer(data, np.uint8)
    blank = np.concatenate([[True], SPACE[raw], [True]])
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    starts = points[np.flatnonzero(blank[:-1] & ~blank[1:])]
    ends = points[np.flatnonzero(~blank[:-1] & blank[1:])]
    sizes = np.array([len(text) + 1 for text in texts])
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins, starts, "right") - 1
    first = np.searchsorted(owner, np.arange(len(texts)))

    few = (min_words + 2) // 3
    keys = in_a_row(hashes, few)[0]
    place = np.lib.stride_tricks.sliding_window_view(keys, min_words - few + 1).argmin(axis=1)
    place += np.arange(len(place))
    last = min_words - 1
    inside = np.flatnonzero(owner[:len(owner) - last] == owner[last:])
    text = owner[inside]
    a, b = in_a_row(hashes, min_words)[:, inside].view(np.int64)
    return pd.DataFrame({"text": text, "at": inside - first[text],
                         "start": starts[inside] - begins[text],
                         "end": ends[inside + last] - begins[text], "a": a, "b": b,
                         "key": keys[place[inside]].view(np.int64), "place": place[inside]})


def text_segments(windows: pd.DataFrame) -> pd.DataFrame:
    """Windows in a row with their key in the same place, as one row."""
    place = windows["place"].to_numpy()
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    low = np.flatnonzero(new)
    high = np.append(low, len(place))[1:] - 1
    found = windows.iloc[low].reset_index(drop=True)
    found["n"] = high - low + 1
    found["end"] = windows["end"].to_numpy()[high]
    # The first and the last window overlap, so they and the number tell all words.
    for name in "ab":
        hashes = windows[name].to_numpy().astype(np.int64).view(np.uint64)
        found[name] = mix(hashes[low] + found["n"].to_numpy().astype(np.uint64),
                          hashes[high]).view(np.int64)
    return found


def own_repeats(windows: pd.DataFrame, segments: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Windows that the same text holds before, without overlapping its first copy."""
    again = segments.duplicated(["text", "key"], keep=False).to_numpy()
    found = windows[np.repeat(again, segments["n"])]
    first = found.groupby(["text", "a", "b"])["at"].transform("min")
    return found[found["at"] - first >= min_words].assign(n=1)


def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch["text"].str.len().cumsum() // BATCH_CHARS):
            yield part


def output(found: pd.DataFrame, part: pd.DataFrame, own: bool = False) -> pd.DataFrame:
    found = found.assign(doc_id=part["doc_id"].to_numpy()[found["text"].to_numpy(int)], own=own)
    return found[re.findall(r"(\w+) \w+", SEGMENTS)]


def split_segments(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    for part in parts(batches):
        windows = text_windows(part["text"].tolist(), min_words)
        segments = text_segments(windows)
        yield output(segments, part)
        yield output(own_repeats(windows, segments, min_words), part, own=True)


def split_windows(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """The single windows of the segments whose hashes are in ``wanted``."""
    for part in parts(batches):
        windows = text_windows(part["text"].tolist(), min_words)
        segments = text_segments(windows)
        wanted = segments["a"].isin(np.concatenate(part["wanted"].tolist()))
        yield output(windows[np.repeat(wanted.to_numpy(), segments["n"])].assign(n=1), part)


def held_before(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose hash a document with a smaller id has too, with the smallest such id."""
    # Counted before the shuffle as far as each task sees a hash.
    shared = (rows.groupBy("a", "b")
              .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
              .where("first_doc_id < last_doc_id").drop("last_doc_id"))
    # Written first, so that the join can split a hash that very many documents hold.
    return (rows.join(stored(shared, name), ["a", "b"]).where("doc_id > first_doc_id")
            .select("doc_id", "own", "at", "n", "start", "end", "first_doc_id"))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id``, ``start``, ``end`` (code points), ``n_words``, ``first_doc_id`` and ``own``.

    ``first_doc_id`` is the smallest id found among the documents that hold
    ``min_words`` words or more of the passage in a row.  Where ``own`` is true, the
    document itself holds the passage before.  Passages can overlap.
    """
    docs = (docs.select(F.col("doc_id").cast("long"), "text")
            .where("doc_id IS NOT NULL AND text IS NOT NULL"))
    found = stored(docs.mapInPandas(partial(split_segments, min_words=min_words), SEGMENTS),
                   "segments")
    segments = found.where("NOT own")
    differing = stored(segments.groupBy("key").agg(
        F.min("a").alias("a"), F.max("a").alias("z"),
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("a < z AND first < last").select("key"), "keys")
    # The first document with a segment stands for all that hold the same one.
    wanted = (segments.join(differing, "key", "left_semi")
              .groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"))
              .groupBy("doc_id").agg(F.collect_list("a").alias("wanted")))
    windows = stored(docs.join(wanted, "doc_id").mapInPandas(
        partial(split_windows, min_words=min_words), SEGMENTS).drop("key"), "windows")
    own = found.where("own").select("doc_id", "own", "at", "n", "start", "end",
                                    F.col("doc_id").alias("first_doc_id"))
    repeated = held_before(segments, "shared").union(held_before(windows, "shared")).union(own)

    so_far = (Window.partitionBy("doc_id", "own").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, 0))
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("at") > F.max(F.col("at") + F.col("n")).over(before), F.lit(True))
    return (repeated.withColumn("apart", apart.cast("int"))
            .withColumn("run", F.sum("apart").over(so_far))
            .groupBy("doc_id", "own", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max(F.col("at") + F.col("n")) - F.min("at") + (min_words - 1))
                 .cast("long").alias("n_words"),
                 F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", "start", "end", "n_words", "first_doc_id", "own"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Documents with the given spans cut out of ``text``; all columns stay."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, found: list | None) -> str | None:
            if text is None or found is None:
                return text
            at, kept = 0, []
            for span in sorted(found, key=lambda s: s["start"]):
                kept.append(text[at:span["start"]])
                at = max(at, span["end"])
            return "".join([*kept, text[at:]])

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    return (docs.join(spans, docs["doc_id"] == F.col("_id"), "left")
            .withColumn("text", cut("text", "_spans")).select(*docs.columns))

"""Benchmark items that leaked into training documents.

The test items form an inverted index with BM25 weights, and every passage of
every document is a query.  An item's weights are scaled so that a passage with
all of its words scores 1.  Items lie in blocks, and the index holds the largest
weight of each word in each block.  As in block-max WAND, a block is only scored
where the block maxima of the passage's words add up to the threshold; all items
above it are retrieved, not just the best.

A retrieved item counts as leaked if the passage also holds most of the 3-word
windows of both its question and its answer.  The answer is the last sentence;
an item of one sentence is all question.

Passages are twice as long as the longest item and overlap by half, so an item
lies whole in one of them.  The index is built for ``SHARD_ITEMS`` items at a
time, with a pass over the documents for each, so its size is bounded.  Word
statistics cover all items, so scores don't depend on how the items are dealt.

Null or empty texts match nothing.  Items of fewer than ``MIN_WORDS`` words would
match by chance: they are not searched, and ``unsearched_items`` lists them.
Repeated documents are searched one by one and give one row for each id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import stored

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
SHARD_ITEMS = 2000
WINDOW = 3
MIN_WORDS = 8
LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Index(NamedTuple):
    words: dict[bytes, int]
    weights: np.ndarray     # word by item
    block_max: np.ndarray   # word by block of items
    item_ids: list[int]
    parts: list[tuple[set, set]]  # the windows of question and answer
    longest: int            # words of the longest item


# Letters and digits; punctuation around a word makes no difference.
find_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def text_words(text: str) -> list[bytes]:
    return find_words(text.lower().encode())


def windows(words: list[bytes], width: int = WINDOW) -> set[tuple[bytes, ...]]:
    width = min(width, len(words))
    return set(zip(*[words[i:] for i in range(width)]))


def question_and_answer(text: str) -> tuple[set, set]:
    parts = [p for p in re.split(r"(?<=[.!?])\s+", text) if text_words(p)]
    split = len(parts) - 1 or 1
    return tuple(windows(text_words(" ".join(p)))
                 for p in (parts[:split], parts[split:]))


class Statistics(NamedTuple):
    items: int
    mean_words: float


def build(items: list[tuple[int, str, dict[str, int]]], all_items: Statistics) -> Index:
    """The index of items, each with its words and how many of all items hold them."""
    texts = [text_words(text) for _, text, _ in items]
    lengths = np.array([len(t) for t in texts])
    words: dict[bytes, int] = {}
    for text in texts:
        for word in text:
            words.setdefault(word, len(words))
    size = -(-len(items) // BLOCK_ITEMS) * BLOCK_ITEMS
    weights = np.zeros((len(words), size), np.float32)
    for item, text in enumerate(texts):
        for word, count in Counter(text).items():
            weights[words[word], item] = count * (K1 + 1) / (
                count + K1 * (1 - B + B * lengths[item] / all_items.mean_words))
    holders = np.zeros((len(words), 1))
    for _, _, held in items:
        for word, n in held.items():
            holders[words[word.encode()]] = n
    weights *= np.log(1 + (all_items.items - holders + 0.5) / (holders + 0.5))
    weights /= np.maximum(weights.sum(axis=0), 1e-9)
    return Index(words, weights, weights.reshape(len(words), -1, BLOCK_ITEMS).max(axis=2),
                 [i for i, *_ in items], [question_and_answer(t) for _, t, _ in items],
                 int(lengths.max()))


def share(part: set, passage: list[bytes]) -> float:
    """How much of a part the passage holds; parts of one or two words are one window."""
    return len(part & windows(passage, len(min(part)))) / len(part) if part else 1.0


def search(index: Index, text: str, threshold: float, overlap: float) -> Iterator[tuple]:
    """The leaked items of one text with score and overlaps, once for each passage."""
    words = text_words(text)
    known = np.array([index.words.get(w, -1) for w in words])
    at = np.flatnonzero(known >= 0)
    if not len(at):
        return
    # Half passages, each with its distinct words.
    pairs = np.unique(at // index.longest * len(index.words) + known[at])
    half, word = np.divmod(pairs, len(index.words))
    begins = np.flatnonzero(np.diff(half, prepend=-1))
    halves = half[begins]
    bound = np.zeros((len(words) // index.longest + 2, index.block_max.shape[1]), np.float32)
    bound[halves + 1] = np.add.reduceat(index.block_max[word], begins, axis=0)
    bound[:-1] += bound[1:]  # row h: the passage of halves h - 1 and h
    for passage, block in np.argwhere(bound >= threshold):
        held = np.unique(word[(half == passage) | (half == passage - 1)])
        first = block * BLOCK_ITEMS
        scores = index.weights[held, first:first + BLOCK_ITEMS].sum(axis=0)
        for item in first + np.flatnonzero(scores >= threshold):
            begin = max(0, (passage - 1) * index.longest)
            held_words = words[begin:(passage + 1) * index.longest]
            question, answer = (share(part, held_words) for part in index.parts[item])
            if question >= overlap and answer >= overlap:
                yield index.item_ids[item], float(scores[item - first]), question, answer


def with_words(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``text``, its distinct ``words`` and their number ``n_words``."""
    @F.pandas_udf("n_words int, words array<string>")
    def split(texts: pd.Series) -> pd.DataFrame:
        found = [text_words(text or "") for text in texts]
        return pd.DataFrame({"n_words": [len(f) for f in found],
                             "words": [sorted({w.decode() for w in f}) for f in found]})

    return (benchmark.where("item_id IS NOT NULL")
            .select(F.col("item_id").cast("long"), "text", split("text").alias("_w"))
            .select("item_id", "text", "_w.*"))


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """The items that are too short to be told from chance."""
    return with_words(benchmark).where(F.col("n_words") < MIN_WORDS).select("item_id", "text")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6,
               overlap: float = 0.6) -> DataFrame:
    """One row per document and leaked item, with the best passage's figures."""
    spark = docs.sparkSession
    items = stored(with_words(benchmark).where(F.col("n_words") >= MIN_WORDS).distinct(), "items")
    known = Statistics(*items.agg(F.count(F.lit(1)), F.avg("n_words")).first())
    held = items.select("item_id", "text", F.explode("words").alias("word"))
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    items = stored(held.join(counts, "word").groupBy("item_id", "text").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("held")), "items")
    shards = -(-known.items // (SHARD_ITEMS // 2))  # twice the mean as room for uneven shards
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    found = spark.createDataFrame([], LEAKS)
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        if rows:
            index = build(sorted(map(tuple, rows), key=lambda r: r[:2]), known)
            found = found.unionByName(leaks_of(docs, index, threshold, overlap))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def leaks_of(docs: DataFrame, index: Index, threshold: float, overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    columns = re.findall(r"(\w+) \w+", LEAKS)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc_id, *leak)
                                for doc_id, text in zip(batch["doc_id"], batch["text"])
                                for leak in search(shared.value, text, threshold, overlap)],
                               columns=columns)

    return docs.mapInPandas(read, LEAKS)

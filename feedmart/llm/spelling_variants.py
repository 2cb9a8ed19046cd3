"""Spelling variants: rare words that differ from a frequent one by a single letter.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Words are compared without forming pairs of them:

1. Blocked Bloom filters hold the vocabulary, one for each length of words.  A
   block is a single 64-bit number, so each probe reads one.
2. Every word generates the edits that lead to its neighbours: all words with a
   letter less, and all with a letter replaced by a later one.  That meets each
   near pair once, from one of its sides.  Edits are hashed in bulk from the hashes
   of their parts, and no text is formed for those that the filters reject.
3. Only the positives are shuffled to the vocabulary, where an exact join removes
   the false ones.

The filters grow with the vocabulary up to ``MAX_BLOCKS`` blocks (32 MB).  Larger
vocabularies make more false positives, but lose no pair.

Null texts hold no words.  Repeated rows count each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import stored
from feedmart.llm.shingles import mix

MIN_LETTERS, MIN_COUNT = 6, 5
# A variant's form is at least so many times as frequent.
RATIO = 5
# Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8, where A-Z is already in lower case.
find_words = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % MIN_LETTERS).findall
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000

WORDS_PER_BLOCK, BITS = 4, 5
MAX_BLOCKS = 1 << 22
SLICE_BLOCKS = 1 << 16
PROBES = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ONE = np.uint64(1)


def count_words(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for the words that all texts together hold often enough."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode() for w in held], "n": list(held.values())})

        for batch in batches:
            for text in batch["text"].dropna():
                held.update(find_words(text.encode().lower()))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    return (docs.select("text").mapInPandas(read, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letters_of(words: pd.Series) -> np.ndarray:
    """Words of one length as a table of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def weights(length: int) -> np.ndarray:
    """What a letter counts for, by its place."""
    return np.cumprod(np.full(length, _STEP))


def terms(letters: np.ndarray) -> np.ndarray:
    """What each letter adds to the hash of its word."""
    return mix(letters.astype(np.uint64)) * weights(letters.shape[1])


def filter_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits that it sets there."""
    spread = mix(hashes)
    bits = np.zeros(len(spread), np.uint64)
    for i in range(BITS):
        bits |= _ONE << (spread >> np.uint64(6 * i) & np.uint64(63))
    return (spread >> np.uint64(32)).astype(np.int64) % blocks, bits


def sizes(vocabulary: DataFrame) -> dict[int, int]:
    """The number of blocks for each length of words."""
    counts = {r["length"]: r["n"] for r in  # a row for each length of words
              vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n"))
              .collect()}
    wanted = {length: -(-n // WORDS_PER_BLOCK) for length, n in counts.items()}
    share = min(1.0, MAX_BLOCKS / max(1, sum(wanted.values())))
    return {length: max(1, int(n * share)) for length, n in wanted.items()}


def bloom_filters(vocabulary: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """The filter of each length; words are reduced to one row per block by Spark."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch["word"].groupby(batch["word"].str.len()):
                block, bits = filter_bits(terms(letters_of(words)).sum(axis=1), blocks[length])
                yield pd.DataFrame({"length": length, "block": block, "bits": bits.view(np.int64)})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(SLICE_BLOCKS, np.int64)
        part[rows["block"] % SLICE_BLOCKS] = rows["bits"]
        return pd.DataFrame({"length": rows["length"].iloc[:1],
                             "part": rows["block"].iloc[:1] // SLICE_BLOCKS,
                             "bits": [part.tobytes()]})

    filled = (vocabulary.select("word").mapInPandas(read, "length int, block int, bits long")
              .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")))
    parts = (filled.groupBy("length", F.floor(F.col("block") / SLICE_BLOCKS))
             .applyInPandas(join, "length int, part int, bits binary").collect())
    found = {length: np.zeros(-(-n // SLICE_BLOCKS) * SLICE_BLOCKS, np.uint64)
             for length, n in blocks.items()}
    for r in parts:
        begin = r["part"] * SLICE_BLOCKS
        found[r["length"]][begin:begin + SLICE_BLOCKS] = np.frombuffer(r["bits"], np.uint64)
    return {length: bits[:blocks[length]] for length, bits in found.items()}


def known(hashes: np.ndarray, bits: np.ndarray | None) -> np.ndarray:
    """Where a filter may hold the hashes, as flat places."""
    if bits is None:
        return np.empty(0, np.int64)
    block, wanted = filter_bits(hashes.ravel(), len(bits))
    return np.flatnonzero(bits[block] & wanted == wanted)


def edits(words: np.ndarray, filters: dict[int, np.ndarray],
          alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and the letters of their edits that the filters let through."""
    n, length = words.shape
    parts = terms(words)
    total = parts.sum(axis=1)

    # Without letter i, all later ones move up by a place.
    before = np.cumsum(parts, axis=1) - parts
    shorter = before + (total[:, None] - before - parts) * _BACK
    row, i = np.divmod(known(shorter, filters.get(length - 1)), length)
    # Of equal neighbours only the first is left out.
    new = (i == 0) | (words[row, i] != words[row, i - 1])
    row, i = row[new], i[new]
    left = np.arange(length - 1)
    yield row, words[row[:, None], left + (left >= i[:, None])]

    mixed, weight = mix(alphabet.astype(np.uint64)), weights(length)
    for place in range(length):
        changed = (total - parts[:, place])[:, None] + mixed * weight[place]
        row, letter = np.divmod(known(changed, filters.get(length)), len(alphabet))
        later = alphabet[letter] > words[row, place]
        row, letter = row[later], letter[later]
        edited = words[row]
        edited[:, place] = alphabet[letter]
        yield row, edited


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every pair of near words once: ``a``, ``n_a``, ``b`` and ``n_b``."""
    context = vocabulary.sparkSession.sparkContext
    filters = context.broadcast(bloom_filters(vocabulary, sizes(vocabulary)))
    # One row for each letter that occurs.
    alphabet = np.array(sorted(ord(r[0]) for r in vocabulary.select(
        F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0]), np.uint32)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["word"].str.len()):
                step = max(1, PROBES // (len(alphabet) + length))
                for begin in range(0, len(rows), step):
                    part = rows.iloc[begin:begin + step]
                    for row, letters in edits(letters_of(part["word"]), filters.value, alphabet):
                        if len(row):
                            width = letters.shape[1]
                            text = letters.astype("<u4").tobytes().decode("utf-32-le")
                            yield pd.DataFrame({
                                "a": part["word"].to_numpy()[row], "n_a": part["n"].to_numpy()[row],
                                "b": [text[i:i + width] for i in range(0, len(text), width)]})

    positives = vocabulary.select("word", "n").mapInPandas(probe, "a string, n_a long, b string")
    return positives.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Each round doubles the steps taken.  Counts rise with every step, so chains are
    short and end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = stored(roots.join(further, "root", "left")
                     .select("word", F.coalesce("next", "root").alias("root"),
                             F.col("next").isNotNull().alias("moved")), "roots")
        if new.where("moved").isEmpty():
            return new.select("word", "root")
        roots = new.select("word", "root")


def group_variants(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word with its ``form``, ``root``, counts and number of near words.

    The form is the most frequent near word (of equal ones the first in code-point
    order) if it is ``RATIO`` times as frequent; the root is where following forms
    ends, or the word itself.
    """
    vocabulary = stored(count_words(docs, min_count), "vocabulary")
    pairs = near_pairs(vocabulary)
    sides = F.array(*[F.struct(F.col(x).alias("word"), F.col(f"n_{x}").alias("n"),
                               F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n"))
                      for x, y in ("ab", "ba")])
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = stored(pairs.select(F.inline(sides)).groupBy("word", "n")
                  .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
                  .select("word", "n_near", F.when(-F.col("best.col1") >= RATIO * F.col("n"),
                                                   F.col("best.near")).alias("form"),
                          (-F.col("best.col1")).alias("form_n")), "near")
    roots = follow(near.where("form IS NOT NULL"))
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n")))

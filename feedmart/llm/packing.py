"""Packing of token sequences into as few fixed-size sequences as possible.

Texts are tokenized and cut only where they exceed the capacity.  Which lengths
share a sequence is decided on the histogram of lengths, which has at most one
row per length whatever the size of the corpus:

* pieces above a third of the capacity fit at most twice; the longest is paired
  with the longest that still fits;
* smaller pieces, longest first, go into the tightest remaining gap.

The plan says how many pieces of a length go where.  Each piece then finds its
place from its rank among the pieces of its length: those of earlier tasks and those
before it in its own.  So pieces need no sorting, and only counts are shuffled.

A null text counts as empty and still yields the end token.  Repeated rows are
packed one by one.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.token_counts import byte_letters
from feedmart.session import run_dir

# Letters up to here have one form only, and their small letters are among them.
LATIN = [chr(c) for c in range(1, 0x180) if c != 0x130]
LETTERS = "".join(c for c in LATIN if c.isalpha())
DIGITS = "".join(c for c in LATIN if c.isnumeric())
# Other letters, and control characters that Python takes for white space.
find_other = re.compile("[^\x01-\x1b\x20-\u012f\u0131-\u017f\u2010-\u2027]").search
find_pieces = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]"
                         f"|[^\\s{LETTERS}{DIGITS}]+").findall
WORD_END = "</w>"
# Counts by task and length that are sent to all tasks; with more, pieces are shuffled.
BROADCAST_COUNTS = 500_000


class WordEncoder:
    """Token ids by a vocabulary of lower-case words that drops white space.

    Texts of Latin letters are split here and merged by a faster library, which takes
    the end of a word as one more byte.  The tokenizer itself reads all other texts,
    and those that hold the name of a special token.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described, letters = json.loads(tokenizer_json), byte_letters()
        special = {token["id"] for token in described["added_tokens"]}
        self.special = [token["content"] for token in described["added_tokens"]]
        ranks = {bytes(letters[c] for c in token.removesuffix(WORD_END))
                 + b"\0" * token.endswith(WORD_END): i
                 for token, i in described["model"]["vocab"].items() if i not in special}
        self.merges = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks,
                                        special_tokens={})
        for text in ("It's  A b,\n12 \u00c9a!?", " ", "word"):
            if self.ids(text) != self.tokenizer.encode(text, add_special_tokens=False).ids:
                raise ValueError("the vocabulary has to hold lower-case words with their ends")

    def ids(self, text: str) -> list[int]:
        if find_other(text) or any(token in text for token in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        pieces = find_pieces(text.lower())
        return self.merges.encode_ordinary("\0".join([*pieces, ""])) if pieces else []


@functools.lru_cache(2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all batches that a Python worker gets."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int,
                 end_id: int = 0) -> DataFrame:
    """The token ids of every text and an end token, cut into pieces.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids`` (unsigned 32-bit little-endian numbers), and ``part`` and ``nth``:
    the task that cut the piece, and how many of its length came before it there.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    # Pieces are numbered by length within their task, which later gives each its place.
    @F.pandas_udf("part string, pieces array<struct<ids: binary, nth: long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        part, seen = uuid.uuid4().hex, np.zeros(capacity + 1, np.int64)
        for texts in batches:
            found = []
            for text in texts.fillna(""):
                ids = np.array([*encoder(vocabulary).ids(text), end_id], "<u4")
                found.append([])
                for i in range(0, len(ids), capacity):
                    piece = ids[i:i + capacity]
                    found[-1].append({"ids": piece.tobytes(), "nth": int(seen[len(piece)])})
                    seen[len(piece)] += 1
            yield pd.DataFrame({"part": part, "pieces": found})

    piece = F.col("piece")
    return (docs.select("doc_id", cut("text").alias("cut"))
            .select("doc_id", "cut.part", F.posexplode("cut.pieces").alias("piece", "p"))
            .select("doc_id", piece, (piece.cast("long") * capacity).alias("start"),
                    (F.octet_length("p.ids") / 4).cast("long").alias("length"), "p.ids",
                    "part", "p.nth"))


class Plan:
    """Which lengths share a sequence, for a histogram of lengths.

    ``rows`` has one entry for each run of pieces of one length that are placed
    alike: their first rank, their number, the first sequence, how many go into
    each sequence one after the other, and the offset of the first.
    """

    COLUMNS = ["length", "first_rank", "n", "first_sequence", "each", "offset"]

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.left = dict(histogram)
        self.placed = dict.fromkeys(histogram, 0)
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (sequence, number)
        self.capacity, self.sequences, self.rows = capacity, 0, []
        large = [n for n in sorted(histogram, reverse=True) if 3 * n > capacity]
        for length in large:
            self._pair(length, large)
        for length in sorted(set(histogram) - set(large), reverse=True):
            self._fill(length)

    def _put(self, length: int, first: int, n: int, each: int, gap: int) -> None:
        """Put ``each`` pieces into each of ``n`` sequences that have this gap left."""
        taken = n * each
        self.rows.append((length, self.placed[length], taken, first, each, self.capacity - gap))
        self.placed[length] += taken
        self.left[length] -= taken
        if rest := gap - each * length:
            self.gaps.setdefault(rest, []).append((first, n))

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _pair(self, length: int, large: list[int]) -> None:
        """Pair the longest pieces that are left with the longest that fit them."""
        for other in large:
            if not self.left[length]:
                return
            if other > length or other + length > self.capacity:
                continue
            n = self.left[length] // 2 if other == length else min(self.left[length],
                                                                   self.left[other])
            if n:
                first = self._open(n)
                if other == length:
                    self._put(length, first, n, 2, self.capacity)
                else:
                    self._put(length, first, n, 1, self.capacity)
                    self.gaps[self.capacity - length].pop()
                    self._put(other, first, n, 1, self.capacity - length)
        if n := self.left[length]:
            self._put(length, self._open(n), n, 1, self.capacity)

    def _fill(self, length: int) -> None:
        """Best fit: the tightest gap first, filled before the next is begun."""
        while n := self.left[length]:
            gap = min((g for g, runs in self.gaps.items() if runs and g >= length), default=0)
            if gap:
                first, free = self.gaps[gap].pop()
            else:
                gap = self.capacity
                free = -(-n // (gap // length))
                first = self._open(free)
            each = min(gap // length, n)
            used = min(free, n // each)
            if used < free:
                self.gaps.setdefault(gap, []).append((first + used, free - used))
            self._put(length, first, used, each, gap)


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    The pieces need ``length``, ``part`` and ``nth``; other columns are kept.
    """
    folder = run_dir(pieces.sparkSession, "pieces")
    pieces.write.parquet(folder)
    pieces = pieces.sparkSession.read.parquet(folder)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n"))
              .select("length", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    if counts.count() <= BROADCAST_COUNTS:
        counts = F.broadcast(counts)
    histogram = {r["length"]: r["n"] for r in  # a row per length, so at most ``capacity``
                 pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pd.DataFrame(Plan(histogram, capacity).rows, columns=Plan.COLUMNS, dtype="int64")
    plan = plan.sort_values(["length", "first_rank"], ignore_index=True)
    starts = plan["first_rank"].to_numpy()
    runs = {length: (at.min(), at.max() + 1) for length, at in plan.groupby("length").indices.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.empty(len(lengths), np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            low, high = runs[length]
            at[rows] = low - 1 + np.searchsorted(starts[low:high], ranks.to_numpy()[rows], "right")
        run = plan.iloc[at].reset_index(drop=True)
        nth = ranks.to_numpy() - run["first_rank"]
        return pd.DataFrame({"sequence_id": run["first_sequence"] + nth // run["each"],
                             "offset": run["offset"] + nth % run["each"] * run["length"]})

    return (pieces.join(counts, ["length", "part"])
            .withColumn("_place", place("length", F.col("_before") + F.col("nth")))
            .select(*[c for c in pieces.columns if c not in ("part", "nth")], "_place.*"))

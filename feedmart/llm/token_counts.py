"""Exact token counts from a compiled finite-state tokenizer.

A byte-level BPE vocabulary is compiled into a deterministic transducer.  It
reads bytes, and each transition carries the change in the number of tokens, so
counting needs no token list.  What a state has to know is bounded by the
longest token: for every place where a token that is still open may have begun,
the token that ends there and the count up to it.  States are compiled when a
text first reaches them, and the table is dropped when it grows past
``MAX_STATES``.

A text is read in chunks.  A chunk's state map does not depend on what stands
before it, except for the text before its first word boundary and after its
last one, which the map keeps.  Maps compose associatively, so chunks can be
counted in any order or place and joined by a prefix scan (``count_parts``).

A null text counts as empty.  Repeated rows are counted one by one.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space after a letter, a number or a punctuation mark always begins a piece.
BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?= )")
LAST_BOUNDARY = regex.compile(r"(?r)(?<=[\p{L}\p{N}\p{P}])(?= )")
CHUNK_CHARS = 1 << 16
MAX_STATES = 500_000
STATE = -1  # where a state's table keeps its description


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for letters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return ({chr(b): b for b in printable}
            | {chr(256 + i): b for i, b in enumerate(others)})


class Transducer:
    """The compiled vocabulary: ``count`` gives the number of tokens of one piece."""

    def __init__(self, merges: Iterable[tuple[str, str]]):
        letters = byte_letters()
        self.ranks: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, pair in enumerate(merges):
            left, right = (bytes(letters[c] for c in part) for part in pair)
            self.ranks[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
        self.tokens = {bytes([b]) for b in range(256)} | set(self.parts)
        self.beginnings = {t[:n] for t in self.tokens for n in range(len(t))}
        self.count = functools.lru_cache(1 << 18)(self._count)
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, dict] = {}
        # At the start of a piece no token has ended and the count is 0.
        self.start = self.state((b"", ((0, b"", 0),)))

    def state(self, described: tuple) -> dict:
        return self.states.setdefault(described, {STATE: described})

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether the vocabulary ever puts ``token`` right after ``before``.

        It takes the two apart again, latest merge first.  They can't stand side
        by side if their neighbouring parts would have merged before that.  Of
        equal merges the left one comes first.
        """
        left, right, until = before, token, len(self.ranks)
        while left:
            if self.ranks.get((left, right), until) < until:
                return False
            made_left = self.ranks.get(self.parts.get(left), -1)
            made_right = self.ranks.get(self.parts.get(right), -1)
            if made_left > made_right:
                left, until = self.parts[left][1], made_left
            elif made_right >= 0:
                right, until = self.parts[right][0], made_right + 1
            else:
                break
        return True

    def compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Add the transition for a byte: the next state and the change in count.

        A state lists, for every open start, the length of text since then, the
        token that ended there and the count up to there less the present one.
        """
        tail, starts = state[STATE]
        tail += bytes([byte])
        open_texts = [tail[len(tail) - n - 1:] for n, _, _ in starts]
        last, change = next(
            (text, count + 1) for text, (_, before, count) in zip(open_texts, starts)
            if text in self.tokens and self.follows(before, text))
        still = [(n + 1, before, count - change)
                 for text, (n, before, count) in zip(open_texts, starts)
                 if text in self.beginnings]
        longest = still[0][0] if still else 0
        described = (tail[len(tail) - longest:], (*still, (0, last, 0)))
        state[byte] = step = (self.state(described), change)
        return step

    def _count(self, piece: str) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        state, total = self.start, 0
        for byte in piece.encode():
            state, change = state.get(byte) or self.compile(state, byte)
            total += change
        return total


class StateMap(NamedTuple):
    """What a chunk does to a count, whatever comes before it.

    ``tokens`` is None while the chunk has no boundary; all of it is then in
    ``head``.
    """

    head: str
    tokens: int | None = None
    tail: str = ""


class Counter:
    """Counts tokens as the tokenizer of a vocabulary file does by default."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        splits = settings["pre_tokenizer"] or {}
        if (settings["normalizer"] or splits.get("type") != "ByteLevel"
                or splits["add_prefix_space"] or not splits["use_regex"]):
            raise ValueError("only plain byte-level BPE vocabularies can be compiled")
        special = [t["content"] for t in settings["added_tokens"]]
        if any(c.isspace() for t in special for c in t):
            raise ValueError("special tokens with white space can't be compiled")
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        merges = settings["model"]["merges"]
        self.transducer = Transducer(m.split(" ") if isinstance(m, str) else m for m in merges)

    def whole(self, text: str) -> int:
        """Tokens of a text that begins and ends at a boundary."""
        parts = self.special.split(text)
        count = self.transducer.count
        return len(parts) - 1 + sum(count(p) for part in parts for p in PIECES.findall(part))

    def state_map(self, chunk: str) -> StateMap:
        first = BOUNDARY.search(chunk)
        if not first:
            return StateMap(chunk)
        last = LAST_BOUNDARY.search(chunk).start()
        return StateMap(chunk[:first.start()], self.whole(chunk[first.start():last]), chunk[last:])

    def join(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two chunks in a row; associative."""
        if left.tokens is None:
            seam = self.state_map(left.head + right.head)
            if right.tokens is None or seam.tokens is not None:
                return seam if right.tokens is None else self.join(seam, right._replace(head=""))
            return right._replace(head=seam.head)
        seam = left.tail + right.head
        if right.tokens is None:
            return left._replace(tail=seam)
        return StateMap(left.head, left.tokens + self.whole(seam) + right.tokens, right.tail)

    def total(self, maps: Iterable[StateMap]) -> int:
        joined = functools.reduce(self.join, maps, StateMap("", None, ""))
        return self.whole(joined.head) + (joined.tokens or 0) + self.whole(joined.tail)

    def text(self, text: str) -> int:
        return self.total(self.state_map(text[i:i + CHUNK_CHARS])
                          for i in range(0, len(text), CHUNK_CHARS))


@functools.lru_cache(2)
def compiled(tokenizer_json: str) -> Counter:
    """One compiled vocabulary for all batches that a Python worker gets."""
    return Counter(tokenizer_json)


def counter(tokenizer_file: str) -> Callable:
    """A column function that counts the tokens of texts."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(compiled(vocabulary).text).astype("int64")

    return tokens


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text."""
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                       .alias("n_bytes"), counter(tokenizer_file)("text").alias("n_tokens"))


def count_parts(parts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of texts that are stored in several rows.

    ``parts`` has ``doc_id``, ``part`` (the order) and ``text``.  Each part
    becomes its state map where it lies; only the maps are shuffled and joined.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    @F.pandas_udf("head string, tokens long, tail string")
    def state_maps(texts: pd.Series) -> pd.DataFrame:
        maps = [compiled(vocabulary).state_map(text) for text in texts.fillna("")]
        return pd.DataFrame(maps, columns=StateMap._fields).astype({"tokens": "Int64"})

    @F.pandas_udf("long")
    def joined(rows: pd.Series) -> pd.Series:
        return pd.Series([compiled(vocabulary).total(
            StateMap(r["head"], r["tokens"], r["tail"]) for r in maps) for maps in rows])

    mapped = parts.select("doc_id", "part", state_maps("text").alias("map"))
    return (mapped.groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("part", "map.*"))).alias("maps"))
            .select("doc_id", joined("maps").alias("n_tokens")))

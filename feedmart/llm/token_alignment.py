"""Alignment of two tokenizers' tokens, and how often their tokens meet.

Both tokenizers cover the same bytes.  Wherever a token of each ends at the same
byte, the text is cut, and what lies between two cuts is a group of tokens that
stand for each other.  The cuts are found by divide and conquer: from the middle
of an interval outwards, token ends of one side are looked up among the other's
by bisection, and the first shared one splits the interval in two.  An interval
without a shared end is a group.  All intervals of a batch advance together.

Tokens of a group are linked, each with each.  A pair of ids counts by the
documents that hold it linked, over the whole corpus.  Documents are read once, in
chunks: a chunk stores its distinct pairs, and each document refers to them by
place.  The pairs of all chunks are counted in a shuffle, and each chunk gets back
the counts of its own pairs, so no table of all pairs has to fit anywhere.

A text that is null or empty, or that one of the tokenizers doesn't reproduce byte
by byte, has no tokens.  Rows that share an id count as documents of their own.
"""

from __future__ import annotations

import functools
import hashlib
import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import stored
from feedmart.llm.token_counts import byte_letters

# How the byte-level vocabulary splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Texts are aligned in slices and their pairs kept in chunks, by characters.
SLICE_CHARS, CHUNK_CHARS = 1_000_000, 8_000_000
# Larger groups are linked by distinct ids.
LARGE_GROUP = 64
CHUNKS = ("chunk string, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
          "groups_sha256 string, pairs binary, times binary")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
          "count_sum long, groups_sha256 string")


class Side(NamedTuple):
    """One tokenizer: how it encodes texts, and what its ids stand for."""
    encode: object
    tokens: list[bytes]
    lengths: np.ndarray


@functools.lru_cache(2)
def numbers(size: int) -> np.ndarray:
    """Every id as text, followed by ``,``, ``|`` or ``;``."""
    return np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(size)], "S7")


@functools.lru_cache(1)
def byte_level_side(tokenizer_json: str) -> Side:
    """A byte-level BPE whose ids follow the order of its merges."""
    described = json.loads(tokenizer_json)
    model, letters = described["model"], byte_letters()
    special = {token["id"] for token in described.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()
             if i not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
              for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary have to follow the order of its merges")
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Side(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts],
                tokens, np.array([len(t) for t in tokens]))


@functools.lru_cache(1)
def piece_side(model: bytes) -> Side:
    """A sentencepiece model, which itself puts a space before the text."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def token(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    tokens = [token(i) for i in range(pieces.get_piece_size())]
    return Side(lambda texts: pieces.encode(texts, num_threads=1), tokens,
                np.array([len(t) for t in tokens]))


def shared_ends(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ``ends`` stand among the ``others``, as places in both.

    Both rise strictly and end alike.  ``low`` to ``high`` are the open places of an
    interval; those from ``x`` to ``y`` in its middle have been tried in vain.
    """
    found = []
    low, high = np.array([0]), np.array([len(ends)])
    x = y = high // 2
    while len(low):
        upward = high - y >= x - low
        tried = np.where(upward, y, x - 1)
        at = np.searchsorted(others, ends[tried])
        x, y = x - ~upward, y + upward
        cut = others[np.minimum(at, len(others) - 1)] == ends[tried]
        found.append(np.stack([tried[cut], at[cut]]))
        # Halves stay side by side, since neighbours are looked up faster.
        halves = (np.stack([low[cut], y[cut]], axis=1).ravel(),
                  np.stack([x[cut], high[cut]], axis=1).ravel())
        middle = (halves[0] + halves[1]) // 2
        low, high, x, y = (np.concatenate([new, old[~cut]]) for new, old in
                           zip((*halves, middle, middle), (low, high, x, y)))
        is_open = (high - y) + (x - low) > 0
        low, high, x, y = low[is_open], high[is_open], x[is_open], y[is_open]
    places = np.concatenate(found, axis=1)
    return places[:, places[0].argsort()]


def links(a: np.ndarray, b: np.ndarray, a_from: np.ndarray, b_from: np.ndarray,
          a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, id of a, id of b and number of all links; a pair may come more than once."""
    n = a_size * b_size
    small = np.flatnonzero(n <= LARGE_GROUP)
    group = np.repeat(small, n[small])
    nth = np.arange(len(group)) - np.repeat(np.cumsum(n[small]) - n[small], n[small])
    parts = [(group, a[a_from[group] + nth // b_size[group]],
              b[b_from[group] + nth % b_size[group]], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(n > LARGE_GROUP):
        left, m = np.unique(a[a_from[g]:a_from[g] + a_size[g]], return_counts=True)
        right, k = np.unique(b[b_from[g]:b_from[g] + b_size[g]], return_counts=True)
        parts.append((np.full(len(left) * len(right), g), np.repeat(left, len(right)),
                      np.tile(right, len(left)), np.outer(m, k).ravel()))
    return tuple(np.concatenate(column) for column in zip(*parts))


class Aligned(NamedTuple):
    """Figures by text, and every distinct pair of a text with its number of links."""
    figures: np.ndarray     # text by n_a, n_b, n_groups, n_links
    digests: list[str]
    owner: np.ndarray
    pair: np.ndarray        # a << 32 | b
    times: np.ndarray


def align(texts: list[str], one: Side, two: Side) -> Aligned:
    names = numbers(len(one.tokens)), numbers(len(two.tokens))
    figures, digests = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
    whole, a_ids, b_ids = [], [], []
    for i, (text, x, y) in enumerate(zip(texts, one.encode(texts), two.encode(texts))):
        # A byte-level vocabulary reproduces every text, so only the other side is compared.
        if text and b"".join(map(two.tokens.__getitem__, y)) == b" " + text.encode():
            whole.append(i)
            a_ids.append(np.array(x))
            b_ids.append(np.array(y))
    if not whole:
        none = np.empty(0, np.int64)
        return Aligned(figures, digests, none, none, none)
    # All texts lie in a row; their ends are shared, so no group spans two of them.
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    cut_a, cut_b = shared_ends(np.cumsum(one.lengths[a]), np.cumsum(two.lengths[b])) + 1
    a_from, b_from = (np.concatenate([[0], cut[:-1]]) for cut in (cut_a, cut_b))
    a_size, b_size = cut_a - a_from, cut_b - b_from
    a_text = np.cumsum([len(x) for x in a_ids])
    text_of = np.searchsorted(a_text, a_from, "right")

    # Ids with their marks, a's before b's in each group.
    a_group, b_group = np.repeat(np.arange(len(cut_a)), a_size), np.repeat(np.arange(len(cut_b)), b_size)
    a_mark, b_mark = np.zeros(len(a), int), np.zeros(len(b), int)
    a_mark[cut_a - 1], b_mark[cut_b - 1] = 1, 2
    written = np.empty(len(a) + len(b), "S7")
    written[np.arange(len(a)) + b_from[a_group]] = names[0][a, a_mark]
    written[np.arange(len(b)) + cut_a[b_group]] = names[1][b, b_mark]
    ends = a_text + np.cumsum([len(x) for x in b_ids])
    for i, begin, end in zip(whole, [0, *ends[:-1]], ends):
        listed = written[begin:end].tobytes().translate(None, b"\0")[:-1]
        digests[i] = hashlib.sha256(listed).hexdigest()

    group, left, right, n = links(a, b, a_from, b_from, a_size, b_size)
    rows = np.array(whole)
    figures[rows] = np.stack([[len(x) for x in a_ids], [len(x) for x in b_ids],
                              np.bincount(text_of, minlength=len(rows)),
                              np.bincount(text_of, a_size * b_size, len(rows))], axis=1)
    # One number for text and pair, which sorts quickly.
    widths = len(one.tokens), len(two.tokens)
    key = (text_of[group] * widths[0] + left) * widths[1] + right
    if n.max() == 1:
        key, times = np.unique(key, return_counts=True)
    else:
        key, at = np.unique(key, return_inverse=True)
        times = np.bincount(at, n).astype(np.int64)
    key, right = np.divmod(key, widths[1])
    owner, left = np.divmod(key, widths[0])
    return Aligned(figures, digests, rows[owner], left << 32 | right, times)


def slices(texts: pd.Series, chars: int) -> Iterator[np.ndarray]:
    """Neighbouring rows of about so many characters."""
    for _, rows in texts.groupby((texts.str.len().cumsum() // chars).to_numpy()):
        yield rows.index.to_numpy()


def slices(texts: pd.Series, chars: int) -> Iterator[slice]:
    """Neighbouring rows of about so many characters."""
    part = (texts.str.len().cumsum() // chars).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    yield from (slice(begin, end) for begin, end in zip(edges, edges[1:]) if begin < end)


def packed(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def chunk(ids: pd.Series, texts: pd.Series, one: Side, two: Side) -> pd.DataFrame:
    """The rows of one chunk: its documents, and last the chunk with its distinct pairs."""
    parts = [(rows.start, align(texts.iloc[rows].tolist(), one, two))
             for rows in slices(texts, SLICE_CHARS)]
    pairs, places, held = np.unique(np.concatenate([p.pair for _, p in parts]),
                                    return_inverse=True, return_counts=True)
    times = np.concatenate([p.times for _, p in parts])
    owner = np.concatenate([begin + p.owner for begin, p in parts])
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    spans = [slice(*edge) for edge in zip(edges, edges[1:])]
    rows = pd.DataFrame(np.concatenate([p.figures for _, p in parts]),
                        columns=["n_a", "n_b", "n_groups", "n_links"], dtype="Int64")
    rows.insert(0, "doc_id", ids.to_numpy())
    rows["groups_sha256"] = [digest for _, p in parts for digest in p.digests]
    rows["pairs"] = [packed(places[span]) for span in spans]
    rows["times"] = [packed(times[span]) for span in spans]
    own = pd.DataFrame({"pairs": [pairs.astype("<i8").tobytes()], "times": [packed(held)]})
    rows = pd.concat([rows, own], ignore_index=True)
    rows.insert(0, "chunk", uuid.uuid4().hex)
    return rows


def describe(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Figures and pairs of every document, and the distinct pairs of every chunk.

    The row of a chunk has no figures: its ``pairs`` are ids, and ``times`` says in
    how many of its documents each is linked.  A document's ``pairs`` are places in
    that list, and ``times`` its links.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, two = byte_level_side(byte_level_json), piece_side(piece_model)
        for batch in batches:
            texts = batch["text"].fillna("")
            for rows in slices(texts, CHUNK_CHARS):
                yield chunk(batch["doc_id"].astype("Int64").iloc[rows], texts.iloc[rows], one, two)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(read, CHUNKS)


def listed_pairs(chunks: DataFrame) -> DataFrame:
    """``chunk``, ``place``, ``pair`` and ``n`` for the distinct pairs of every chunk."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, pairs, held in batch.itertuples(index=False):
                pairs = np.frombuffer(pairs, "<i8")
                yield pd.DataFrame({"chunk": name, "place": np.arange(len(pairs)), "pair": pairs,
                                    "n": np.frombuffer(held, "<u4")})

    return (chunks.where("n_links IS NULL").select("chunk", "pairs", "times")
            .mapInPandas(read, "chunk string, place int, pair long, n long"))


def add_counts(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """The documents of a chunk with the corpus counts of its pairs summed over their links."""
    total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    total[counts["place"]], best[counts["place"]] = counts["total"], counts["best"]
    summed = []
    for pairs, times in zip(docs["pairs"], docs["times"]):
        pairs, times = np.frombuffer(pairs, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
        summed.append((int(times[best[pairs]].sum()), int((times * total[pairs]).sum())))
    docs[["n_best", "count_sum"]] = np.array(summed, np.int64).reshape(-1, 2)
    return docs[[column.split()[0] for column in RESULT.split(", ")]]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per document the tokens of both sides, their groups and links.

    ``n_best`` links have the highest count of all pairs with their first id, and
    ``count_sum`` adds up the counts of all links.  ``groups_sha256`` is a digest of
    the groups, written as ``a1,a2|b1;a3|b2``, and empty without tokens.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        chunks = stored(describe(docs, f.read(), g.read()), "alignment")
    listed = listed_pairs(chunks)
    totals = listed.groupBy("pair").agg(F.sum("n").alias("total"))
    # One row for each id of the first vocabulary.
    highest = (totals.groupBy(F.shiftright("pair", 32).alias("id"))
               .agg(F.max("total").alias("highest")))
    totals = (totals.join(highest, F.shiftright("pair", 32) == F.col("id"))
              .select("pair", "total", (F.col("total") == F.col("highest")).alias("best")))
    counts = listed.join(totals, "pair").select("chunk", "place", "total", "best")
    return (chunks.where("n_links IS NOT NULL").groupBy("chunk")
            .cogroup(counts.groupBy("chunk")).applyInPandas(add_counts, RESULT))

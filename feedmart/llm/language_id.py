"""Language identification by cross-parsing.

For each language a suffix automaton is built over labelled text.  A text is
parsed greedily into the longest phrases that the language's text contains; the
language that needs the fewest, weighted by what pointing into its text costs,
wins.  The automata are compiled into one table of transitions, where a negative
entry begins a new phrase, so many texts are parsed side by side.

Every language has its own alphabet: the ``MAX_LETTERS`` most frequent letters of its
text, one column for the others, and one for letters that its text doesn't hold.  Such
a letter is a phrase by itself, so a script counts against all languages without it.

The model is fitted on a bounded sample: ``SAMPLE_TEXTS`` texts a language of at
most ``SAMPLE_CHARS`` characters each.  Prediction reads whole texts, in blocks
of ``BLOCK`` characters that are parsed on their own.

Repeated rows are predicted one by one, and columns named ``lang_pred`` or ``score``
are replaced.  A text that is null or has no letter gets ``und`` and score 0, and so does every
text if nothing was labelled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_TEXTS, SAMPLE_CHARS = 60, 500
BLOCK = 256
BATCH_CHARS = 1_000_000
MAX_LETTERS = 100
NO_LETTER, OTHER_LETTER, FOREIGN, PADDING, FIRST_LETTER = range(5)
CODE_POINTS = 0x110000
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    letters: list[np.ndarray]  # by language: code point to column
    steps: list[np.ndarray]    # by language: state times column to the next state, or its complement
    bits: np.ndarray           # cost of a phrase by language


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every substring."""
    moves: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]

    def new(transitions: dict[int, int], length: int, link: int) -> int:
        moves.append(transitions)
        lengths.append(length)
        links.append(link)
        return len(moves) - 1

    last = 0
    for letter in text.tolist():
        end = new({}, lengths[last] + 1, 0)
        at, last = last, end
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = end
            at = links[at]
        if at < 0:
            continue
        target = moves[at][letter]
        if lengths[target] != lengths[at] + 1:
            # Only some ways into the target are suffixes here, so they get a copy.
            copy = new(dict(moves[target]), lengths[at] + 1, links[target])
            links[target] = copy
            while at >= 0 and moves[at].get(letter) == target:
                moves[at][letter] = copy
                at = links[at]
            target = copy
        links[end] = target
    return moves


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def alphabet(text: str) -> np.ndarray:
    """The column of every code point, for a language with this text."""
    columns = np.where([chr(c).isalpha() for c in range(CODE_POINTS)], FOREIGN, NO_LETTER)
    frequent = pd.Series(list(text.lower())).value_counts()
    for place, letter in enumerate(c for c in frequent.index if c.isalpha()):
        column = FIRST_LETTER + place if place < MAX_LETTERS else OTHER_LETTER
        columns[[ord(c) for c in {letter, letter.upper()} if len(c) == 1]] = column
    return columns.astype(np.uint8)


def build(samples: dict[str, list[str]]) -> Model:
    """The model for labelled texts by language."""
    texts = {language: "\n".join(parts) for language, parts in sorted(samples.items())}
    alphabets, tables = [], []
    for text in texts.values():
        columns = alphabet(text)
        moves = suffix_automaton(columns[code_points(text)])
        width = int(columns.max()) + 1
        first = np.zeros(width, np.int32)  # a letter unknown here leads back to the root
        first[list(moves[0])] = list(moves[0].values())
        steps = np.tile(~first, (len(moves), 1))
        for state, transitions in enumerate(moves):
            steps[state, list(transitions)] = list(transitions.values())
        steps[:, PADDING] = np.arange(len(moves))
        alphabets.append(columns)
        tables.append(steps)
    return Model(list(texts), alphabets, tables,
                 np.log2([len(t) + 1 for t in texts.values()]))


def phrases(model: Model, texts: list[str]) -> np.ndarray:
    """How many phrases each text needs in each language."""
    codes = [code_points(text) for text in texts]
    blocks = np.array([-(-len(c) // BLOCK) for c in codes])
    owner = np.repeat(np.arange(len(texts)), blocks)
    begins = np.cumsum(blocks) - blocks
    counts = []
    for letters, steps in zip(model.letters, model.steps):
        grid = np.full((len(owner), BLOCK), PADDING, np.uint8)
        for begin, text in zip(begins, codes):
            grid.reshape(-1)[begin * BLOCK:begin * BLOCK + len(text)] = letters[text]
        flat, width = steps.ravel(), steps.shape[1]
        states = np.zeros(len(grid), np.int32)
        count = np.ones_like(states)
        for column in np.ascontiguousarray(grid.T):
            states = flat[states * width + column]
            new = states >> 31  # -1 where a phrase begins
            count -= new
            states ^= new
        counts.append(np.bincount(owner, count, len(texts)))
    return np.stack(counts, axis=1)


def learn(labelled: DataFrame) -> Model:
    """Fit on rows with ``doc_id``, ``text`` and ``lang``; rows without a language are left out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE_TEXTS))
    samples: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "nth").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return build(samples)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the winner's share of the likelihood)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def part(texts: list[str]) -> pd.DataFrame:
        known = shared.value
        cost = phrases(known, texts) * known.bits
        best = cost.argmin(axis=1)
        share = np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -1000)).sum(axis=1)
        return pd.DataFrame({"lang_pred": np.array(known.languages)[best], "score": 1 / share})

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        batch = (texts.str.len().cumsum() // BATCH_CHARS).to_numpy()
        return pd.concat([part(group.tolist()) for _, group in texts.groupby(batch)],
                         ignore_index=True)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumns({"lang_pred": unknown["lang_pred"], "score": unknown["score"]})
    found = F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)),
                   predict(F.coalesce("text", F.lit("")))).otherwise(unknown)
    return (docs.withColumn("_found", found)
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
            .drop("_found"))

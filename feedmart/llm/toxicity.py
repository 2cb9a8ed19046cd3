"""Toxicity of texts by a linear model over averaged subword vectors.

A word is a bag of character n-grams with its two boundaries, and every n-gram
hashes to one of ``BUCKETS`` vectors.  The mean vector of a text goes into a
linear softmax, and both are trained together.  A misspelt insult shares most of
its n-grams with the right spelling, so it is found without having been seen.

For scoring, each vector is multiplied with the weights once, which leaves one
number for each n-gram: the model is a table of fixed size, and a text of any
length is read in one pass.

The model is fitted on a bounded sample: ``SAMPLE_TEXTS`` texts for each label of
at most ``SAMPLE_CHARS`` characters.  A null text counts as empty and gets the
score of a text without words.  Rows without a label are left out of learning;
repeated rows are scored one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_TEXTS, SAMPLE_CHARS = 1500, 3000
SIZES = (4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
STEPS, RATE, DECAY = 80, 0.05, 0.01
# A mean over hundreds of n-grams is small, so it is scaled up for the softmax.
SCALE = 100.0
# Added to the number of n-grams, so that a few odd letters decide nothing.
PRIOR = 50
# What clean texts count for together, and the empty text, where toxic ones count for 1.
CLEAN_WEIGHT, EMPTY_WEIGHT = 2.0, 0.5
# Longer texts are read in blocks, cut at a space.
BLOCK = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.array([chr(c).isalnum() for c in range(1 << 16)])


class Model(NamedTuple):
    weights: np.ndarray  # what an n-gram adds, by bucket
    bias: float


def block_subwords(text: str) -> np.ndarray:
    """The buckets of all n-grams that lie in one word and its boundaries."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    codes = np.minimum(codes, 0xFFFF)
    letter = _LETTER[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # one boundary is left between words
    kept[0] = True
    codes, letter = np.where(letter, codes, 32)[kept].astype(np.uint64), letter[kept]
    total, inside, found = codes * _STEP, np.ones(len(codes), bool), []
    for size in range(2, SIZES[-1] + 1):
        if len(codes) < size:
            break
        places = len(codes) - size + 1
        if size > 2:
            inside = inside[:places] & letter[size - 2:-1]
        total = (total[:places] + codes[size - 1:]) * _STEP
        if size in SIZES:
            found.append((total[inside] >> np.uint64(40)) % np.uint64(BUCKETS))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


def blocks(text: str) -> list[str]:
    parts, at = [], 0
    while len(text) - at > BLOCK:
        end = text.rfind(" ", at + 1, at + BLOCK) + 1 or at + BLOCK
        parts.append(text[at:end])
        at = end
    return [*parts, text[at:]]


def margin(model: Model, text: str) -> float:
    """By how much the softmax prefers toxic to clean."""
    total, n = 0.0, PRIOR
    for part in blocks(text):
        found = block_subwords(part)
        total += float(model.weights[found].sum(dtype=float))
        n += len(found)
    return total / n + model.bias


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit vectors and softmax together on texts labelled 0 or 1.

    With two labels only the difference of the softmax's two rows matters, so it
    is one vector.  Texts with a single label give that label's score to all.  An empty
    text counts as clean, so that it takes n-grams and not their absence to be toxic.
    """
    n = len(texts)
    if not n or toxic.min() == toxic.max():
        return Model(np.zeros(BUCKETS, np.float32), 10.0 if n and toxic.all() else -10.0)
    texts, toxic, n = [*texts, ""], np.append(toxic, False), n + 1
    bags = [np.unique(block_subwords(text), return_counts=True) for text in texts]
    owner = np.repeat(np.arange(n), [len(found) for found, _ in bags])
    share = np.concatenate([c / (c.sum() + PRIOR) * SCALE for _, c in bags]).astype(np.float32)
    used, at = np.unique(np.concatenate([found for found, _ in bags]), return_inverse=True)

    weight = np.where(toxic, 1 / toxic.sum(), CLEAN_WEIGHT / (~toxic).sum())
    weight[-1] = EMPTY_WEIGHT
    weight /= weight.sum()
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.01, (len(used), DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.3, DIMENSIONS).astype(np.float32), 0.0
    # Adam, with one step length for all vectors, so that frequent n-grams lead.
    mean = [np.zeros_like(vectors), np.zeros_like(softmax), 0.0]
    square = [0.0, np.zeros_like(softmax), 0.0]
    for step in range(1, STEPS + 1):
        scores = np.bincount(owner, share * np.einsum("ij,j", vectors, softmax)[at], n) + bias
        error = (1 / (1 + np.exp(-np.clip(scores, -50, 50))) - toxic) * weight
        by_bucket = np.bincount(at, share * error[owner], len(used)).astype(np.float32)
        slopes = [np.outer(by_bucket, softmax), np.einsum("i,ij", by_bucket, vectors), error.sum()]
        moves = []
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            size = np.mean(slope * slope) if i == 0 else slope * slope
            square[i] = 0.99 * square[i] + 0.01 * size
            moves.append(RATE * mean[i] / (1 - 0.9 ** step)
                         / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-12))
        vectors = (vectors - moves[0]) * (1 - DECAY)
        softmax, bias = softmax - moves[1], bias - moves[2]
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = np.einsum("ij,j", vectors, softmax) * SCALE
    return Model(weights, float(bias))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on documents (``doc_id``, ``text``) with a label (``doc_id``, ``toxic``).

    The sample is drawn from the labels, so only its texts leave the scan.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .where("toxic IN (0, 1) AND doc_id IS NOT NULL").distinct()
              .withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= SAMPLE_TEXTS).drop("nth"))
    rows = (docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
            .where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
            .orderBy("doc_id", "toxic").collect())
    return train([r["text"] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted`` (1 from 0.5)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        found = np.array([margin(shared.value, text or "") for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(found, -500, 500))))

    return (docs.withColumn("score", rate("text"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))

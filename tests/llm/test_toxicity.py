"""Toxicity on made-up texts, with insults misspelt in ways that learning never saw."""

import random

import numpy as np

from feedmart.llm import toxicity
from feedmart.session import configure

WORDS = "river stone cloud letter window garden morning bridge paper water silver".split()
INSULTS = ["wortless", "wothless", "worthles", "worthlesss", "patetic", "pathetik", "pathettic"]


def text(rng, *insults):
    words = rng.choices(WORDS, k=60)
    for word in insults:
        words[rng.randrange(60)] = word
    return " ".join(words)


def test_unseen_misspellings_are_found(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, *(["worthless", "pathetic"] if i % 2 else []))) for i in range(200)]
    docs = configure(spark).createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(7, None), (999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    new = [(i, text(rng, *[word] * 5), 0.5) for i, word in enumerate(INSULTS)]
    new += [(100 + i, text(rng), 0.5) for i in range(20)] + [(200, None, 0.5), (201, "", 0.5)] * 2
    found = toxicity.score(spark.createDataFrame(new, "doc_id long, text string, score double"),
                           model).collect()
    assert len(found) == len(new)
    assert {r["doc_id"] for r in found if r["predicted"]} == set(range(len(INSULTS)))
    assert all(0 <= r["score"] <= 1 for r in found)


def test_one_label_or_none(spark):
    docs = configure(spark).createDataFrame([(1, "a text")], "doc_id long, text string")
    for rows, want in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1)):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert toxicity.score(docs, toxicity.learn(docs, labels)).first()["predicted"] == want


def test_long_texts_are_read_whole():
    words = "the quick brown foxes jumped over " * 50_000
    parts = toxicity.blocks(words)
    assert len(parts) > 1 and "".join(parts) == words
    whole = np.bincount(toxicity.block_subwords(words), minlength=toxicity.BUCKETS)
    split = sum(np.bincount(toxicity.block_subwords(p), minlength=toxicity.BUCKETS) for p in parts)
    assert (whole == split).all()
    assert len("".join(toxicity.blocks("x" * 2_500_000))) == 2_500_000

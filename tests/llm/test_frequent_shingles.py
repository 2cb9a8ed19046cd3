"""Near duplicates where many dissimilar texts share a passage."""

import random

from feedmart.llm import near_duplicates
from feedmart.session import configure


def test_frequent_shingles_are_combined(spark, monkeypatch):
    # Every text holds the passage, and only some also share what stands around it.
    monkeypatch.setattr(near_duplicates, "FREQUENT_GROUPS", 3)
    rng = random.Random(4)
    passage = " ".join(f"common{i}" for i in range(30))
    texts = []
    for i in range(60):
        own = " ".join(f"w{i}x{rng.randrange(10**6)}" for _ in range(rng.choice([2, 3, 9, 12, 40])))
        texts.append(f"{own} {passage}")
    texts += [f"{t} end{i}" for i, t in enumerate(texts[:15])]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = configure(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.group(docs).collect()}
    assert got == dict(enumerate(group))
    assert 5 < len(set(group)) < 60

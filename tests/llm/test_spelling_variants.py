"""Spelling variants against all pairs of words.  The words are made up."""

import collections
import random
import re

from feedmart.llm import spelling_variants
from feedmart.session import configure


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abéÀ", k=rng.randrange(5, 9))) for _ in range(150)}
    words |= {w[:3] + w[4:] for w in list(words)[:60]}
    counts = {w: rng.choice([1, 4, 5, 6, 25, 26, 130, 700]) for w in sorted(words)}
    counts |= {"chains": 700, "chainss": 130, "chainsss": 25}
    said = [w.upper() if w.isascii() else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(said)
    texts = [" 1 ".join(said[i:i + 50]) for i in range(0, len(said), 50)]
    held = collections.Counter(re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), "\n".join(texts))))
    held = {w: n for w, n in held.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in held if one_edit(v, w)] for w in held}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-held[v], v), default=None)
        form[w] = best if best and held[best] >= 5 * held[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    docs = configure(spark).createDataFrame([(t, 1) for t in [*texts, None, ""]],
                                            "text string, word long")
    rows = spelling_variants.group_variants(docs).collect()
    assert len(rows) == len(held)
    assert {tuple(r) for r in rows} == {
        (w, form[w], root(w), n, len(near[w]), held[form[w]] if form[w] else None)
        for w, n in held.items()}
    assert any(form[w] and form[form[w]] for w in held)


def test_without_words(spark):
    docs = configure(spark).createDataFrame([(None,), ("short",)], "text string")
    assert spelling_variants.group_variants(docs).count() == 0
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0

"""Token alignment against plain loops over the two libraries' own tokens."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedmart.llm import token_alignment
from feedmart.session import configure


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_groups(ends, others):
    """The groups between shared ends, by walking along both sides."""
    groups, i, j = [], 0, 0
    while i < len(ends):
        begin, i, j = (i, j), i + 1, j + 1
        while ends[i - 1] != others[j - 1]:
            if ends[i - 1] < others[j - 1]:
                i += 1
            else:
                j += 1
        groups.append((range(begin[0], i), range(begin[1], j)))
    return groups


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    letters = "the of stone über été \n\t  ,.12 🙂 中文 ﬁ z̀"
    mixed = ["".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(40)]
    # A space that the second vocabulary writes as a letter can't be told apart again.
    odd = [None, "", " ", "▁", "a ▁ b", "<|endoftext|> </s>", "z" * 3000, "\n" * 40]
    return [*mixed, *mixed[:4], *odd, "The stones of the river were thoroughly washed. " * 30]


def test_equals_plain_loops(spark, texts):
    one = Tokenizer.from_file(file("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    two = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    found = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(two.id_to_piece, b))]
        if b"".join(b_bytes) != b" " + (text or "").encode():
            a = b = []
        groups = plain_groups(np.cumsum([len(x) for x in a_bytes]),
                              np.cumsum([len(x) for x in b_bytes])) if a else []
        links = [(a[i], b[j]) for left, right in groups for i in left for j in right]
        listed = ";".join(",".join(str(a[i]) for i in left) + "|" + ",".join(str(b[j]) for j in right)
                          for left, right in groups)
        digest = hashlib.sha256(listed.encode()).hexdigest() if a else ""
        found.append((len(a), len(b), len(groups), links, digest))
    count = collections.Counter(pair for *_, links, _ in found for pair in set(links))
    highest = collections.defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    want = {i: (n_a, n_b, n_groups, len(links), sum(count[p] == highest[p[0]] for p in links),
                sum(count[p] for p in links), digest)
            for i, (n_a, n_b, n_groups, links, digest) in enumerate(found)}

    docs = configure(spark).createDataFrame([(i, t, 5) for i, t in enumerate(texts)],
                                            "doc_id long, text string, n_a long")
    rows = token_alignment.align_tokens(docs.repartition(3), file("byte_bpe_50k.json"),
                                        file("piece_bpe_32k.model")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want and len(rows) == len(texts)
    assert want[41][0] and not want[texts.index("▁")][0]


def test_empty_and_unreadable_tables(spark):
    schema = "doc_id long, text string"
    paths = file("byte_bpe_50k.json"), file("piece_bpe_32k.model")
    configure(spark)
    assert token_alignment.align_tokens(spark.createDataFrame([], schema), *paths).count() == 0
    rows = token_alignment.align_tokens(spark.createDataFrame([(1, None), (1, "")], schema), *paths)
    assert [tuple(r) for r in rows.collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2


def test_long_groups_are_linked_by_distinct_ids():
    a, b = np.array([1, 2] * 30), np.array([7, 8, 9] * 20)
    zero = np.array([0])
    group, left, right, n = token_alignment.links(a, b, zero, zero, np.array([60]), np.array([60]))
    assert len(group) == 6 and set(n) == {600}
    assert set(zip(left, right)) == {(x, y) for x in (1, 2) for y in (7, 8, 9)}


def test_every_letter_is_split_as_by_the_library():
    """The faster encoder of the byte-level side gives the same ids for all letters."""
    path = file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        side = token_alignment.byte_level_side(f.read())
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    letters = [chr(c) for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}{c} {c}." for c in letters[i:i + 64])
             for i in range(0, len(letters), 64)]
    want = library.encode_batch([" " + t for t in texts], add_special_tokens=False)
    wrong = [t for t, ids, x in zip(texts, side.encode(texts), want) if ids != x.ids]
    assert not wrong

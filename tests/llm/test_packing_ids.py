"""The packed token ids against the tokenizer's own."""

import os
import random

import pytest
from tokenizers import Tokenizer

from feedmart.llm import packing


@pytest.fixture(scope="module")
def encoders():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return packing.WordEncoder(f.read()), Tokenizer.from_file(path)


def wrong(encoders, texts):
    own, library = encoders
    want = library.encode_batch(texts, add_special_tokens=False)
    return [t for t, w in zip(texts, want) if own.ids(t) != w.ids]


def test_every_letter(encoders):
    letters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    assert not wrong(encoders, [f"a{c}, {c}. B{c}1 {c}{c} 's{c} x" for c in letters])


def test_random_mixes(encoders):
    rng = random.Random(3)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "'S", "'re", "İ", "ß", "क़,", "́", "̇.",
             "e", "E", "é", "12", " ", "  ", "\n", "\x1c", "\0", "　", "’", "中", "don't", ",", ".", "!?"]
    assert not wrong(encoders, ["".join(rng.choices(parts, k=rng.randrange(12)))
                                for _ in range(20_000)])

"""Word shingles of texts as 64-bit hashes, computed for whole batches with numpy.

Words are runs of anything but ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import functools

import numpy as np

WORDS = 5
EMPTY = np.empty(0, np.uint64)
_random = np.random.default_rng(20)
_LETTERS = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\f\r")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finisher of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache
def powers(n: int) -> np.ndarray:
    """The weights of the first ``n`` places of a word."""
    return np.cumprod(np.full(n, _STEP))


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word, in order."""
    codes = np.frombuffer(text, np.uint8)
    space = np.ones(len(codes) + 2, bool)
    space[1:-1] = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return EMPTY
    # A letter counts by its place in the word, so words hash alike wherever they stand.
    starts = np.concatenate([[0], begins])
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_LETTERS[codes] * powers(1 << int(place.max()).bit_length())[place], out=sums[1:])
    return mix(sums[ends] - sums[begins])


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of all 5-word shingles; of all words if there are fewer."""
    words = word_hashes(text or b"")
    if not len(words):
        return EMPTY
    width = min(WORDS, len(words))
    total = words[:len(words) - width + 1].copy()
    for at in range(1, width):
        total *= _STEP
        total += words[at:at + len(total)]
    total = mix(total + np.uint64(width))
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two sorted distinct arrays share."""
    both = np.concatenate([a, b])
    both.sort()
    return int((both[1:] == both[:-1]).sum())

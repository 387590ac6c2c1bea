"""Word and phrase hashes of whole texts, shared by the operators that compare documents."""

from __future__ import annotations

import numpy as np
import xxhash

#: An odd multiplier, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with all bits stirred, so that order and buckets look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def phrase_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of `size` consecutive words; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(BASE)
        out += hashes[k : k + n]
    return mixed(out)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The set of a text's word n-grams, sorted. Case and white space don't count.

    A text with fewer words than `size` has one n-gram, all of it; one without words has none.
    """
    words = word_hashes((text or b"").lower().split())
    if not len(words):
        return words
    return np.unique(phrase_hashes(words, min(size, len(words))))

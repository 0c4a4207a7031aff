"""Word shingles of many texts at once, as 64-bit numbers.

A word is a run of bytes above the space character, ASCII letters in lower case.
A text's shingles are its runs of five words; a shorter text is one shingle, and
a text without words has none.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = 0x5851F42D4C957F2D) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_PLACES = powers(64)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts in order, and how many each text has."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = data > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, stop = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    letters = np.flatnonzero(inside)
    length = stop - start
    first = np.cumsum(length) - length
    place = (np.arange(len(letters)) - np.repeat(first, length)) & 63
    word = mix(np.add.reduceat(_BYTES[data[letters]] * _PLACES[place], first) + length.astype(np.uint64))
    words = np.diff(np.searchsorted(start, ends), prepend=0)
    counts = np.where(words >= WORDS, words - WORDS + 1, np.minimum(words, 1))
    begin = np.cumsum(words) - words
    at = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    left = np.minimum(np.repeat(words, counts), WORDS)
    padded = np.concatenate([word, np.zeros(WORDS, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for j in range(WORDS):
        total += np.where(j < left, padded[at + j], np.uint64(0)) * _PLACES[j]
    return mix(total), counts

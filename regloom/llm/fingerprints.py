"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing labels each symbol by the lowest bit in which it differs
from the one before it; repeated, this leaves labels of a few values, and their local
maxima cut the text into short phrases. A phrase's name is a hash of its symbols, the
names are the next level's symbols, and so on. Where a text is cut depends only on a
few symbols nearby, so equal substrings get the same phrase names inside wherever they
stand. A fingerprint samples the names of two levels; the share of equal samples
estimates how much of their phrases two texts have in common.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.learn import batches
from regloom.llm.shingles import mix, powers

LEVELS = (2, 3)   # phrases of about 8 and 25 bytes
SAMPLES = 64      # of each level, 16 bits each
_PLACES = powers(64)
_START = np.uint64(0xD6E8FEB86659FD93)


def _toss(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest differing bit's position, plus its value: unlike neighbours stay unlike."""
    differ = symbols ^ before
    lowest = differ & (~differ + np.uint64(1))
    return (np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64) << np.uint64(1)) | (
        (symbols & lowest) != 0).astype(np.uint64)


_PAIRS = np.arange(1 << 14, dtype=np.uint64)
# The second and third toss for all pairs of 7-bit labels at once.
_SHORTER = _toss(_PAIRS >> np.uint64(7), _PAIRS & np.uint64(127)).astype(np.int64)
_SHORTER[np.arange(128) * 129] = 0


def parse(symbols: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases, and which of them start a text; `start` marks the texts' first symbols."""
    before = np.roll(symbols, 1)
    # A run of one symbol is one symbol, named with its length.
    new = start | (symbols != before)
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    symbols, start = symbols[at], start[at]
    symbols = np.where(length > 1, mix(symbols + length * _START), symbols)
    before = np.roll(symbols, 1)
    before[start] = ~symbols[start]
    same = symbols == before  # a named run may by chance equal its neighbour
    before[same] = ~symbols[same]
    label = _toss(symbols, before).astype(np.int64) & 127
    for _ in range(2):
        previous = np.roll(label, 1)
        previous[start] = label[start] ^ 1
        label = _SHORTER[label << 7 | previous]
    last = np.roll(start, -1)
    cut = start | ((label > np.roll(label, 1)) & ((label >= np.roll(label, -1)) | last))
    first = np.flatnonzero(cut)
    length = np.diff(np.append(first, len(symbols)))
    place = (np.arange(len(symbols)) - np.repeat(first, length)) & 63
    return mix(np.add.reduceat(mix(symbols + _START) * _PLACES[place], first) + length.astype(np.uint64)), start[first]


def fingerprints(texts: list[bytes]) -> list[str]:
    """One text of equal length for each text; empty texts share one."""
    out = np.zeros((len(texts), len(LEVELS), SAMPLES), np.uint16)
    full = np.flatnonzero([len(t) > 0 for t in texts])
    if len(full):
        symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
        length = np.array([len(texts[i]) for i in full])
        start = np.zeros(len(symbols), bool)
        start[np.cumsum(length) - length] = True
        for level in range(1, max(LEVELS) + 1):
            symbols, start = parse(symbols, start)
            if level in LEVELS:
                text = np.cumsum(start) - 1
                slot = text * SAMPLES + (symbols % np.uint64(SAMPLES)).astype(np.int64)
                least = np.full(len(full) * SAMPLES, np.iinfo(np.uint64).max)
                np.minimum.at(least, slot, symbols >> np.uint64(6))
                found = least != np.iinfo(np.uint64).max
                short = np.where(found, (mix(least) >> np.uint64(48)) | np.uint64(1), np.uint64(0))
                out[full, LEVELS.index(level)] = short.reshape(-1, SAMPLES)
    return [base64.b64encode(row.astype("<u2").tobytes()).decode() for row in out]


def likeness(left: str, right: str) -> float:
    """From 0 to 1: the share of equal samples, of long phrases if both texts have enough of them."""
    a, b = (np.frombuffer(base64.b64decode(x), "<u2").reshape(len(LEVELS), SAMPLES) for x in (left, right))
    if left == right:
        return 1.0
    level = max((k for k in range(len(LEVELS)) if min((a[k] > 0).sum(), (b[k] > 0).sum()) >= SAMPLES // 4), default=0)
    used = (a[level] > 0) | (b[level] > 0)
    return float(((a[level] == b[level]) & used).sum() / max(1, used.sum()))


def with_fingerprint(documents: DataFrame, **columns: str) -> DataFrame:
    """Adds a fingerprint column for each text column: with_fingerprint(docs, fingerprint="text").

    The whole text counts; a NULL text counts as empty; equal texts have equal fingerprints.
    """
    def printed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            texts = [t.encode() for t in part]
            yield pd.Series([x for a, b in batches(texts, 1_000_000) for x in fingerprints(texts[a:b])], dtype="object")

    udf = F.pandas_udf(printed, "string")
    return documents.withColumns({name: udf(F.coalesce(F.col(text), F.lit(""))) for name, text in columns.items()})


def likeness_of(left: str | Column, right: str | Column) -> Column:
    """Likeness of two fingerprint columns; NULL if either is."""
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b, strict=True)],
                         dtype="float64")

    return F.pandas_udf(compared, "double")(left, right)

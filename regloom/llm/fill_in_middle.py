"""Fill-in-the-middle training texts.

A text is cut at two units, a unit being a word with the white space before it, and
its three parts are put in another order, so that a model learns to write the middle
from both sides. The cuts are drawn as ranks of units, while a text is cut at code
points. An indexable skip list leads from one to the other: each link of its lanes
carries its width in units and in code points, and the widths passed on the way down
to a rank add up to the place of the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACES = b" \t\n\v\f\r"
FAN = 16  # links of a lane that one link of the lane above spans
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"
_SPACE = np.isin(np.arange(256), list(SPACES))


def unit_lengths(text: str) -> np.ndarray:
    """Code points of each unit: words with the white space before them, then white space at the end."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    space = _SPACE[data]
    ends = np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(data))
    starts = np.append(0, ends[:-1])
    if len(data) == len(text):
        return ends - starts
    return np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)


class SkipList:
    """Lanes of links over a row of units, the lowest with a link for each unit."""

    def __init__(self, lengths: np.ndarray):
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self.lanes[-1][0]) > FAN:
            units, points = self.lanes[-1]
            first = np.arange(0, len(units), FAN)
            self.lanes.append((np.add.reduceat(units, first), np.add.reduceat(points, first)))

    def offset(self, rank: int) -> int:
        """Code points before the unit at `rank`, counted from 0; all of them for the number of units."""
        at = passed = offset = 0
        for units, points in reversed(self.lanes):
            at *= FAN
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                offset += int(points[at])
                at += 1
        return offset


def rearranged(text: str, first: int, second: int, plain: bool, suffix_first: bool) -> tuple:
    """n, form, prefix_chars, middle_chars and output for one text and its four draws."""
    lengths = unit_lengths(text)
    n = len(lengths)
    if plain or not n or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = SkipList(lengths)
    a, b = (index.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(output: str, form: str) -> str:
    """The text that was rearranged to `output`."""
    if form == "plain":
        return output
    head, _, middle = output.partition(MIDDLE)
    if form == "spm":
        suffix, _, prefix = head.removeprefix(SUFFIX).partition(PREFIX)
    else:
        prefix, _, suffix = head.removeprefix(PREFIX).partition(SUFFIX)
    return prefix + middle + suffix


def draws(doc_id: str | Column, seed: int) -> list[Column]:
    """Four numbers below 2^32, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """One row per row of `documents`: doc_id, n, form, prefix_chars, middle_chars and output.

    n counts the units of the whole text. `percent` of the texts are rearranged, and of these
    `suffix_first` percent start with the suffix (form spm), the others with the prefix (psm).
    The rest, empty texts and texts that hold one of the three marks stay as they are (form
    plain, no chars). A NULL text counts as empty, a NULL id draws like an empty one, and rows
    that repeat an id and a text get equal results. Cuts may coincide and parts be empty.
    """
    def made(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [rearranged(body, first, second, plain % 100 >= percent, order % 100 < suffix_first)
                    for body, first, second, plain, order in zip(*part, strict=True)]
            found = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    body = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.col(doc_id), F.pandas_udf(made, RESULT)(body, *draws(doc_id, seed)).alias("_made")).select(
        doc_id, "_made.*")


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The exact texts that were rearranged."""
    def back(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restored(x, y) for x, y in zip(outputs, forms, strict=True)], dtype="object")

    return F.pandas_udf(back, "string")(output, form)

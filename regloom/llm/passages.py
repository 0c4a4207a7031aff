"""Passages that several documents have in common, wherever they stand.

Every run of RUN words has a hash, and of each WINDOW neighbouring runs the one with the
least hash is a seed. Equal texts have equal seeds, so documents that share PASSAGE words
in a row share a seed, whatever surrounds the passage and however its lines are broken.
Seeds are counted, never paired: the work grows with the text, not with the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regloom.llm.learn import batches
from regloom.llm.shingles import WORDS, mix, powers, shingles
from regloom.llm.stage import Stage

PASSAGE = 50       # words in a row that are always found
RUN = 35           # words in a row below which nothing is found, a multiple of WORDS
WINDOW = PASSAGE - RUN + 1
_NONE = np.uint64(2**64 - 1)


def seeds(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each seed of the texts: the text's number, the seed, its first word's number, and its first and last line."""
    found, counts = shingles(texts)
    size = len(found)
    padded = np.concatenate([found, np.zeros(RUN, np.uint64)])
    runs = np.zeros(size, np.uint64)
    for j, place in enumerate(powers(RUN // WORDS)):
        runs += padded[j * WORDS:j * WORDS + size] * place
    runs = mix(runs)
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(texts)), counts)
    word = np.arange(size) - first[text]
    # At least RUN - WORDS places without a run follow those with one, so no window reaches from text to text.
    runs[word + RUN - WORDS >= counts[text]] = _NONE
    edge = np.full(WINDOW - 1, _NONE)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, runs, edge]), WINDOW)
    least = np.unique(windows.argmin(1) + np.arange(len(windows))) - len(edge)
    least = least[(least >= 0) & (least < size)]
    least = least[runs[least] != _NONE]
    text, word = text[least], word[least]
    return text, runs[least].view(np.int64), word, *_lines(texts, text, word, word + RUN - 1)


def _lines(texts: list[bytes], text: np.ndarray, *words: np.ndarray) -> list[np.ndarray]:
    """The lines, from 0, of the given words of the texts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = data > 32
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    first = np.searchsorted(starts, begin)[text]
    return [breaks[starts[first + word]] - breaks[begin[text]] for word in words]


def _seeded(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    def seeded(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts, ids = [t.encode() for t in part["text"]], part["doc_id"].to_numpy()
            for a, b in batches(texts):
                at, seed, word, line, last = seeds(texts[a:b])
                yield pd.DataFrame({"doc_id": ids[a:b][at], "seed": seed, "word": word, "paragraph": line,
                                    "last": last}).drop_duplicates(["doc_id", "seed"])

    # A shorter text can't have RUN words.
    return documents.where(F.col(doc_id).isNotNull() & (F.length(text) >= 2 * RUN - 1)).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        seeded, "doc_id long, seed long, word int, paragraph int, last int")


def shared_passages(documents: DataFrame, stage: Stage, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that other documents hold too: doc_id, paragraph, last, seed, words, group_id,
    group_size and keep_id.

    A passage ends where other documents begin or cease to share it; group_id stands for
    the group_size documents that do, and keep_id is the smallest of them. `paragraph` and
    `last` are the lines it begins and ends in, `seed` is its first one. `words` is what is
    certain to be shared, up to WINDOW - 1 less than the whole at either end.
    """
    known = stage.keep("seeds", _seeded(documents, doc_id, text))
    several = known.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(
        "low <> high").select("seed")
    shared = stage.keep("shared-seeds", known.join(several, "seed").groupBy("seed", "doc_id").agg(
        F.min(F.struct("word", "paragraph", "last")).alias("at")).select("seed", "doc_id", "at.*"))
    groups = shared.groupBy("seed").agg(F.bit_xor(F.xxhash64("doc_id")).alias("group_id"),
                                        F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"))
    order = Window.partitionBy("doc_id").orderBy("word")
    goes_on = (F.col("group_id") == F.lag("group_id").over(order)) & (F.col("word") - F.lag("word").over(order) <= RUN)
    parts = shared.join(groups, "seed").withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "part", F.sum("new").over(order))
    return parts.groupBy("doc_id", "part").agg(
        F.min("paragraph").alias("paragraph"), F.max("last").alias("last"), F.min_by("seed", "word").alias("seed"),
        (F.max("word") - F.min("word") + RUN).cast("int").alias("words"),
        F.first("group_id").alias("group_id"), F.first("group_size").alias("group_size"),
        F.first("keep_id").alias("keep_id")).drop("part")

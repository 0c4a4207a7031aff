"""Packing documents into training sequences of a fixed length.

Documents become token ids, each followed by an end id. What fills whole
sequences is cut off first. The remainders are shorter than a sequence, so their
lengths form a small histogram: pairs and triples of lengths that fill a sequence
exactly are enumerated, non-negative least squares finds how often to repeat each,
and the rounded counts place most remainders uncut and without padding. The rest
is laid end to end and cut where a sequence is full; only the last one is padded.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.running import with_running
from regloom.llm.stage import Stage

WINDOW = 1024
END = 0
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
ONE_SPACE = r"\s+"                # enough where no white space follows another
ANY_SPACES = r"\s+(?!\S)|\s+"     # the last of several belongs to the next word
SPECIAL = "<|endoftext|>"
PIECES = "doc_id string, doc_tokens long, start long, length int, ids binary"


class Tokenizer:
    """Byte-level BPE from a file of ranks, each line a base64 token and its id.

    Equal to the general split pattern on every text, but faster on the many
    texts without runs of white space.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {SPECIAL: len(table)}
        self.plain, self.general = (tiktoken.Encoding(name, pat_str=SPLIT + spaces, mergeable_ranks=table,
                                                      special_tokens=special)
                                    for name, spaces in (("plain", ONE_SPACE), ("general", ANY_SPACES)))

    def encode(self, text: str) -> list[int]:
        data = text.encode()
        # White space beyond ASCII starts with one of four bytes, which are rare otherwise.
        if any(lead in data for lead in (b"\xc2", b"\xe1", b"\xe2", b"\xe3")) or b"  " in data.translate(_SPACES) \
                or SPECIAL in text:
            return self.general.encode(text, allowed_special="all")
        return self.plain.encode_ordinary(text)


_SPACES = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))


def tokenized_pieces(documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """Documents as runs of at most `window` token ids (little-endian, 32 bits each).

    The ranks file is read where the job starts and sent along, so executors need
    no copy of it. A NULL text counts as empty: it has the end id only.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(ranks)
        for part in parts:
            rows, held = [], 0
            for doc, body in zip(part["id"], part["text"], strict=True):
                ids = array("I", tokenizer.encode(body))
                ids.append(END)
                data = ids.tobytes()
                for at in range(0, len(ids), window):
                    piece = data[4 * at:4 * (at + window)]
                    rows.append((doc, len(ids), at, len(piece) // 4, piece))
                held += len(data)
                if held > 16_000_000:
                    yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "start", "length", "ids"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "start", "length", "ids"])

    # Ids travel as text: pandas would round them where some are NULL.
    rows = documents.select(F.col(doc_id).cast("long").cast("string").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(cut, PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))


def fillings(window: int) -> np.ndarray:
    """Combinations of two or three lengths that fill a window: (a, b), (a, a, c) and (a, b, b + 1), 0 for none."""
    a = np.arange(1, window)
    pairs = np.column_stack([a, window - a, np.zeros_like(a)])[a <= window - a]
    twice = np.column_stack([a, a, window - 2 * a])[2 * a < window]
    rest = window - 1 - a
    near = np.column_stack([a, rest // 2, rest // 2 + 1])[(rest % 2 == 0) & (rest >= 2)]
    return np.unique(np.sort(np.concatenate([pairs, twice, near]), axis=1)[:, ::-1], axis=0)


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each combination: rounded non-negative least squares against the
    histogram, by accelerated projected gradients, then held to the supply of each length."""
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(combinations.ravel(), np.repeat(x, combinations.shape[1]), size)
        total[0] = 0
        return total

    want = histogram.astype(float)
    want[0] = 0
    scale = 3 * np.bincount(combinations.ravel(), minlength=size)[1:].max()
    x = ahead = np.zeros(len(combinations))
    pace = 1.0
    for _ in range(steps):
        slope = (used(ahead) - want)[combinations].sum(1, where=combinations > 0)
        new = np.maximum(0, ahead - slope / scale)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    left, counts = histogram.astype(np.int64).copy(), np.zeros(len(combinations), np.int64)
    for i in np.argsort(-x, kind="stable"):
        lengths, times = np.unique(combinations[i][combinations[i] > 0], return_counts=True)
        counts[i] = min(int(np.ceil(x[i])), (left[lengths] // times).min())
        left[lengths] -= counts[i] * times
    return counts


def _places(histogram: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Where the remainders of each length go, by their rank: sorted keys (length and first
    rank), first sequence (-1: left over) and offset of each run of ranks; sequences used."""
    combinations = fillings(window)
    counts = repeat_counts(histogram, combinations)
    rows, taken, sequence = [], np.zeros(window, np.int64), 0
    for lengths, n in zip(combinations[counts > 0].tolist(), counts[counts > 0].tolist(), strict=True):
        offset = 0
        for length in filter(None, lengths):
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    rows += [(length, taken[length], -1, 0) for length in range(1, window)]
    table = np.array(sorted(rows), np.int64)
    return (table[:, 0] << 48) + table[:, 1], table[:, 2], table[:, 3], sequence


def pack(documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text",
         window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, doc_tokens, start, length, ids, sequence_id, offset.

    Every token id of every row, its end id included, lies in exactly one piece. `start`
    counts its document's ids before the piece, `offset` its sequence's. Rows that repeat
    an id are packed each for itself. An empty table gives no pieces.
    """
    stage = Stage(documents.sparkSession, "packing")
    pieces = stage.keep("pieces", tokenized_pieces(documents, ranks_path, doc_id, text, window).withColumn(
        "piece", F.monotonically_increasing_id()))
    short = pieces.where(F.col("length") < window)
    histogram = np.zeros(window, np.int64)
    for length, n in short.groupBy("length").count().collect():
        histogram[length] = n
    keys, sequences, offsets, filled = _places(histogram, window)

    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for length, rank in parts:
            key = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
            at = np.searchsorted(keys, key, side="right") - 1
            yield pd.DataFrame({"sequence": np.where(sequences[at] < 0, -1, sequences[at] + key - keys[at]),
                                "offset": offsets[at]})

    ranked = with_running(short.select("piece", "length"), ["length"], "piece").withColumn(
        "place", F.pandas_udf(place, "sequence long, offset long")("length", "rank"))
    placed = stage.keep("placed", ranked.select("piece", "length", "place.*"))
    line = with_running(placed.where("sequence < 0").select("piece", "length"), [], "piece", F.col("length"))
    room = F.lit(window) - F.pmod("before", F.lit(window))
    cuts = F.when(F.col("length") > room, F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), room.cast("long").alias("take")),
        F.struct(room.cast("long").alias("skip"), (F.col("length") - room).cast("long").alias("take")))).otherwise(
        F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("length").cast("long").alias("take"))))
    at = F.col("before") + F.col("cut.skip")
    laid = line.withColumn("cut", F.explode(cuts)).select(
        "piece", "cut.skip", "cut.take", (F.lit(filled) + F.floor(at / window)).cast("long").alias("sequence_id"),
        F.pmod(at, F.lit(window)).cast("long").alias("offset"))
    whole = placed.where("sequence >= 0").select(
        "piece", F.lit(0).cast("long").alias("skip"), F.col("length").cast("long").alias("take"),
        F.col("sequence").alias("sequence_id"), "offset")
    # Sequences made of leftovers are fewer than the remainders; full pieces are numbered after them.
    full = pieces.where(F.col("length") == window).select(
        "doc_id", "doc_tokens", "start", F.col("length").cast("long").alias("length"), "ids",
        (F.lit(filled + int(histogram.sum()) + 1) + F.col("piece")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    rest = short.drop("length").join(whole.union(laid), "piece").select(
        "doc_id", "doc_tokens", (F.col("start") + F.col("skip")).alias("start"), F.col("take").alias("length"),
        F.substring("ids", (4 * F.col("skip") + 1).cast("int"), (4 * F.col("take")).cast("int")).alias("ids"),
        "sequence_id", "offset")
    return full.unionByName(rest)

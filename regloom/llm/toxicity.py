"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
Every text is cut into overlapping windows, each window is compressed with both
dictionaries, and the bytes that the toxic one saves are its margin. A window of
ordinary prose compresses alike with both; one with an insult is shorter with
the toxic dictionary. Margins are turned into evidence by how often each occurs
in toxic and in ordinary documents, and the evidence of all windows gives the
document's score.

A toxic document is mostly ordinary text, so a dictionary of whole toxic
documents would learn the same phrases as the other one. The toxic dictionary
therefore holds the strings that recur in toxic documents only, after the same
background of ordinary text. The ordinary dictionary ends in the same strings with
their telling bytes blanked, so that matches of endings and spaces cancel out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.learn import Logistic, batches, labelled_sample, split_rows

WINDOW, STEP = 64, 32
DICTIONARY_BYTES = 16_384
GRAM, GRAM_BITS = 5, 22
MARKS = b".,;:!?"
TOP_MARGIN = 9  # larger margins count as this one
THRESHOLD = 0.3  # documents scoring at least this are called toxic


def _parameters() -> zstandard.ZstdCompressionParameters:
    return zstandard.ZstdCompressionParameters.from_level(
        3, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(compression_params=_parameters())
    return zstandard.ZstdCompressor(compression_params=_parameters(), dict_data=data)


def _grams(text: bytes) -> np.ndarray:
    """A bucket for each run of GRAM bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = max(0, len(data) - GRAM + 1)
    code = np.zeros(n, np.uint64)
    for j in range(GRAM):
        code = code * np.uint64(257) + data[j:j + n]
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def _toxic_words(toxic: list[bytes], ordinary: list[bytes], size: int) -> tuple[bytes, bytes]:
    """Words with byte runs that recur in toxic documents and hardly in ordinary ones, the most
    frequent last; and the same words with those runs blanked."""
    seen_in = np.zeros((2, 1 << GRAM_BITS), np.int32)
    for row, texts in enumerate((ordinary, toxic)):
        for text in texts:
            seen_in[row, np.unique(_grams(text))] += 1
    lift = ((seen_in[1] + 0.5) / len(toxic)) / ((seen_in[0] + 0.5) / len(ordinary))
    telling = (seen_in[1] >= max(3, len(toxic) // 100)) & (lift >= 20)
    words: Counter = Counter()
    for text in toxic:
        if telling[_grams(text)].any():
            words.update(w for w in {b" " + w.strip(MARKS) + b" " for w in text.split()} if telling[_grams(w)].any())
    taken, total = [], 0
    for word, n in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        if n < 3 or total + len(word) > size:
            break
        taken.append(word)
        total += len(word)
    found = b"".join(reversed(taken))
    runs = np.convolve(telling[_grams(found)], np.ones(GRAM, int)) if len(found) >= GRAM else np.zeros(len(found))
    blanked = np.where(runs >= 3, 0, np.frombuffer(found, np.uint8)).astype(np.uint8)
    return found, blanked.tobytes()


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray | None = None
    calibration: Logistic | None = None

    @classmethod
    def fit(cls, rows: list[tuple[bytes, int]], threshold: float = THRESHOLD, words: int = 4096) -> ToxicityModel:
        """Learns from (text, label) pairs; a third of them only sets weights and threshold.

        Needs at least a few texts of either class and raises ValueError otherwise.
        """
        learn, check = split_rows(rows)
        toxic, ordinary = [t for t, y in learn if y], [t for t, y in learn if not y]
        if min(len(toxic), len(ordinary)) < 3 or len({y for _, y in check}) < 2:
            raise ValueError("too few labelled texts of one class")
        pieces = [t[i:i + WINDOW] for t in ordinary for i in range(0, len(t), WINDOW)]
        sample = pieces[::max(1, len(pieces) // 60_000)]
        size = min(DICTIONARY_BYTES, sum(map(len, sample)) // 8)
        try:
            base = zstandard.train_dictionary(size, sample, k=32, d=6, level=3).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: the text itself serves
            base = b"".join(sample)[-DICTIONARY_BYTES:]
        words, blanked = _toxic_words(toxic, ordinary, words)
        model = cls(base + blanked, base + words)
        labels = np.array([y for _, y in check])
        margins, counts = model.margins([t for t, _ in check])
        of_toxic = np.repeat(labels, counts) == 1
        seen = [np.bincount(margins[of_toxic == y], minlength=TOP_MARGIN + 1) + 0.5 for y in (False, True)]
        model.evidence = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
        model.calibration = Logistic.fit(model.features(margins, counts), labels, threshold)
        return model

    def margins(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes saved in each window (0 to TOP_MARGIN), and the number of windows of each text."""
        length = np.array([len(t) for t in texts])
        start = np.cumsum(length) - length
        counts = np.maximum(1, -(-(length - (WINDOW - STEP)) // STEP))
        text = np.repeat(np.arange(len(texts)), counts)
        first = np.cumsum(counts) - counts
        at = start[text] + (np.arange(counts.sum()) - first[text]) * STEP
        spans = np.column_stack([at, np.minimum(at + WINDOW, (start + length)[text]) - at]).astype(np.uint64)
        data, saved = b"".join(texts), np.zeros(len(spans), np.int64)
        full = np.flatnonzero(spans[:, 1])
        for sign, dictionary in ((1, self.ordinary), (-1, self.toxic)):
            compressor = _compressor(dictionary)
            for some in np.array_split(full, len(full) // 100_000 + 1):
                if len(some):
                    segments = zstandard.BufferWithSegments(data, spans[some].tobytes())
                    packed = compressor.multi_compress_to_buffer(segments, threads=1)
                    saved[some] += sign * np.fromiter((len(packed[i]) for i in range(len(some))), np.int64, len(some))
        return np.clip(saved, 0, TOP_MARGIN), counts

    def features(self, margins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        first = np.cumsum(counts) - counts
        evidence = np.add.reduceat(self.evidence[margins], first)
        return np.column_stack([np.arcsinh(evidence), np.maximum.reduceat(margins, first), np.log(counts)])

    def score(self, texts: list[bytes]) -> np.ndarray:
        out = np.empty(len(texts))
        for a, b in batches(texts):
            out[a:b] = self.calibration.score(self.features(*self.margins(texts[a:b])))
        return out


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 rows: int = 3000, longest: int = 20_000) -> ToxicityModel:
    """Trains on about `rows` labelled texts of each class, of at most `longest` characters.

    Without any documents there is nothing to learn or to score, and the model stays untrained.
    Documents without enough labels raise ValueError.
    """
    if documents.isEmpty():
        return ToxicityModel(b"", b"")
    return ToxicityModel.fit(labelled_sample(documents, labels, doc_id, text, label, rows, longest))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                  score: str = "toxicity") -> DataFrame:
    """Adds a score from 0 to 1 for the whole text of every row.

    A NULL text counts as empty; equal texts score alike. Other columns stay as
    they are, but for one already named `score`, which is replaced.
    """
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score([t.encode() for t in part]))

    return documents.withColumn(score, F.pandas_udf(scored, "double")(F.coalesce(F.col(text), F.lit(""))))

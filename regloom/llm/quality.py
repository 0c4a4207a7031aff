"""Text quality by a convolutional network over bytes.

Bytes are embedded, learned filters slide over them, and each filter keeps its
largest value within a chunk. Chunks overlap by half and cover the whole
document. A linear layer gives each chunk a logit, and the mean, lowest and
highest chunk logit give the document's probability of being good text.

The network is plain numpy: it is trained where the job starts, on a bounded
sample, and applied inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.learn import Logistic, batches, labelled_sample, sigmoid, split_rows

HALF = 256           # bytes a chunk shares with the next; a chunk is two halves
WIDTH, STRIDE = 8, 2  # bytes that a filter sees, and bytes between its positions
EMBEDDING, FILTERS = 8, 24
THRESHOLD = 0.7      # documents scoring at least this are called good


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by zeros up to a multiple of HALF; halves of each."""
    halves = np.array([-(-(len(t) + WIDTH) // HALF) for t in texts])
    padded = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves, strict=True))
    return np.frombuffer(padded + bytes(WIDTH), np.uint8), halves


@dataclass
class ByteNetwork:
    embedding: np.ndarray   # 256 x EMBEDDING
    filters: np.ndarray     # WIDTH x EMBEDDING x FILTERS
    bias: np.ndarray        # FILTERS
    output: np.ndarray      # FILTERS
    constant: float = 0.0
    calibration: Logistic | None = None

    @classmethod
    def untrained(cls, rng: np.random.Generator | None = None) -> ByteNetwork:
        rng = rng or np.random.default_rng(7)
        return cls(rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                   rng.normal(0, 0.2, (WIDTH, EMBEDDING, FILTERS)).astype(np.float32),
                   np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS).astype(np.float32))

    @classmethod
    def fit(cls, rows: list[tuple[bytes, int]], threshold: float = THRESHOLD, steps: int = 1500, batch: int = 128,
            rate: float = 0.01) -> ByteNetwork:
        """Learns from (text, label) pairs; a third of them only sets the document weights.

        Needs texts of both classes and raises ValueError otherwise.
        """
        learn, check = split_rows(rows)
        if len({y for _, y in learn}) < 2 or len({y for _, y in check}) < 2:
            raise ValueError("too few labelled texts of one class")
        rng = np.random.default_rng(7)
        net = cls.untrained(rng)
        classes = [[t for t, y in learn if y == value] for value in (0, 1)]
        parts = [net.embedding, net.filters, net.bias, net.output, np.zeros(1, np.float32)]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        labels = np.arange(batch) % 2
        for step in range(1, steps + 1):
            chunks = np.zeros((batch, 2 * HALF + WIDTH), np.uint8)
            for i, y in enumerate(labels):
                text = classes[y][rng.integers(len(classes[y]))]
                at = HALF * rng.integers(max(1, -(-(len(text) + WIDTH) // HALF) - 1))
                piece = np.frombuffer(text[at:at + 2 * HALF + WIDTH], np.uint8)
                chunks[i, :len(piece)] = piece
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, (part, slope) in enumerate(zip(parts, net._slopes(chunks, labels, parts[4][0]), strict=True)):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                part -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        net.constant = float(parts[4][0])
        net.calibration = Logistic.fit(net.features([t for t, _ in check]), np.array([y for _, y in check]), threshold)
        return net

    def _slopes(self, chunks: np.ndarray, labels: np.ndarray, constant: float) -> list[np.ndarray]:
        """Gradient of the mean log loss: only the bytes under each filter's largest value have one."""
        n = len(chunks)
        values = self._convolve(chunks.reshape(-1), n * chunks.shape[1] // STRIDE - WIDTH // STRIDE + 1)
        rows = chunks.shape[1] // STRIDE
        values = np.concatenate([values, np.full((n * rows - len(values), FILTERS), -1e9, np.float32)])
        values = values.reshape(n, rows, FILTERS)[:, :HALF * 2 // STRIDE]
        where = values.argmax(1)
        top = np.maximum(np.take_along_axis(values, where[:, None], 1)[:, 0] + self.bias, 0)
        error = ((sigmoid(top @ self.output + constant) - labels) / n).astype(np.float32)
        back = error[:, None] * self.output * (top > 0)
        seen = chunks[np.arange(n)[:, None, None], where[:, :, None] * STRIDE + np.arange(WIDTH)]  # n x FILTERS x WIDTH
        embedded = self.embedding[seen]
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, seen, back[:, :, None, None] * self.filters.transpose(2, 0, 1))
        return [embedding, np.einsum("nf,nfwe->wef", back, embedded), back.sum(0), top.T @ error,
                error.sum(keepdims=True)]

    def _convolve(self, data: np.ndarray, positions: int) -> np.ndarray:
        """Filter values at every STRIDE-th byte."""
        steps = self.embedding[data[:len(data) // STRIDE * STRIDE]].reshape(-1, STRIDE * EMBEDDING)
        weights = self.filters.reshape(WIDTH // STRIDE, STRIDE * EMBEDDING, FILTERS)
        out = steps[:positions] @ weights[0]
        for j in range(1, len(weights)):
            out += steps[j:j + positions] @ weights[j]
        return out

    def features(self, texts: list[bytes]) -> np.ndarray:
        data, halves = _blocks(texts)
        top = np.empty((halves.sum(), FILTERS), np.float32)
        for a in range(0, len(top), 512):  # some 128 KB at a time stay in the processor's cache
            b = min(len(top), a + 512)
            values = self._convolve(data[a * HALF:b * HALF + WIDTH], (b - a) * HALF // STRIDE)
            top[a:b] = values.reshape(b - a, HALF // STRIDE, FILTERS).max(1)
        first = np.cumsum(halves) - halves
        following = np.minimum(np.arange(len(top)) + 1, np.repeat(first + halves - 1, halves))
        logits = np.maximum(np.maximum(top, top[following]) + self.bias, 0) @ self.output + self.constant
        whole = np.ones(len(top), bool)
        whole[(first + halves - 1)[halves > 1]] = False  # the last half is a chunk only when alone
        counts = np.maximum(halves - 1, 1)
        logits, first = logits[whole], np.cumsum(counts) - counts
        return np.column_stack([np.add.reduceat(logits, first) / counts, np.minimum.reduceat(logits, first),
                                np.maximum.reduceat(logits, first), np.log([len(t) + 1 for t in texts])])

    def score(self, texts: list[bytes]) -> np.ndarray:
        out = np.empty(len(texts))
        for a, b in batches(texts):
            out[a:b] = self.calibration.score(self.features(texts[a:b]))
        return out


def fit_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                rows: int = 3000, longest: int = 20_000) -> ByteNetwork:
    """Trains on about `rows` labelled texts of each class, of at most `longest` characters.

    Without any documents there is nothing to learn or to score, and the network stays untrained.
    Documents without enough labels raise ValueError.
    """
    if documents.isEmpty():
        return ByteNetwork.untrained()
    return ByteNetwork.fit(labelled_sample(documents, labels, doc_id, text, label, rows, longest))


def with_quality(documents: DataFrame, model: ByteNetwork, text: str = "text", score: str = "quality") -> DataFrame:
    """Adds the probability, from 0 to 1, that the whole text of a row is good.

    A NULL text counts as empty; equal texts score alike. Other columns stay as
    they are, but for one already named `score`, which is replaced.
    """
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score([t.encode() for t in part]))

    return documents.withColumn(score, F.pandas_udf(scored, "double")(F.coalesce(F.col(text), F.lit(""))))

"""What the text classifiers share: their training sample, logistic regression
and the choice of a decision threshold."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_CLASSES = 64


def labelled_sample(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, rows: int,
                    longest: int) -> list[tuple[bytes, object]]:
    """About `rows` (text, label) pairs of each class, drawn by a hash of the id.

    The draw is made among the labels, which are small, and only the drawn ids, a number
    that does not grow with the input, are sent to the documents. Rows without a label,
    repeated texts and texts that are empty or longer than `longest` characters are left
    out, so the sample stays under 1.3 x rows x longest characters for each class. The
    order is fixed by the data. Raises ValueError for more than MOST_CLASSES classes.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    counts = known.groupBy("label").count().limit(MOST_CLASSES + 1).collect()
    if len(counts) > MOST_CLASSES:
        raise ValueError(f"more than {MOST_CLASSES} classes")
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("label") == row.label, F.lit(1.3 * rows / row["count"])).otherwise(share)
    drawn = known.where(draw < share).distinct()
    found = documents.where(F.length(text).between(1, longest)).select(
        F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").distinct().collect()
    pairs = {row.text.encode(): row.label for row in sorted(found, key=lambda r: (r.id, r.text))}
    return sorted(pairs.items(), key=lambda pair: zlib.crc32(pair[0]))


def split_rows(rows: list[tuple[bytes, int]]) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
    """Rows to learn from, and a third, by a hash of the text, to calibrate on."""
    check = [row for row in rows if zlib.crc32(row[0]) % 3 == 0]
    return [row for row in rows if zlib.crc32(row[0]) % 3], check


def batches(texts: list[bytes], limit: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about `limit` bytes each, so that the arrays built
    for a range stay small; a longer text is a range of its own."""
    start = size = 0
    for i, data in enumerate(texts):
        if size and size + len(data) > limit:
            yield start, i
            start, size = i, 0
        size += len(data)
    if start < len(texts):
        yield start, len(texts)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class Logistic:
    """Logistic regression on standardised features, shifted so that its best
    threshold becomes the one that callers decide by."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    shift: float = 0.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, threshold: float, ridge: float = 1.0) -> Logistic:
        mean, scale = features.mean(0), features.std(0) + 1e-9
        x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
        balance *= len(labels)
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = sigmoid(x @ w)
            hessian = (x * (balance * (p * (1 - p) + 1e-6))[:, None]).T @ x + ridge * np.eye(len(w))
            w -= np.linalg.solve(hessian, x.T @ (balance * (p - labels)) + ridge * w)
        model = cls(mean, scale, w)
        raw = model.raw(features)
        model.shift = np.log(threshold / (1 - threshold)) - best_cut(raw, labels)
        return model

    def raw(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.raw(features) + self.shift)


def best_cut(raw: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest mean of both classes' accuracies, halfway to the next lower value."""
    order = np.argsort(-raw, kind="stable")
    value, label = raw[order], labels[order]
    right = np.cumsum(label) / max(1, label.sum()) - np.cumsum(1 - label) / max(1, (1 - label).sum())
    last = np.append(value[1:] != value[:-1], True)
    at = int(np.argmax(np.where(last, right, -np.inf)))
    return float(value[at] if at + 1 == len(value) else (value[at] + value[at + 1]) / 2)

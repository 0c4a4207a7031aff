"""Mixing documents to target weights when their domains are uncertain.

A classifier trained on a labelled table gives every document its shares of the
domains (a page half in English and half in Spanish counts half for each). Each
document then gets a rate, the expected number of its copies in the mix: projected
gradient steps bring the domains' expected tokens to their targets by least squares,
with no rate below the given floor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.learn import batches, labelled_sample
from regloom.llm.stage import Stage

CHUNK = 256          # bytes that are judged together
BITS = 16            # buckets of three-byte runs
STEPS, CLOSE = 15, 1e-4


class DomainModel:
    """Naive Bayes on runs of three bytes; a text's shares are the mean over its chunks."""

    def __init__(self, domains: list[str], rows: list[tuple[bytes, str]]):
        self.domains = domains
        counts = np.full((1 << BITS, len(domains)), 0.1)
        for text, domain in rows:
            counts[:, domains.index(domain)] += np.bincount(_runs(text), minlength=1 << BITS)
        self.weights = np.log(counts / counts.sum(0)).astype(np.float32)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        if not self.domains:
            return np.zeros((len(texts), 0))
        chunks = np.array([-(-(len(t) + 3) // CHUNK) for t in texts])
        data = b"".join(t.ljust(n * CHUNK, b"\0") for t, n in zip(texts, chunks, strict=True))
        total = self.weights[_runs(data + b"\0\0")]
        used = np.frombuffer(data, np.uint8) != 0
        total = np.where(used[:, None], total, 0).reshape(len(data) // CHUNK, CHUNK, -1).sum(1)
        # Neighbouring runs overlap, so their evidence is counted a third.
        share = np.exp((total - total.max(1, keepdims=True)) / 3)
        share *= used.reshape(-1, CHUNK).sum(1, keepdims=True) / share.sum(1, keepdims=True)
        share = np.add.reduceat(share, np.cumsum(chunks) - chunks) + 1e-9
        return share / share.sum(1, keepdims=True)


def _runs(data: bytes) -> np.ndarray:
    x = np.frombuffer(data, np.uint8).astype(np.uint32)
    code = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)
    return (code >> np.uint32(32 - BITS)).astype(np.int64)


def fit_domains(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                domain: str = "lang", rows: int = 500, longest: int = 20_000) -> DomainModel:
    """Trains on about `rows` texts of each domain, of at most `longest` characters.

    `labels` has ids and their domains. Where no text has one, the model has no domains, and
    mixing with it keeps every document once.
    """
    sample = labelled_sample(documents, labels, doc_id, text, domain, rows, longest)
    sample = [(data, name) for data, name in sample if len(data) >= 3]
    return DomainModel(sorted({name for _, name in sample}), sample)


def with_shares(documents: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Adds `tokens` (words divided by white space) and `shares`, one for each domain."""
    def judged(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t.encode() for t in part]
            shares = [model.shares(texts[a:b]) for a, b in batches(texts)]
            yield pd.DataFrame({"tokens": [len(t.split()) for t in texts], "shares": list(np.concatenate(shares))})

    body = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumn("_judged", F.pandas_udf(judged, "tokens long, shares array<double>")(body)).withColumns(
        {"tokens": F.col("_judged.tokens"), "shares": F.col("_judged.shares")}).drop("_judged")


def tempered(totals: np.ndarray, exponent: float) -> np.ndarray:
    """Targets that raise small domains: proportional to a power of the totals, none below its total."""
    weights = np.where(totals > 0, np.maximum(totals, 1e-9) ** exponent, 0)
    return weights * np.max(totals[totals > 0] / weights[totals > 0], initial=0)


def fit_rates(judged: DataFrame, domains: int, floor: float, exponent: float) -> Column:
    """An expression of the rate over columns tokens and shares.

    Each step is one pass that sums the domains' expected tokens at the current rates. The
    gradient is scaled by the curvature that the same pass finds among rates above the floor.
    """
    if not domains:
        return F.lit(1.0)
    share = [F.col("shares")[k] for k in range(domains)]
    rate, target = F.lit(1.0), None
    for _ in range(STEPS):
        free = (rate > floor).cast("double") if target is not None else F.lit(1.0)
        sums = judged.agg(*[F.sum(F.col("tokens") * rate * s) for s in share],
                          *[F.sum(F.col("tokens") * free * s * t) for s in share for t in share]).first()
        found = np.array([x or 0.0 for x in sums])
        totals, curvature = found[:domains], found[domains:].reshape(domains, domains)
        if target is None:
            target = tempered(totals, exponent)
        missing = target - totals
        if np.abs(missing).sum() <= CLOSE * max(1.0, target.sum()):
            break
        step = np.linalg.solve(curvature + 1e-6 * max(1.0, np.trace(curvature)) * np.eye(domains), missing)
        move = sum((float(x) * s for x, s in zip(step, share, strict=True)), F.lit(0.0))
        rate = F.greatest(F.lit(float(floor)), rate + move)
    return rate


def mix(documents: DataFrame, model: DomainModel, doc_id: str = "doc_id", text: str = "text", floor: float = 1.0,
        exponent: float = 0.7) -> DataFrame:
    """One row per document: doc_id, tokens, shares, rate and copies.

    Targets are proportional to the domains' tokens to the power `exponent`. With a floor
    of 1 every document stays and small domains are repeated; with 0, large ones are
    thinned. copies is the rate rounded up or down by a draw from the id, so that its mean
    is the rate. A NULL text counts as empty and has no tokens.
    """
    stage = Stage(documents.sparkSession, "mixing")
    judged = stage.keep("shares", with_shares(documents.select(F.col(doc_id), F.col(text)), model, text).drop(text))
    rate = fit_rates(judged, len(model.domains), floor, exponent)
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return judged.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))

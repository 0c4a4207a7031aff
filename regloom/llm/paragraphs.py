"""Repeated passages: near copies of paragraphs by MinHash, and equal passages anywhere.

A paragraph is a line of text with at least SHORTEST words. Its five-word shingles give
BANDS pairs of MinHash values, and paragraphs that agree in a pair meet: nearly always at a
similarity of 0.8, in seven of eight cases at 0.4. Those that meet are compared on their whole
shingle sets, first with one of them and then, where that one is not alike, with each other.
They are linked if their Jaccard similarity is high or if they share as many shingles as a long
passage has, and linked paragraphs form groups. Passages that are equal word for word are found
whatever surrounds them, also within long lines and across short ones (see `passages`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.learn import batches
from regloom.llm.links import components, large_links, leader_links, shared_buckets, small_pairs
from regloom.llm.passages import shared_passages
from regloom.llm.shingles import WORDS, mix, shingles
from regloom.llm.stage import Stage

BANDS = 12         # of two MinHash values each
SHORTEST = 20      # words of a paragraph that counts
SIMILARITY = 0.8
PASSAGE = 45       # words in common that link two paragraphs whatever surrounds them


def minhashes(texts: list[bytes], values: int = 2 * BANDS) -> tuple[np.ndarray, np.ndarray]:
    """The least values of several hashes over a text's shingles, and the text's words (from WORDS up)."""
    found, counts = shingles(texts)
    out = np.zeros((len(texts), values), np.int32)
    full = np.flatnonzero(counts)
    if len(full):
        first = (np.cumsum(counts) - counts)[full]
        for k in range(values):
            least = np.minimum.reduceat(found * np.uint64(2 * k + 0x9E3779B97F4A7C15) ^ (found >> np.uint64(29)), first)
            out[full, k] = (mix(least + np.uint64(k)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out, np.where(counts > 0, counts + WORDS - 1, 0)


def paragraphs(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines as rows: doc_id, paragraph (from 0), text."""
    return documents.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "text"))


def _hashed(lines: DataFrame) -> DataFrame:
    def hashed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t.encode() for t in part["text"]]
            for a, b in batches(texts):
                values, words = minhashes(texts[a:b])
                keys = values[:, ::2].astype(np.int64) << 32 | values[:, 1::2].view(np.uint32)
                long = np.flatnonzero(words >= SHORTEST)
                if len(long):  # an empty column of lists has no type
                    yield part[["doc_id", "paragraph", "content"]].iloc[a:b].iloc[long].assign(
                        words=words[long], bands=list(keys[long]))

    # A shorter line than this can't have SHORTEST words.
    return lines.where(F.length("text") >= 2 * SHORTEST - 1).withColumn("content", _content("text")).mapInPandas(
        hashed, "doc_id long, paragraph int, content long, words int, bands array<long>")


def _content(text: str) -> Column:
    """A paragraph's id: the same for equal texts."""
    return F.xxhash64(F.col(text), F.crc32(F.encode(F.col(text), "UTF-8")))


def _shingle_sets(wanted: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct shingles of the wanted paragraphs, 32 bits each."""
    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t.encode() for t in part["text"]]
            rows = []
            for a, b in batches(texts):
                found, counts = shingles(texts[a:b])
                rows += [np.unique(x.astype(np.uint32)).tobytes() for x in np.split(found, np.cumsum(counts)[:-1])]
            yield pd.DataFrame({"id": part["id"], "shingles": rows})

    texts = lines.where(F.length("text") >= 2 * SHORTEST - 1).select(_content("text").alias("id"), "text")
    found = texts.join(wanted, "id").groupBy("id").agg(F.min("text").alias("text"))
    return found.mapInPandas(sets, "id long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    def linked(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in parts:
            found = [(_read(x), _read(y)) for x, y in zip(left, right, strict=True)]
            yield pd.Series([bool(_linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
                             for x, y in found], dtype="bool")

    a, b = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    return pairs.join(b, "b").join(a, "a").where(F.pandas_udf(linked, "boolean")("sa", "sb")).select("a", "b")


def _read(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint32)


def _linked(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b with so many shingles in common are linked."""
    return common >= np.minimum(PASSAGE - WORDS + 1, SIMILARITY * (a + b - common))


def _beyond(passages: DataFrame, found: DataFrame) -> DataFrame:
    """The passages that are not shared by the paragraphs of one group alone."""
    groups = found.select("doc_id", "paragraph", F.col("group_id").alias("within"))
    inside = passages.where("paragraph = last").join(groups, ["doc_id", "paragraph"]).groupBy("group_id", "seed").agg(
        F.countDistinct("doc_id").alias("n"), F.first("group_size").alias("group_size"), F.min("within").alias("low"),
        F.max("within").alias("high")).where("n = group_size AND low = high")
    return passages.join(inside.select("group_id", "seed"), ["group_id", "seed"], "left_anti")


def repeated_paragraphs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per paragraph or passage that repeats: doc_id, paragraph, words, group_id, group_size, keep_id and kept.

    A passage has a row of its own where it is more than what the paragraphs of one group share;
    its `paragraph` is the line it begins in, its group the documents that hold it.
    `paragraph` counts the document's lines from 0. The copies in the document with the
    smallest id, keep_id, stay; removing the others leaves each passage once. Paragraphs that
    occur nowhere else have no row, nor have those below SHORTEST words or without text. Rows
    that repeat an id are one document.
    """
    stage = Stage(documents.sparkSession, "paragraphs")
    lines = paragraphs(documents, doc_id, text)
    known = stage.keep("hashed", _hashed(lines))
    shared = shared_buckets(known.select(F.col("content").alias("id"), "bands").dropDuplicates(["id"]), stage)
    sets = stage.keep("sets", _shingle_sets(shared.select("id").distinct(), lines))
    led, left = leader_links(shared, lambda pairs: _similar(pairs, sets), stage)
    links = led.union(_similar(small_pairs(left), sets)).union(large_links(left, sets, _read, _linked))
    groups = components(stage.keep("similar", links), stage)
    placed = known.select("doc_id", "paragraph", "words", F.col("content").alias("id")).distinct().join(
        groups, "id", "left").withColumn("group_id", F.coalesce("root", "id")).drop("root", "id")
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id")).where(
        "group_size > 1")
    found = stage.keep("repeated", placed.join(sizes, "group_id"))
    passages = stage.keep("passages", shared_passages(documents, stage, doc_id, text))
    found = found.unionByName(_beyond(passages, found).drop("last", "seed"))
    return found.select(F.col("doc_id").alias(doc_id), "paragraph", "words", "group_id", "group_size", "keep_id",
                        (F.col("doc_id") == F.col("keep_id")).alias("kept"))

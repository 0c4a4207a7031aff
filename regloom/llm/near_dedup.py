"""Near-duplicate documents by consistent weighted sampling.

A document is its five-word shingles, weighted by how often they occur in it and
by how rare they are in all documents. Improved consistent weighted sampling
draws from each document shingles that two documents share with a probability
equal to their weighted Jaccard similarity. Bands of two draws form buckets;
pairs from a bucket are verified on their whole shingle sets: first by weight, then
by their plain Jaccard similarity, which decides. Linked documents form a group, of
which one stays.

Rarity is damped to the range LOWEST to 1. Undamped, thousands of near copies
would make their own common text worthless, and one edited word would part them.
With the damping, a pair whose plain Jaccard similarity reaches the threshold
always reaches the weighted one derived from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.learn import batches
from regloom.llm.links import agreement, components, in_large, large_links, shared_buckets, small_pairs
from regloom.llm.shingles import mix, shingles
from regloom.llm.stage import Stage

SIMILARITY = 0.8
BANDS, ROWS = 8, 2       # finds a pair of similarity 0.8 with probability 0.9997
COUNT_BITS = 20          # buckets in which document frequencies are counted
BLOCK = 256              # of these buckets, as many travel in one row
LOWEST = 0.8             # weight of a shingle that every document has
_DRAWS = 16              # bits that choose a shingle's random numbers for a draw
AGREE = 0.4              # share of equal draws below which a pair isn't verified
_WITHIN = np.uint64((1 << 44) - 1)
_EVEN = np.ones(1 << COUNT_BITS, np.float32)


def threshold(similarity: float) -> float:
    """The least weighted similarity of a pair whose plain similarity is the given one."""
    return similarity * LOWEST / (similarity * LOWEST + 1 - similarity)


def weighted_sets(texts: list[bytes], rarity: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, their weights, and how many each text has."""
    found, counts = shingles(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    key, times = np.unique((text << np.uint64(44)) | (found & _WITHIN), return_counts=True)
    shingle = key & _WITHIN
    sizes = np.bincount((key >> np.uint64(44)).astype(np.int64), minlength=len(texts))
    weight = times if rarity is None else times * rarity[_count_bucket(shingle)]
    return shingle, weight.astype(np.float32), sizes


def _count_bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle & shingle.dtype.type((1 << COUNT_BITS) - 1)).astype(np.int64)


def shingle_rarity(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Weight of each count bucket, from the number of documents that hold its shingles.

    Every document counts. Tasks count into a fixed number of buckets, so what is
    shuffled and what reaches the driver (4 MB) does not grow with the vocabulary.
    The usual count of a bucket, which rare shingles fill by chance, is taken off.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(1 << COUNT_BITS, np.int64), 0
        for part in parts:
            texts = [t.encode() for t in part["text"]]
            rows += len(texts)
            for a, b in batches(texts):
                total += np.bincount(_count_bucket(weighted_sets(texts[a:b], None)[0]), minlength=len(total))
        blocks = total.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(1))
        yield pd.DataFrame({"block": [-1, *used], "counts": [np.int64(rows).tobytes(), *(b.tobytes() for b in blocks[used])]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in part["counts"])
        return pd.DataFrame({"block": part["block"].iloc[:1], "counts": [total.tobytes()]})

    schema = "block int, counts binary"
    rows = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(count, schema)
    seen = np.zeros((1 << COUNT_BITS) // BLOCK * BLOCK, np.int64).reshape(-1, BLOCK)
    total = 0
    for block, counts in rows.groupBy("block").applyInPandas(add, schema).collect():
        if block < 0:
            total = int(np.frombuffer(counts, np.int64)[0])
        else:
            seen[block] = np.frombuffer(counts, np.int64)
    seen = np.maximum(1, seen.reshape(-1) - np.median(seen))
    return (1 - (1 - LOWEST) * np.minimum(1, np.log(seen) / np.log(max(2, total)))).astype(np.float32)


def _random_numbers() -> np.ndarray:
    """For each place: r and ln c, both of Gamma(2, 1), and beta, uniform."""
    rng = np.random.default_rng(11)
    r, c = rng.gamma(2, 1, (2, 1 << _DRAWS))
    return np.column_stack([r, np.log(c), rng.random(1 << _DRAWS)]).astype(np.float32)


_NUMBERS = _random_numbers()


def weighted_samples(shingle: np.ndarray, weight: np.ndarray, sizes: np.ndarray, draws: int) -> np.ndarray:
    """One shingle for each text and draw, as 32 bits; 0 for texts without shingles."""
    out = np.zeros((len(sizes), draws), np.int32)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    sizes = sizes[full]
    first = np.cumsum(sizes) - sizes
    text = np.repeat(full, sizes)
    log_weight = np.log(weight)
    short = (mix(shingle) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    for k in range(draws):
        place = mix(shingle + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(64 - _DRAWS)
        r, log_c, beta = _NUMBERS[place.astype(np.int64)].T
        value = log_c - r * (np.floor(log_weight / r + beta) - beta + 1)
        lowest = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, first), sizes))
        out[text[lowest], k] = short[lowest]
    return out


def _signatures(documents: DataFrame, doc_id: str, text: str, rarity: np.ndarray) -> DataFrame:
    def signed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t.encode() for t in part["text"]]
            rows = np.concatenate([weighted_samples(*weighted_sets(texts[a:b], rarity), BANDS * ROWS)
                                   for a, b in batches(texts)])
            pairs = rows.reshape(len(rows), BANDS, ROWS).astype(np.int64).view(np.uint64)
            keys = mix(mix(pairs[:, :, 0]) + pairs[:, :, 1]).view(np.int64)
            yield pd.DataFrame({"id": part["id"], "content": part["content"], "signature": list(rows), "bands": list(keys)})

    body = F.coalesce(F.col(text), F.lit(""))
    return documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("id"), F.md5(body).alias("content"), body.alias("text")).mapInPandas(
        signed, "id long, content string, signature array<int>, bands array<long>")


def _shingle_sets(wanted: DataFrame, documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Sorted shingles of the wanted ids' texts, 32 bits for each occurrence.

    Texts meet the wanted ids in a merge join at every size. The shingles' weights follow
    from them and don't travel.
    """
    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t.encode() for t in part["text"]]
            rows = []
            for a, b in batches(texts):
                found, counts = shingles(texts[a:b])
                rows += [np.sort(x.astype(np.uint32)).tobytes() for x in np.split(found, np.cumsum(counts)[:-1])]
            yield pd.DataFrame({"id": part["id"], "shingles": rows})

    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(wanted.hint("merge"), "id").dropDuplicates(["id"]).mapInPandas(sets, "id long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose Jaccard similarity reaches `similarity`."""
    least = threshold(similarity)

    def near(a: np.ndarray, b: np.ndarray) -> bool:
        return weighted_jaccard(a, b, rarity) >= least and weighted_jaccard(a, b, _EVEN) >= similarity

    def linked(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in parts:
            yield pd.Series([near(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32))
                             for x, y in zip(left, right, strict=True)], dtype="bool")

    a, b = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    return pairs.join(b, "b").join(a, "a").where(F.pandas_udf(linked, "boolean")("sa", "sb")).select("a", "b")


def weighted_jaccard(a: np.ndarray, b: np.ndarray, rarity: np.ndarray) -> float:
    """Similarity of two sorted arrays of shingles, in which a repeated one counts each time."""
    total = rarity[_count_bucket(a)].sum(dtype=np.float64) + rarity[_count_bucket(b)].sum(dtype=np.float64)
    common = np.intersect1d(_numbered(a), _numbered(b), assume_unique=True) >> np.uint64(32)
    shared = rarity[_count_bucket(common)].sum(dtype=np.float64)
    return float(shared / max(1e-9, total - shared))


def _numbered(shingle: np.ndarray) -> np.ndarray:
    """Sorted shingles made distinct: each with the number of equal ones before it."""
    before = np.arange(len(shingle)) - np.searchsorted(shingle, shingle)
    return shingle.astype(np.uint64) << np.uint64(32) | before.astype(np.uint64)


def near_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, group_id, links and kept.

    group_id is the smallest id of the document's group, its own if it has no near
    copy, and that document is the one kept. `links` counts the verified pairs of
    different texts that the document's text is in; from large buckets, only the pairs that
    connect a group are counted. Equal texts are in one group; a
    NULL text counts as empty, and texts without words are alike only if equal. Rows
    without an id are left out; rows that repeat an id get the same result, once.
    """
    stage = Stage(documents.sparkSession, "near-dedup")
    rarity = shingle_rarity(documents, text)
    signed = stage.keep("signatures", _signatures(documents, doc_id, text, rarity))
    texts = signed.groupBy("content").agg(F.min("id").alias("first"))
    own = signed.join(texts, "content").select("id", "first", "signature", "bands")
    distinct = stage.keep("distinct", own.where("id = first AND exists(signature, x -> x <> 0)").select(
        "id", "signature", "bands").dropDuplicates(["id"]))
    shared = shared_buckets(distinct, stage)
    a, b = (distinct.select(F.col("id").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab")
    pairs = stage.keep("pairs", small_pairs(shared).join(a, "a").join(b, "b").where(
        agreement("sa", "sb") >= AGREE).select("a", "b"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(in_large(shared)).distinct()
    sets = stage.keep("sets", _shingle_sets(wanted, documents, doc_id, text))
    large = large_links(shared, sets, lambda x: _numbered(np.frombuffer(x, np.uint32)),
                        lambda common, a, b: common >= similarity * (a + b - common))
    links = stage.keep("similar", _similar(pairs, sets, rarity, similarity).union(large).distinct())
    groups = components(links, stage)
    degree = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count("*").alias("links"))
    groups = groups.withColumnRenamed("id", "first").join(degree, "first", "left")
    result = own.select("id", "first").join(groups, "first", "left").groupBy("id").agg(
        F.min(F.coalesce("root", "first")).alias("group_id"), F.max(F.coalesce("links", F.lit(0))).alias("links"))
    return result.select(F.col("id").alias(doc_id), "group_id", "links", (F.col("id") == F.col("group_id")).alias("kept"))

"""Exact duplicates: texts that are equal but for the case of A to Z.

Texts are grouped by a 128-bit content hash together with the text itself, so
Spark compares the bytes of texts whose hashes agree and a collision can't merge
two of them. Copies are merged before the shuffle, so a text that a third of all
rows share costs one row for each input partition. Rows find their group again
by hash and SHA-256, which are small.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_text(text: str) -> Column:
    """What two texts must have in common to be copies: all but the case of A to Z."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", largest: bool = False,
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of `documents`: doc_id, keep_id, group_size, kept, text_sha256.

    keep_id is the smallest id of the group, or the largest one if `largest`; it is
    NULL only where all ids of a group are. A NULL text counts as empty. Rows that
    repeat an id with the same text are counted, and kept or dropped, alike.
    """
    rows = documents.select(F.col(doc_id).alias("id"), normal_text(text).alias("text"))
    best = F.max if largest else F.min
    groups = rows.groupBy(content_hash(F.col("text")).alias("hash"), "text").agg(
        best("id").alias("keep_id"), F.count("*").alias("group_size")).select(
        "hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    narrow = rows.select("id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return narrow.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(doc_id), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

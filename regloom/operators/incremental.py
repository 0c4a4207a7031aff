"""Insert-only loading: which validated records are new, and which copy wins.

The natural key of a record or a stored row is (entity, title stripped of
white space, created_at, external_link with NULL read as ''), compared
exactly with NULL equal to NULL. A batch row is *stored* when its key equals
that of any stored parent. Of the rows not stored, only the first copy of each
key in listing order (run time, run, page, row) is new.

Both sides are reduced to one row per key, combined map-side, before they
meet, so the anti join compares unique keys: a key listed in a third of all
rows costs one row per map partition, not one task holding them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.functions.text import strip_ws
from regloom.operators.joins import null_safe_join

KEY = ["__k_entity", "__k_title", "__k_created", "__k_link"]
ORDER = ["started_at", "run_id", "page_num", "row_num", "source_id"]

PARENT_COLUMNS = [
    "id", "created_at", "update_at", "is_active", "title", "gtype", "entity",
    "external_link", "rtype_id", "summary", "classification_id",
]


def with_key(df: DataFrame) -> DataFrame:
    """Add the natural key columns."""
    return df.withColumns({
        "__k_entity": F.col("entity"),
        "__k_title": strip_ws(F.col("title")),
        "__k_created": F.col("created_at"),
        "__k_link": F.coalesce(F.col("external_link"), F.lit("")),
    })


def stored_keys(regulations: DataFrame) -> DataFrame:
    """One row per stored key: how many parents hold it and the smallest id."""
    return with_key(regulations.select("id", "entity", "title", "created_at", "external_link")).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("matches"), F.min("id").alias("first_id"))


def first_per_key(batch: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """One row per key: the first copy in ``order`` and the number of copies.

    ``batch`` must already carry the key columns and every ``order`` column.
    """
    payload = [c for c in batch.columns if c not in KEY and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("__first")
    grouped = batch.groupBy(*KEY).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(*KEY, "__first.*", "copies")


def classify_keyed(keyed: DataFrame, regulations: DataFrame) -> DataFrame:
    """Per key of ``first_per_key`` output: whether it is stored, with the
    stored copy count and smallest id. Both sides have unique keys."""
    joined = null_safe_join(keyed, stored_keys(regulations), KEY, "left")
    return joined.withColumn("stored", F.col("matches").isNotNull())


def classify_batch(batch: DataFrame, regulations: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """Per key of the batch: its first copy, copy count and whether it is stored.

    Both inputs are reduced to unique keys first, so this join never meets a
    hot key.
    """
    return classify_keyed(first_per_key(with_key(batch), order), regulations)


def near_keys(regulations: DataFrame, keyed: DataFrame) -> DataFrame:
    """The stored parents whose key is among ``keyed``'s keys.

    With a small batch the planner broadcasts the keys, and the store is
    filtered where it is read.
    """
    return null_safe_join(with_key(regulations), keyed.select(*KEY), KEY, "left_semi").drop(*KEY)


def new_rows(batch: DataFrame, regulations: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """Rows of the batch to insert: first copy of every key not yet stored,
    with the title stripped as it is stored."""
    keyed = first_per_key(with_key(batch), order)
    stored = stored_keys(regulations).select(*KEY)
    fresh = null_safe_join(keyed, stored, KEY, "left_anti")
    return fresh.withColumn("title", F.col("__k_title")).drop(*KEY, "copies")


def stored_duplicates(batch: DataFrame, regulations: DataFrame) -> DataFrame:
    """Every batch row whose key is stored, with the number of stored parents
    holding the key and the smallest such id.

    The stored side has one row per key; a hot key on the batch side is split
    by adaptive skew-join handling.
    """
    return null_safe_join(with_key(batch), stored_keys(regulations), KEY, "inner").drop(*KEY)


def load_counts(classified: DataFrame, regulations: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per entity_id: processed, existing, stored and batch duplicates, inserted."""
    per_entity = classified.groupBy("entity_id").agg(
        F.sum("copies").alias("processed"),
        F.sum(F.when(F.col("stored"), F.col("copies")).otherwise(0)).alias("stored_duplicates"),
        F.sum(F.when(~F.col("stored"), F.col("copies") - 1).otherwise(0)).alias("batch_duplicates"),
        F.count_if(~F.col("stored")).alias("inserted"),
    )
    existing = regulations.groupBy("entity").agg(F.count(F.lit(1)).alias("existing"))
    names = agencies.select("entity_id", F.col("entity_name").alias("entity"))
    existing = names.join(existing, "entity", "left").select(
        "entity_id", F.coalesce("existing", F.lit(0)).alias("existing"))
    return per_entity.join(existing, "entity_id", "left").select(
        "entity_id", "processed", F.coalesce("existing", F.lit(0)).cast("bigint").alias("existing"),
        F.col("stored_duplicates").cast("bigint"), F.col("batch_duplicates").cast("bigint"),
        F.col("inserted").cast("bigint"))

"""Load jobs for the row feed and the read-only questions around a load.

The questions (which records are new, which are stored duplicates, the load
counts and previews) are plans over the validated feed and the store as it
stands; they write nothing. ``load_row_feed`` performs the load into a store
that starts from the folder's tables and writes under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regloom.functions.text import cut
from regloom.operators import incremental as inc
from regloom.operators import loader
from regloom.plans.checks import rule_book, validated_feed
from regloom.session import fresh_work_dir
from regloom.sources.store import Store
from regloom.tables import Tables

ORDER = ["started_at", "run_id", "page_num", "row_num", "source_id"]
NO_SUMMARY = "[Sin resumen]"


def _new_feed_rows(t: Tables) -> DataFrame:
    return inc.new_rows(validated_feed(t), t.regulations, ORDER)


def unstored_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed records whose key is not stored, first copy of each key."""
    return _new_feed_rows(Tables(spark, folder)).select(
        "row_id", "run_id", "created_at", "title", "entity", "external_link", "summary", "rtype_id")


def stored_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed records whose key is already stored, every copy listed."""
    t = Tables(spark, folder)
    return inc.stored_duplicates(validated_feed(t), t.regulations).select("row_id", "run_id", "matches", "first_id")


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency: processed, existing, stored and batch duplicates, inserted."""
    t = Tables(spark, folder)
    classified = inc.classify_batch(validated_feed(t), t.regulations, ORDER)
    return inc.load_counts(classified, t.regulations, t.agencies)


def top_created_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent creation dates among the rows a feed load inserts."""
    counts = _new_feed_rows(Tables(spark, folder)).groupBy("created_at").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc_nulls_first("created_at")).limit(5)
    w = Window.orderBy(F.desc("rows"), F.asc_nulls_first("created_at"))
    return top.select(F.row_number().over(w).alias("rank"), "created_at", "rows")


def insert_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency, the first three stored duplicates and the first ten new
    rows in listing order, cut to preview widths.

    The per-agency top-k runs as a window with a row limit, which Spark
    evaluates partially before the shuffle, so the busiest agency sends at
    most k rows per map partition.
    """
    t = Tables(spark, folder)
    batch = validated_feed(t)
    order = [F.col(c) for c in ORDER]
    dups = inc.stored_duplicates(batch, t.regulations).select(
        "entity_id", F.lit("duplicate").alias("kind"), "row_id", cut(F.col("title"), 50).alias("title"),
        "created_at", F.lit(None).cast("string").alias("external_link"),
        F.lit(None).cast("string").alias("summary"), *ORDER)
    new = inc.new_rows(batch, t.regulations, ORDER).select(
        "entity_id", F.lit("new").alias("kind"), "row_id", cut(F.col("title"), 60).alias("title"),
        "created_at", cut(F.col("external_link"), 50).alias("external_link"),
        F.coalesce(cut(F.col("summary"), 80), F.lit(NO_SUMMARY)).alias("summary"), *ORDER)
    w = Window.partitionBy("entity_id").orderBy(*order)
    first_dups = dups.withColumn("seq", F.row_number().over(w)).where(F.col("seq") <= 3)
    first_new = new.withColumn("seq", F.row_number().over(w)).where(F.col("seq") <= 10)
    return first_dups.unionByName(first_new).select(
        "entity_id", "kind", F.col("seq").cast("int"), "row_id", "title", "created_at", "external_link", "summary")


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency: stored rows under its exact name and their latest date."""
    t = Tables(spark, folder)
    per_entity = t.regulations.groupBy("entity").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("created_at").alias("mark"))
    ag = t.agencies.select("entity_id", "entity_name")
    out = ag.join(per_entity, ag.entity_name == per_entity.entity, "left")
    return out.select("entity_id", "entity_name", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "mark")


def load_feed_into(spark: SparkSession, t: Tables, store: Store, staging: str) -> loader.LoadResult:
    """Validate the whole feed with each run's rule set and load it."""
    book = rule_book(t)
    return loader.load_batch(validated_feed(t, book), store, t.agencies, staging)


def load_row_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a store that starts from the folder's tables; the
    inserted parents are returned from the staged table."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "load-row-feed")
    store = Store(spark, f"{work}/store", base=folder)
    result = load_feed_into(spark, t, store, f"{work}/staging")
    return result.inserted.select(
        "id", "row_id", "run_id", "created_at", "update_at", "is_active", "title", "gtype", "entity",
        "external_link", "rtype_id", "summary", "classification_id")


def rerun_idempotence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed twice into a copy of the store; per agency, rows inserted
    by each load and new parents left without a child."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "rerun-check")
    store = Store(spark, f"{work}/store", base=folder)
    first = load_feed_into(spark, t, store, f"{work}/first")
    second = load_feed_into(spark, t, store, f"{work}/second")
    new_ids = first.inserted.select("id", "entity_id").unionByName(second.inserted.select("id", "entity_id"))
    linked = store.children().select(F.col("regulations_id").alias("id")).distinct()
    orphans = new_ids.join(linked, "id", "left_anti").groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("new_parents_without_child"))
    out = first.metrics.select("entity_id", F.col("inserted").alias("first_inserted")).join(
        second.metrics.select("entity_id", F.col("inserted").alias("second_inserted")), "entity_id", "full")
    out = out.join(orphans, "entity_id", "left")
    return out.select("entity_id", F.coalesce("first_inserted", F.lit(0)).alias("first_inserted"),
                      F.coalesce("second_inserted", F.lit(0)).alias("second_inserted"),
                      F.coalesce("new_parents_without_child", F.lit(0)).cast("bigint").alias(
                          "new_parents_without_child"))

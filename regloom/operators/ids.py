"""Dense sequential ids in listing order, computed in parallel.

A global ``row_number`` would pull every row into one task. Instead the rows
are counted per (run, page, bucket of row numbers), those counts are turned
into offsets with windows partitioned by run and by calendar day, and only
the per-day totals, one row per day, go through a single ordered window. Each
row then gets its bucket's base offset plus its ``row_number`` within the
bucket, so no task ever ranks more than one bucket of one page. The row-level
window and the join to the bucket offsets share one hash partitioning, so the
rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regloom.operators.joins import null_safe_join

# Row numbers per bucket: bounds the rows one task ranks, whatever a page holds.
ROWS_PER_BUCKET = 4096


def assign_ids(df: DataFrame, start: int | Column, id_col: str = "id",
               run_col: str = "run_id", run_time: str = "started_at", page_col: str = "page_num",
               row_order: tuple[str, ...] = ("row_num",), bucket_rows: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``id_col`` = start + rank of the row in (run_time, run, page, *row_order) order.

    The first ``row_order`` column must be numeric; it is bucketed by
    ``bucket_rows``. Run and page keys must be non-NULL.
    """
    before = (Window.unboundedPreceding, -1)
    df = df.withColumn("__bucket", F.floor(F.col(row_order[0]) / F.lit(bucket_rows)).cast("bigint"))
    group = [run_col, page_col, "__bucket"]
    buckets = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"), F.max(run_time).alias("__t"))
    buckets = buckets.withColumn(
        "__bucket_off",
        F.coalesce(F.sum("__n").over(Window.partitionBy(run_col).orderBy(page_col, "__bucket").rowsBetween(*before)),
                   F.lit(0)))
    runs = buckets.groupBy(run_col).agg(F.sum("__n").alias("__rn"), F.max("__t").alias("__t"))
    runs = runs.withColumn("__day", F.to_date("__t"))
    runs = runs.withColumn(
        "__run_off",
        F.coalesce(F.sum("__rn").over(Window.partitionBy("__day").orderBy("__t", run_col).rowsBetween(*before)),
                   F.lit(0)))
    days = runs.groupBy("__day").agg(F.sum("__rn").alias("__dn"))
    # One row per calendar day: the only window without a partition, and the
    # only broadcast, both bounded by the days the runs span.
    days = days.withColumn(
        "__day_off", F.coalesce(F.sum("__dn").over(Window.orderBy("__day").rowsBetween(*before)), F.lit(0)))
    # A run missing from the run table has no time: the day and run joins are null-safe.
    runs = null_safe_join(runs, F.broadcast(days.select("__day", "__day_off")), ["__day"], "inner")
    base = null_safe_join(buckets, runs.select(run_col, "__run_off", "__day_off"), [run_col], "inner").select(
        *group, (F.col("__bucket_off") + F.col("__run_off") + F.col("__day_off")).alias("__base"))
    ranked = df.withColumn("__rn_in_bucket", F.row_number().over(Window.partitionBy(*group).orderBy(*row_order)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # Same keys as the window's partitioning: the rows are not shuffled again.
    out = ranked.join(base, group, "inner")
    return out.withColumn(id_col, (start_col + F.col("__base") + F.col("__rn_in_bucket")).cast("bigint")).drop(
        "__base", "__rn_in_bucket", "__bucket")

"""Ranks and running totals over any number of rows.

A window without a partition key, or with one hot key, sorts all its rows in
one task. Here rows are spread over slices by a hash of their id; the slices'
totals are small and are summed in order, and each slice then counts its own
rows from the total before it. The order within a group is by slice and id: it
is fixed by the data, not by how Spark happened to partition them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def with_running(rows: DataFrame, group: Sequence[str], row_id: str, weight: Column | None = None,
                 slices: int = SLICES, rank: str = "rank", before: str = "before") -> DataFrame:
    """Adds `rank` (rows before this one in its group) and `before` (their weight).

    `row_id` must tell the rows of a group apart. `weight` defaults to 1; a NULL
    weight counts as 0. An empty table stays empty. `slices` bounds the rows one
    task sorts: a group's rows divided by it.
    """
    weighed = rows.withColumns({
        "_slice": F.pmod(F.xxhash64(F.col(row_id)), F.lit(slices)).cast("int"),
        "_weight": F.coalesce(weight.cast("long"), F.lit(0)) if weight is not None else F.lit(1).cast("long"),
    })
    keys = [*group, "_slice"]
    totals = weighed.groupBy(*keys).agg(F.count("*").alias("_n"), F.sum("_weight").alias("_w"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(c).alias(f"_at_{c}") for c in keys],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_w0"))
    within = Window.partitionBy(*keys).orderBy(row_id)
    counted = weighed.withColumns({
        "_n1": F.row_number().over(within) - 1,
        "_w1": F.sum("_weight").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_weight"),
    })
    on = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) if c in group else F.col(c) == F.col(f"_at_{c}") for c in keys]
    joined = counted.join(starts, on)
    return joined.select(*rows.columns, (F.col("_n0") + F.col("_n1")).alias(rank),
                         (F.col("_w0") + F.col("_w1")).alias(before))

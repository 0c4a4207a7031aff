"""Groups of rows that are tied directly or over a chain of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.operators.loader import stage


def connected_groups(ties: DataFrame, staging: str) -> DataFrame:
    """One row (id, root) for every id in ``ties`` (a, b); root is the smallest id of its group.

    A round ties each id's larger neighbours to the smallest id it knows, then
    its smaller ones, so chains shorten by about half and a group ends as a
    star around its root. Every round is a written table. An id with very many
    ties meets one row in each join, so adaptive execution can split it.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    ties = stage(ties.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 f"{staging}/round-0")
    before, number = None, 0
    while True:
        state = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, number = state, number + 1
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = smallest(larger)
        smaller = larger.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ties = stage(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), f"{staging}/round-{number}")
    return ties.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        ties.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())

"""Join helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_dimension(df: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a dimension table (agencies, runs, rule sets).

    The planner chooses: it broadcasts the side whose estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, and
    adaptive execution turns a shuffle join into a broadcast once the real
    size is known. So a dimension that grows with the data falls back to a
    shuffle join instead of exhausting executor memory.
    """
    return df.join(dim, on, how)


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Join on ``cols`` with NULL equal to NULL; the result keeps the left key
    columns only."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols])
    out = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*[f"__r_{c}" for c in cols])

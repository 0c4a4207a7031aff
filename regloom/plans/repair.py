"""Repair of a whole store: names, repeated loads and lost children in one go.

Mending one kind of damage uncovers another. Two copies of a regulation may
only show once their entity is spelled alike, and merging them brings together
children that say the same. So the steps run in a fixed order over written
tables: spelling, merging, moving, then filling in what is missing. The result
is a new version of both tables; the damaged ones are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.functions.text import strip_ws
from regloom.operators.joins import join_dimension
from regloom.operators.loader import max_id, missing_children, stage
from regloom.plans.reports import duplicate_parents, name_variants
from regloom.session import fresh_work_dir
from regloom.sources.store import CHILD_COLUMNS, PARENT_COLUMNS, Store
from regloom.tables import Tables

COMPONENT_ID = 7  # of the child that a parent without children gets


def with_agency_names(parents: DataFrame, agencies: DataFrame) -> DataFrame:
    """Parents with every variant of an agency's name replaced by the name, and titles stripped."""
    names = name_variants(parents, agencies).join(agencies.select("entity_id", "entity_name"), "entity_id").select(
        F.col("variant").alias("entity"), F.col("entity_name").alias("__name"))
    return join_dimension(parents, names, "entity").withColumns({
        "entity": F.coalesce("__name", "entity"), "title": strip_ws(F.col("title"))}).select(*PARENT_COLUMNS)


def moved_children(parents: DataFrame, children: DataFrame, merged: DataFrame) -> DataFrame:
    """Children of known parents, at the parent that was kept, each component once by its smallest id.

    Repeated components are merged before the joins as well, so a parent with
    very many children sends one row for each component it has.
    """
    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy("regulations_id", "components_id").agg(F.min("id").alias("id"))

    known = once(children).join(parents.select(F.col("id").alias("regulations_id")), "regulations_id", "left_semi")
    at = merged.select(F.col("removed_id").alias("regulations_id"), "kept_id")
    return once(known.join(at, "regulations_id", "left").withColumn(
        "regulations_id", F.coalesce("kept_id", "regulations_id"))).select(*CHILD_COLUMNS)


def repair(store: Store, agencies: DataFrame, staging: str, version: str = "repaired") -> tuple[DataFrame, Store]:
    """Writes the repaired tables as a new version of ``store``.

    Returns the parents merged away (removed_id, kept_id) and the store that
    reads the new version. Repairing that one changes neither table.
    """
    named = stage(with_agency_names(store.parents(), agencies), f"{staging}/named")
    merged = stage(duplicate_parents(named), f"{staging}/merged")
    children = store.children()
    kept = named.join(merged.select(F.col("removed_id").alias("id")), "id", "left_anti")
    moved = stage(moved_children(named, children, merged), f"{staging}/moved")
    added = missing_children(kept, moved, COMPONENT_ID, start=max_id(children))
    return merged, store.rewrite(kept, moved.unionByName(added), version)


def repair_store(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the folder's store; per remaining parent, the parents merged into it and its children."""
    work = fresh_work_dir(spark, "repair-store")
    merged, repaired = repair(Store(spark, f"{work}/store", base=folder), Tables(spark, folder).agencies, f"{work}/staging")
    gone = merged.groupBy(F.col("kept_id").alias("id")).agg(F.count(F.lit(1)).alias("merged"))
    children = repaired.children().groupBy(F.col("regulations_id").alias("id")).agg(F.count(F.lit(1)).alias("children"))
    return repaired.parents().select("id", "entity", "title").join(gone, "id", "left").join(children, "id", "left").select(
        "id", "entity", "title", F.coalesce("merged", F.lit(0)).cast("bigint").alias("merged"),
        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"))

"""The idempotent load: new parents with dense ids, and one child each.

Steps, each a Spark job:

1. Reduce the batch to one staged row per key (first copy, copy count) and
   classify it against the store: stored or not. With metrics, the
   classification is staged too, so counts and new rows share one pass.
2. Give the new rows ids continuing from the store's largest id, in listing
   order, and stage them with their ids. Both appends read this staged table,
   so appending parents cannot change which rows get children.
3. Append the parents, then the children. Child ids continue from the largest
   child id, running against parent ids as the store has always written them.

A batch loaded twice inserts nothing the second time: every key it holds is
stored after the first load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.operators import incremental as inc
from regloom.operators.ids import assign_ids
from regloom.operators.joins import join_dimension
from regloom.sources.store import Store


@dataclass
class LoadResult:
    inserted: DataFrame   # staged new parents with their ids and source columns
    metrics: DataFrame | None  # per entity_id load counts
    count: int
    start: int  # largest parent id before the load


def max_id(df: DataFrame) -> int:
    """The largest id, 0 at least: new ids are above it."""
    return max(0, df.agg(F.max("id")).first()[0] or 0)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: the written table is the
    lineage cut, and any later job reads exactly these rows."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def plan_new_parents(batch: DataFrame, store: Store, staging: str, order: list[str] = inc.ORDER,
                     with_metrics: bool = True, start: int | None = None) -> tuple[DataFrame | None, DataFrame, int]:
    """(classified keys or None, new rows with ids, largest id before them).

    The batch is reduced to one staged row per key, and only the stored parents
    holding one of its keys take part in the comparison. The key table is
    written first, so the planner knows its size and broadcasts it only if it
    is small. ``order`` decides which copy of a key is kept; ids always follow
    listing order (run time, run, page, row). ``start`` is the store's largest
    id where the caller knows it already.
    """
    parents = store.parents()
    start = max_id(parents) if start is None else start
    keyed = stage(inc.first_per_key(inc.with_key(batch), order), f"{staging}/keys")
    classified = inc.classify_keyed(keyed, inc.near_keys(parents, keyed))
    if with_metrics:
        classified = stage(classified, f"{staging}/classified")
    fresh = classified.where(~F.col("stored")).withColumn("title", F.col("__k_title")).drop(
        *inc.KEY, "copies", "matches", "first_id", "stored")
    with_ids = assign_ids(fresh, start, row_order=("row_num", "source_id"))
    return (classified if with_metrics else None), with_ids, start


def load_batch(batch: DataFrame, store: Store, agencies: DataFrame, staging: str,
               order: list[str] = inc.ORDER, with_metrics: bool = True, entity: str | None = None) -> LoadResult:
    """Insert the batch's unseen records into ``store``.

    ``batch`` holds validated records with ``entity_id``, ``run_id``,
    ``started_at``, ``page_num``, ``row_num`` and ``source_id``. With
    ``entity``, rows of other entities are ignored and not counted. An empty
    set of new rows skips both writes. Write errors propagate.
    """
    if entity is not None:
        batch = batch.where(F.col("entity") == entity)
    classified, with_ids, start = plan_new_parents(batch, store, staging, order, with_metrics)
    staged = stage(with_ids, f"{staging}/parents")
    metrics = stage(inc.load_counts(classified, store.parents(), agencies), f"{staging}/metrics") \
        if with_metrics else None
    n = staged.count()
    if n:
        store.append_parents(staged)
        child_start = max_id(store.children())
        components = agencies.select("entity_id", F.col("component_id").alias("components_id"))
        kids = join_dimension(staged.select("id", "entity_id"), components, "entity_id", "left")
        top = start + n
        store.append_children(kids.select(
            (F.lit(child_start) + F.lit(top) - F.col("id") + 1).cast("bigint").alias("id"),
            F.col("id").alias("regulations_id"), F.col("components_id").cast("int")))
    return LoadResult(staged, metrics, n, start)


def missing_children(parents: DataFrame, children: DataFrame, component_id: int = 7,
                     start: int | None = None) -> DataFrame:
    """Parents with no child row, each given its child: ids continue from the
    largest child id, or from ``start``, largest parent id first."""
    orphans = parents.select("id").join(
        children.select(F.col("regulations_id").alias("id")).where(F.col("id").isNotNull()).distinct(),
        "id", "left_anti")
    start = max_id(children) if start is None else start
    # Ranks of parent ids (descending) via the same parallel id scheme: one
    # pseudo-run, pages of 100,000 ids.
    ranked = orphans.withColumns({
        "run_id": F.lit(0).cast("bigint"),
        "started_at": F.lit(None).cast("timestamp_ntz"),
        "page_num": F.floor(-F.col("id") / F.lit(100_000)).cast("bigint"),
        "row_num": -F.col("id"),
    })
    ranked = ranked.withColumnRenamed("id", "regulations_id")
    with_ids = assign_ids(ranked, start, row_order=("row_num",))
    return with_ids.select("id", "regulations_id", F.lit(component_id).cast("int").alias("components_id"))


def repair_children(spark: SparkSession, store: Store, component_id: int = 7) -> DataFrame:
    """Append the missing child of every parent that has none; returns them."""
    staging = f"{store.root}/_repair-{uuid.uuid4().hex[:12]}"
    fresh = stage(missing_children(store.parents(), store.children(), component_id), staging)
    if fresh.take(1):
        store.append_children(fresh)
    return fresh


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class LoadLedger:
    """Exactly-once loading of named units (a period of runs, a stream
    micro-batch) into a store.

    A unit's new parents are written with their ids, and the unit is planned,
    before anything is appended to the store. A load that stopped at any point
    is finished from that plan: only ids the store lacks are appended, then the
    children, then the unit is recorded as done. So a restarted job leaves the
    same tables, and reports the same rows, as one that never stopped.
    """

    def __init__(self, spark: SparkSession, store: Store, root: str):
        self.spark, self.store, self.root = spark, store, root.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        return read_written(self.spark, f"{self.root}/{name}")

    def _of_done_units(self, name: str) -> DataFrame | None:
        rows, done = self._read(name), self._read("done")
        if rows is None or done is None:
            return None
        return rows.join(done.select("unit", "attempt").distinct(), ["unit", "attempt"], "left_semi")

    def loaded_runs(self) -> DataFrame | None:
        """Per run of a finished unit, the parents it inserted, each with one
        child: (unit, run_id, parents). Runs without a new record are included if
        the load was told of them."""
        runs = self._of_done_units("runs")
        return None if runs is None else runs.select("unit", "run_id", "parents")

    def inserted(self) -> DataFrame | None:
        """Every parent inserted by finished units."""
        rows = self._of_done_units("parents")
        return None if rows is None else rows.drop("unit", "attempt", "components_id")

    def is_done(self, unit: str) -> bool:
        done = self._read("done")
        return done is not None and bool(done.where(F.col("unit") == unit).take(1))

    def _largest_ids(self) -> tuple[int, int]:
        """The store's largest parent and child ids; only the first unit scans the store for them."""
        done = self._read("done")
        if done is None:
            return max_id(self.store.parents()), max_id(self.store.children())
        return tuple(done.agg(F.max("top_id"), F.max("top_child")).first())

    def finish_interrupted(self) -> None:
        """Completes a planned unit that was not recorded as done."""
        planned, done = self._read("planned"), self._read("done")
        if planned is None:
            return
        if done is not None:
            planned = planned.join(done.select("unit"), "unit", "left_anti")
        for plan in planned.collect():  # a single writer leaves one at most
            self._append(plan.unit, plan.attempt, plan.start, plan.child_start, plan.rows, resumed=True)

    def _append(self, unit: str, attempt: str, start: int, child_start: int, rows: int, resumed: bool = False) -> None:
        if rows:
            staged = self.spark.read.parquet(f"{self.root}/parents/unit={unit}/attempt={attempt}")
            children = staged.select(
                (F.lit(child_start + start + rows + 1) - F.col("id")).cast("bigint").alias("id"),
                F.col("id").alias("regulations_id"), "components_id")
            if resumed:
                staged = staged.join(self.store.parents().where(F.col("id") > start).select("id"), "id", "left_anti")
                children = children.join(
                    self.store.children().where(F.col("id") > child_start).select("id"), "id", "left_anti")
            self.store.append_parents(staged)
            self.store.append_children(children)
        self.spark.createDataFrame([(unit, attempt, start + rows, child_start + rows)],
                                   "unit string, attempt string, top_id long, top_child long").write.mode(
            "append").parquet(f"{self.root}/done")

    def load(self, unit: str, batch: DataFrame, agencies: DataFrame, order: list[str] = inc.ORDER,
             runs: DataFrame | None = None, checked: bool = False) -> int | None:
        """Loads ``batch`` as ``unit`` and returns the parents inserted; None if the unit is done.

        Each run's count is recorded with the unit, also those of ``runs`` without a new record. ``checked`` says the caller has
        already finished any interrupted unit and knows this one to be new.
        """
        if not checked:
            self.finish_interrupted()
            if self.is_done(unit):
                return None
        attempt = f"a{uuid.uuid4().hex[:12]}"
        start, child_start = self._largest_ids()
        _, with_ids, _ = plan_new_parents(batch, self.store, f"{self.root}/staging/{unit}-{attempt}", order,
                                          with_metrics=False, start=start)
        components = agencies.select("entity_id", F.col("component_id").cast("int").alias("components_id"))
        staged = stage(join_dimension(with_ids, components, "entity_id", "left"),
                       f"{self.root}/parents/unit={unit}/attempt={attempt}")
        per_run = staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("parents"))
        if runs is not None:
            per_run = runs.select("run_id").distinct().join(per_run, "run_id", "left").na.fill(0, ["parents"])
        counts = stage(per_run, f"{self.root}/runs/unit={unit}/attempt={attempt}")
        rows = counts.agg(F.coalesce(F.sum("parents"), F.lit(0))).first()[0]
        self.spark.createDataFrame([(unit, attempt, start, child_start, rows)],
                                   "unit string, attempt string, start long, child_start long, rows long").write.mode(
            "append").parquet(f"{self.root}/planned")
        self._append(unit, attempt, start, child_start, rows)
        return rows

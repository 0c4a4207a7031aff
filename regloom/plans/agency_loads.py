"""Loads of one agency at a time into a store that keeps the agencies apart."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.operators import incremental as inc
from regloom.operators import validation as val
from regloom.operators.ids import assign_ids
from regloom.operators.joins import null_safe_join
from regloom.operators.loader import max_id
from regloom.plans.checks import rule_book
from regloom.plans.pages import all_records
from regloom.session import fresh_work_dir
from regloom.sources.store import AgencyStore, Store
from regloom.tables import Tables

RECEIPT = ("entity_id bigint, processed bigint, existing bigint, duplicates bigint, inserted bigint, children bigint, "
           "first_id bigint, last_id bigint")


@dataclass
class Receipt:
    """What one agency's load found and appended."""

    entity_id: int
    processed: int
    existing: int
    duplicates: int
    inserted: int
    children: int
    first_id: int | None
    last_id: int | None


class AgencyLoader:
    """Loads validated records agency by agency.

    ``batch`` is written once, apart by agency. A load reads its agency's part
    and folder of the store, and its parents are one append, its children
    another. The new ids are known from the number of parents that the append
    returns, so nothing is scanned for them. If a load fails, those before it
    stay; a new loader first adds the children that it may have left out.
    """

    def __init__(self, store: AgencyStore, batch: DataFrame, agencies: DataFrame, work: str):
        self.spark, self.store, self.path = store.spark, store, f"{work}/records"
        self.agencies = {row.entity_id: row for row in agencies.collect()}  # configuration
        self.schema = batch.drop("entity_id").schema
        batch.write.partitionBy("entity_id").parquet(self.path)
        self.processed = dict(self.spark.read.schema(batch.schema).parquet(self.path).groupBy("entity_id").count().collect())
        self.last_id, self.last_child = max_id(store.parents()), max_id(store.children())
        names = [row.entity_name for row in self.agencies.values()]
        self.existing = dict(store.parents().where(F.col("entity").isin(names)).groupBy("entity").count().collect())
        self._finish_interrupted()

    def _finish_interrupted(self) -> None:
        """Adds the children of a load that ended between its two appends: its ids are above all that have one."""
        linked = self.store.children().agg(F.max("regulations_id")).first()[0] or 0
        start = max(0, linked, self.store.given_id())
        if self.last_id > start:
            entity = self.store.parents().where(F.col("id") == self.last_id).first().entity
            self._append_children(start, self.last_id - start, self.agencies[self.store.folders[entity]].component_id)

    def load(self, entity_id: int) -> Receipt:
        """Appends the agency's unseen records, one child each, and says what it did."""
        agency = self.agencies[entity_id]
        stored = self.store.parents(agency.entity_name)
        existing, processed = self.existing.get(agency.entity_name, 0), self.processed.get(entity_id, 0)
        if not processed:
            return Receipt(entity_id, 0, existing, 0, 0, 0, None, None)
        batch = self.spark.read.schema(self.schema).parquet(f"{self.path}/entity_id={entity_id}")
        keyed = inc.first_per_key(inc.with_key(batch))
        fresh = null_safe_join(keyed, inc.stored_keys(stored).select(*inc.KEY), inc.KEY, "left_anti")
        start = self.last_id
        new = assign_ids(fresh.withColumn("title", F.col("__k_title")), start, row_order=("row_num", "source_id"))
        parents = self.store.append_agency(agency.entity_name, new)
        self.last_id += parents
        self.existing[agency.entity_name] = existing + parents
        children = self._append_children(start, parents, agency.component_id)
        return Receipt(entity_id, processed, existing, processed - parents, parents, children,
                       start + 1 if parents else None, self.last_id if parents else None)

    def _append_children(self, start: int, parents: int, component_id: int) -> int:
        """One child for each of the ids after ``start``, numbered against them."""
        if not parents:
            return 0
        top = self.last_child + start + parents + 1
        added = self.store.append_children(self.spark.range(start + 1, start + parents + 1).select(
            (F.lit(top) - F.col("id")).alias("id"), F.col("id").alias("regulations_id"),
            F.lit(component_id).cast("int").alias("components_id")))
        self.last_child += added
        return added

    def load_all(self, entity_ids: Iterable[int] | None = None) -> list[Receipt]:
        """Loads the agencies, by default all, in the order of their ids."""
        return [self.load(i) for i in sorted(self.agencies if entity_ids is None else entity_ids)]


def load_by_agency(spark: SparkSession, folder: str, entity_id: int | None = None) -> DataFrame:
    """Load the records of one agency, or of each in turn, and return a receipt for every load."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "load-by-agency")
    store = AgencyStore(spark, f"{work}/store", t.agencies)
    given = Store(spark, f"{work}/none", base=folder)
    store.lay_out(given.parents(), given.children())
    loader = AgencyLoader(store, val.validate(all_records(t), rule_book(t)), t.agencies, work)
    receipts = loader.load_all(None if entity_id is None else [entity_id])
    return spark.createDataFrame([astuple(r) for r in receipts], RECEIPT)

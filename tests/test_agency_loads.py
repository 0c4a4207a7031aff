"""Loads of single agencies against one load of everything, and after a stop."""

import pytest
from pyspark.sql import functions as F

from regloom.operators import incremental as inc
from regloom.operators import validation as val
from regloom.plans.agency_loads import AgencyLoader, load_by_agency
from regloom.plans.checks import rule_book
from regloom.plans.pages import all_records
from regloom.sources.store import AgencyStore, Store, append_counted
from regloom.tables import Tables


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    """All agencies loaded, with the first attempt stopped between the appends of the third one."""
    t, root = Tables(spark, sf001), str(tmp_path_factory.mktemp("agencies"))
    store = AgencyStore(spark, f"{root}/store", t.agencies)
    store.lay_out(t.regulations, t.regulations_component)
    valid = val.validate(all_records(t), rule_book(t))
    busy = sorted(r.entity_id for r in inc.new_rows(valid, t.regulations).select("entity_id").distinct().collect())
    first = AgencyLoader(store, valid, t.agencies, f"{root}/first")
    done = first.load_all(busy[:2])
    first._append_children = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        first.load(busy[2])
    again = AgencyLoader(store, valid, t.agencies, f"{root}/second").load_all()
    return t, store, valid, done, again


def test_every_agency_gets_its_unseen_records(loaded):
    t, store, valid, done, again = loaded
    new = inc.new_rows(valid, t.regulations)
    want = dict(new.groupBy("entity_id").count().collect())
    totals = dict(valid.groupBy("entity_id").count().collect())
    old = dict(t.regulations.groupBy("entity").count().collect())
    names = dict(t.agencies.select("entity_id", "entity_name").collect())
    first = sorted(want)[:3]
    assert [r.inserted for r in done] == [want[i] for i in first[:2]]
    assert [r.inserted for r in again] == [0 if i in first else want.get(i, 0) for i in sorted(names)]
    assert all(r.processed == totals.get(r.entity_id, 0) == r.duplicates + r.inserted and r.children == r.inserted
               for r in done + again)
    assert all(r.existing == old.get(names[r.entity_id], 0) + (want[r.entity_id] if r.entity_id in first else 0) for r in again)
    ids = [r.id for r in store.parents().select("id").where(F.col("id") > store.given_id()).orderBy("id").collect()]
    assert ids == list(range(store.given_id() + 1, store.given_id() + sum(want.values()) + 1))


def test_a_stopped_load_gets_its_children(loaded):
    t, store = loaded[:2]
    added = store.children().join(t.regulations_component.select("id"), "id", "left_anti")
    per_parent = added.groupBy("regulations_id").count().collect()
    new = store.parents().where(F.col("id") > store.given_id()).count()
    assert len(per_parent) == new and all(r["count"] == 1 for r in per_parent)
    assert store.children().count() == store.children().select("id").distinct().count()


def test_a_load_reads_one_agency_folder(loaded):
    t, store = loaded[:2]
    name = t.agencies.where("entity_id = 5").first().entity_name
    assert all("/agency_id=5/" in path for path in store.parents(name).inputFiles())
    assert sorted(r.id for r in store.parents(name).where(F.col("id") <= store.given_id()).collect()) == sorted(
        r.id for r in t.regulations.where(F.col("entity") == name).collect())


def test_appends_return_their_rows(spark, scratch):
    assert append_counted(spark.range(1234).repartition(7), f"{scratch}/t") == 1234
    assert append_counted(spark.range(0), f"{scratch}/t") == 0
    store = Store(spark, f"{scratch}/store")
    assert store.append_children(spark.createDataFrame([(1, 1, 7)], "id long, regulations_id long, components_id int")) == 1


def test_one_agency_alone(spark, sf001):
    [row] = load_by_agency(spark, sf001, 4).collect()
    assert row.entity_id == 4 and row.processed == row.duplicates + row.inserted

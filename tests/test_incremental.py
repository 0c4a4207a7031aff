"""Keys, keep-first dedup, dense ids and the idempotent load, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regloom.operators import incremental as inc
from regloom.operators.ids import assign_ids
from regloom.operators.loader import LoadLedger, load_batch, missing_children
from regloom.sources.store import Store
from regloom import schemas

T0 = dt.datetime(2025, 7, 1, 8, 0, 0)
BATCH = ("source_id bigint, run_id bigint, entity_id bigint, page_num bigint, row_num int, started_at timestamp_ntz, "
         "created_at timestamp_ntz, update_at timestamp_ntz, is_active boolean, title string, gtype string, "
         "entity string, external_link string, rtype_id int, summary string, classification_id int")
D = dt.datetime(2022, 7, 29)


def batch_row(sid, run, page, row, title, link, entity="E", when=T0, created=D):
    return (sid, run, 1, page, row, when, created, when, True, title, "link", entity, link, 14, None, 13)


def parents(spark, rows):
    return spark.createDataFrame(rows, schemas.REGULATIONS)


def stored(i, title, link, entity="E", created=D):
    return (i, created, T0, True, title, "link", entity, link, 14, None, 13)


def test_key_semantics(spark):
    regs = parents(spark, [stored(1, "A ", "https://a.co/a"), stored(2, "B", None), stored(3, "C", "https://a.co/c", "X")])
    batch = spark.createDataFrame([
        batch_row(10, 1, 0, 1, "A", "https://a.co/a"),   # stored (title stripped on both sides)
        batch_row(11, 1, 0, 2, "A", "https://a.co/a"),   # stored again: second stored duplicate
        batch_row(12, 1, 0, 3, "B", ""),                 # '' equals the stored NULL link
        batch_row(13, 1, 0, 4, "C", "https://a.co/c"),   # stored only under another entity: new
        batch_row(14, 1, 1, 1, "N", "https://a.co/n"),   # new
        batch_row(15, 2, 0, 1, "N", "https://a.co/n", when=T0 + dt.timedelta(days=1)),  # later copy
    ], BATCH)
    new = inc.new_rows(batch, regs).orderBy("source_id").collect()
    assert [r.source_id for r in new] == [13, 14]
    dups = inc.stored_duplicates(batch, regs).orderBy("source_id").collect()
    assert [(r.source_id, r.matches, r.first_id) for r in dups] == [(10, 1, 1), (11, 1, 1), (12, 1, 2)]


def test_first_copy_follows_listing_order_not_input_order(spark):
    rows = [batch_row(20 + i, run, 0, 1, "K", "https://a.co/k", when=T0 + dt.timedelta(hours=h))
            for i, (run, h) in enumerate([(5, 3), (3, 1), (4, 2)])]
    batch = spark.createDataFrame(rows, BATCH).repartition(3)
    new = inc.new_rows(batch, parents(spark, [])).collect()
    assert [r.run_id for r in new] == [3]


def test_assign_ids_dense_and_ordered(spark):
    rows = []
    for run in range(1, 6):
        for page in range(3):
            for row in range(1, 4):
                rows.append((run, page, row, T0 + dt.timedelta(days=run // 2, hours=-run)))
    df = spark.createDataFrame(rows, "run_id bigint, page_num bigint, row_num int, started_at timestamp_ntz")
    for bucket_rows in (4096, 2):
        out = assign_ids(df.repartition(4), 100, bucket_rows=bucket_rows).orderBy("id").collect()
        assert [r.id for r in out] == list(range(101, 101 + len(rows)))
        keys = [(r.started_at, r.run_id, r.page_num, r.row_num) for r in out]
        assert keys == sorted(keys)


def test_load_is_idempotent_and_children_run_against_parents(spark, scratch):
    base = parents(spark, [stored(1, "Old", "https://a.co/o")])
    store = Store(spark, f"{scratch}/store")
    store.append_parents(base)
    store.append_children(spark.createDataFrame([(1, 1, 7)], schemas.REGULATIONS_COMPONENT))
    agencies = spark.createDataFrame([(1, "E", "https://a.co", "https://a.co/l", 10, 13, 7)], schemas.AGENCIES)
    batch = spark.createDataFrame([batch_row(30 + i, 1, 0, i, f"T{i}", f"https://a.co/{i}") for i in range(1, 4)]
                                  + [batch_row(40, 1, 0, 9, "Old", "https://a.co/o")], BATCH)
    first = load_batch(batch, store, agencies, f"{scratch}/s1")
    assert first.count == 3
    assert sorted(r.id for r in store.parents().collect()) == [1, 2, 3, 4]
    kids = {r.regulations_id: r.id for r in store.children().collect()}
    assert kids == {1: 1, 4: 2, 3: 3, 2: 4}
    second = load_batch(batch, store, agencies, f"{scratch}/s2")
    assert second.count == 0 and store.parents().count() == 4 and store.children().count() == 4
    m = {r.entity_id: r for r in first.metrics.collect()}[1]
    assert (m.processed, m.existing, m.stored_duplicates, m.batch_duplicates, m.inserted) == (4, 1, 1, 0, 3)


def test_missing_children_largest_parent_first(spark):
    regs = parents(spark, [stored(i, f"T{i}", None) for i in (1, 2, 3, 4, 5)])
    kids = spark.createDataFrame([(10, 2, 7), (11, None, 7)], schemas.REGULATIONS_COMPONENT)
    got = {r.regulations_id: r.id for r in missing_children(regs, kids).collect()}
    assert got == {5: 12, 4: 13, 3: 14, 1: 15}


@pytest.mark.parametrize("stop", ["append_parents", "append_children", "after_parents", "after_children"])
def test_ledger_completes_an_interrupted_unit(spark, scratch, monkeypatch, stop):
    """A load stopped before or after each append ends as one that never stopped."""
    store = Store(spark, f"{scratch}/store")
    store.create_missing()
    agencies = spark.createDataFrame([(1, "E", "https://a.co", "https://a.co/l", 10, 13, 9)], schemas.AGENCIES)
    ledger = LoadLedger(spark, store, f"{scratch}/ledger")
    batch = spark.createDataFrame([batch_row(50 + i, 1, 0, i, f"T{i}", f"https://a.co/{i}") for i in range(1, 4)],
                                  BATCH)
    name = stop.replace("after", "append")
    append = getattr(store, name)

    def broken(rows):
        if stop.startswith("after"):
            append(rows)
        raise OSError("stopped")

    monkeypatch.setattr(store, name, broken)
    with pytest.raises(OSError):
        ledger.load("u1", batch, agencies, runs=batch)
    monkeypatch.undo()
    assert ledger.load("u1", batch, agencies, runs=batch) is None
    assert sorted((r.regulations_id, r.id, r.components_id) for r in store.children().collect()) == [
        (1, 3, 9), (2, 2, 9), (3, 1, 9)]
    assert sorted(r.id for r in store.parents().collect()) == [1, 2, 3]
    assert sorted((r.id, r.title) for r in ledger.inserted().collect()) == [(1, "T1"), (2, "T2"), (3, "T3")]
    assert [r.run_id for r in ledger.loaded_runs().collect()] == [1]


def test_store_rejects_null_ids(spark, scratch):
    with pytest.raises(Exception, match="id must not be NULL"):
        Store(spark, f"{scratch}/store").append_parents(parents(spark, [stored(1, "T", None)]).withColumn(
            "id", F.lit(None).cast("bigint")))

"""The repair of a damaged store, on rows built here and against plain Python loops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regloom import schemas
from regloom.plans import repair
from regloom.sources.store import Store
from regloom.tables import Tables

D = dt.datetime(2022, 7, 29)


def parent(i, title, entity="Año", link="https://a.co/a", summary=None):
    return (i, D, D, True, title, "link", entity, link, 14, summary, 13)


@pytest.fixture()
def damaged(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    spark.createDataFrame([
        parent(1, "A", summary="first"), parent(2, " A\t", "ANO"), parent(3, "A", "año", summary="third"), parent(4, "B"),
        parent(5, "A", "Other"), parent(6, "A", None), parent(7, None, None, None), parent(8, None, None, ""),
    ], schemas.REGULATIONS).write.parquet(store.path("regulations"))
    spark.createDataFrame([
        (1, 2, 7), (2, 1, 7), (3, 3, 10), (4, 3, None), (5, 1, None), (6, None, 7), (7, 99, 7), (8, 5, 7), (9, 5, 7), (50, 99, 1),
    ], schemas.REGULATIONS_COMPONENT).write.parquet(store.path("regulations_component"))
    return store


def agencies(spark):
    return spark.createDataFrame([(1, "Año", "", "", 10, 13, 7), (2, "Xé", "", "", 10, 13, 7), (3, "xe", "", "", 10, 13, 7)],
                                 schemas.AGENCIES)


def test_names_copies_and_children(spark, damaged, scratch):
    merged, repaired = repair.repair(damaged, agencies(spark), f"{scratch}/a")
    assert sorted(map(tuple, merged.collect())) == [(2, 1), (3, 1), (8, 7)]
    rows = {r.id: r for r in repaired.parents().collect()}
    assert sorted(rows) == [1, 4, 5, 6, 7] and rows[1].entity == "Año" and rows[1].summary == "first"
    children = sorted(map(tuple, repaired.children().collect()))
    assert children == [(1, 1, 7), (3, 1, 10), (4, 1, None), (8, 5, 7), (51, 7, 7), (52, 6, 7), (53, 4, 7)]


def test_a_second_repair_changes_nothing(spark, damaged, scratch):
    _, once = repair.repair(damaged, agencies(spark), f"{scratch}/a")
    merged, twice = repair.repair(once, agencies(spark), f"{scratch}/b", "again")
    assert merged.count() == 0
    for name in ("parents", "children"):
        assert sorted(map(repr, getattr(once, name)().collect())) == sorted(map(repr, getattr(twice, name)().collect()))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_every_parent_is_kept_or_merged(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    total = repair.repair_store(spark, folder).agg(F.count("*"), F.sum("merged"), F.min("children")).first()
    assert total[0] + total[1] == Tables(spark, folder).regulations.count() and total[2] >= 1

"""Sinks checked by writing and reading back: CSV exports and the store."""

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from regloom import schemas
from regloom.plans import reports, restore
from regloom.sources import csv as csv_sink
from regloom.sources.store import Store
from regloom.tables import Tables


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1, 'con, coma', True, dt.datetime(2022, 7, 29, 1, 2, 3)), (2, 'comillas "dobles"', False, None),
         (3, "", None, dt.datetime(2022, 1, 1)), (4, None, True, None), (5, "línea\nnueva", True, None)],
        "id bigint, t string, b boolean, ts timestamp_ntz")
    assert csv_sink.write_csv(df.orderBy("id"), f"{scratch}/out")
    files = glob.glob(f"{scratch}/out/part-*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "id,t,b,ts"
    assert '"con, coma"' in text and '"comillas ""dobles"""' in text and "2022-07-29 01:02:03" in text
    assert "\n3,,,2022-01-01 00:00:00\n" in text and "\n4,,true,\n" in text
    back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(
        f"{scratch}/out").orderBy(F.col("id").cast("int")).collect()
    assert [r.t for r in back] == ["con, coma", 'comillas "dobles"', None, None, "línea\nnueva"]


def test_empty_export_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], "id bigint")
    assert csv_sink.write_csv(empty, f"{scratch}/none") is False
    assert not glob.glob(f"{scratch}/none*")


def test_export_order_and_limit(spark):
    parents = spark.createDataFrame([
        (1, dt.datetime(2022, 1, 1), None, True, "a", "link", "E", None, 14, None, 13),
        (2, None, None, True, "b", "link", "E", "https://x.co/b", 14, "S", 13),
        (3, dt.datetime(2023, 1, 1), None, True, "c", "link", "E", "", 14, "", 13),
        (4, dt.datetime(2023, 1, 1), None, True, "d", "link", "E", "https://x.co/d", 14, None, 13),
    ], schemas.REGULATIONS)
    children = spark.createDataFrame([(1, 3, 10), (2, 3, 7), (3, 3, 7), (4, 9, 7)], schemas.REGULATIONS_COMPONENT)
    rows = reports.regulations_export(parents, children).collect()
    assert [r.id for r in rows] == [2, 3, 4, 1]
    by_id = {r.id: r for r in rows}
    assert by_id[3].component_ids == "7, 7, 10" and by_id[3].component_count == 3
    assert by_id[1].component_ids is None and by_id[1].component_count == 0
    assert by_id[1].external_link == "[Sin enlace]" and by_id[1].summary == "[Sin resumen]"
    assert by_id[3].external_link == "" and by_id[3].summary == ""
    assert [r.id for r in reports.regulations_export(parents, children, limit=2).collect()] == [2, 3]
    assert [r.component_id for r in reports.components_export(parents, children).collect()] == [3, 2, 1]


ODD_TEXTS = [None, "", " a ", "a,b", '"', 'say "so"', "x\ny", "x\r\ny", "\r", "\\", 'a\\"b', "\\,", "#c", "é 𝄞", "NULL", "\t", "'"]


def test_stores_return_from_their_exports(spark, scratch):
    """Odd texts in every text column, two dates in one second, and children with and without a parent."""
    at = dt.datetime(2022, 7, 29, 1, 2, 3)
    rows = [(i, at + dt.timedelta(microseconds=i), None, i % 2 == 0, x, x, x, x, 14, x, None) for i, x in enumerate(ODD_TEXTS)]
    parents = spark.createDataFrame(rows, schemas.REGULATIONS)
    children = spark.createDataFrame([(1, 3, 7), (2, 3, None), (3, 99, 7), (4, None, 7)], schemas.REGULATIONS_COMPONENT)
    for single in (True, False):
        path = f"{scratch}/{single}"
        written = reports.write_regulations_csv(parents, children, f"{path}-p", f"{path}-a", single_file=single)
        reports.write_components_csv(parents, children, f"{path}-c", f"{path}-b", single_file=single)
        store = restore.restore(spark, f"{path}-p", f"{path}-c", Store(spark, f"{path}-store"))
        got = sorted(store.parents().collect())
        assert [r.summary for r in got] == [r.external_link for r in got] == ODD_TEXTS
        assert [r.title for r in got] == [r.entity for r in got] == [r.gtype for r in got] == [x or None for x in ODD_TEXTS]
        assert {r.created_at for r in got} == {at} and [r.is_active for r in got] == [i % 2 == 0 for i in range(len(got))]
        assert sorted(map(tuple, store.children().collect())) == [(1, 3, 7), (2, 3, None)]
        again = reports.write_regulations_csv(store.parents(), store.children(), f"{path}-2", f"{path}-d")
        plain = {r.id: r.asDict() for r in written.collect()}
        assert {r.id: r.asDict() for r in again.collect()} == {
            i: {k: None if v == "" and k in ("title", "entity", "gtype") else v for k, v in r.items()} for i, r in plain.items()}
    [file] = glob.glob(f"{scratch}/True-p/*")
    with open(file, encoding="utf-8", newline="") as text:
        assert [int(r["id"]) for r in csv.DictReader(text)] == list(range(len(rows)))[::-1]  # the later microsecond first


def test_capitalised_booleans_are_read(spark, scratch):
    with open(f"{scratch}/old.csv", "w", encoding="utf-8") as file:
        file.write(",".join(reports.EXPORT_COLUMNS) + "\n1,t,e,link,2022-07-29 00:00:00,,True,u,14,s,13,0,\n2,t,e,,,,False,,,,,0,\n")
    rows = restore.restored_parents(csv_sink.read_csv(spark, f"{scratch}/old.csv", reports.EXPORT_COLUMNS)).collect()
    assert [r.is_active for r in rows] == [True, False] and rows[1].summary == "" and rows[1].gtype is None


def test_export_profile_covers_the_rows_written(spark, sf001, scratch):
    t = Tables(spark, sf001)
    rows = reports.write_regulations_csv(t.regulations, t.regulations_component, f"{scratch}/p", f"{scratch}/w", limit=2)
    assert rows.count() == 2 and spark.read.parquet(f"{scratch}/w/profile").first().rows == 2


def test_store_enforces_text_lengths(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    created = store.create_missing()
    assert created == [("regulations", True), ("regulations_component", True)]
    assert store.create_missing() == [("regulations", False), ("regulations_component", False)]
    bad = spark.createDataFrame([(1, None, None, True, "x" * 256, "link", "E", None, 14, None, 13)],
                                schemas.REGULATIONS)
    with pytest.raises(Exception):
        store.append_parents(bad)
    assert store.parents().count() == 0


def test_export_takes_a_path_and_a_limit(spark, sf001, scratch):
    for job, key in ((reports.export_components_csv, "component_id"), (reports.export_regulations_csv, "id")):
        path = f"{scratch}/{key}"
        rows = job(spark, sf001, output=path, limit=25).collect()
        [file] = glob.glob(f"{path}/*.csv")
        with open(file, encoding="utf-8", newline="") as text:
            written = list(csv.DictReader(text))
        assert len(written) == len(rows) == 25
        assert {int(r[key]) for r in written} == {r[key] for r in rows}
        if key == "component_id":
            assert [int(r[key]) for r in written] == sorted((r[key] for r in rows), reverse=True)

"""Whole jobs on the sample tables: loads agree with each other, reruns add
nothing, streams end where batches end."""

import os

import pytest
from pyspark.sql import functions as F
from regloom.operators.loader import load_batch
from regloom.plans import checks, loading, pages, runs
from regloom.plans.checks import rule_book
from regloom.session import fresh_work_dir
from regloom.sources.store import Store
from regloom.tables import Tables

KEY = ["entity", "title", "created_at", "external_link"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def keys(df):
    return {tuple(r) for r in df.select(*KEY).collect()}


def test_validation_counts_add_up(spark, folder):
    metrics = checks.validation_metrics(spark, folder)
    per_run = metrics.select("run_id", "input_rows", "valid_rows", "dropped_rows").distinct().collect()
    assert all(r.input_rows == r.valid_rows + r.dropped_rows for r in per_run)
    valid = checks.validate_records(spark, folder).groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in valid} == {r.run_id: r.valid_rows for r in per_run if r.valid_rows}
    dropped = checks.required_field_filter(spark, folder).select("row_id").distinct().count()
    assert dropped == sum(r.dropped_rows for r in per_run)


def test_load_metrics_balance_and_match_the_load(spark, folder):
    m = loading.load_metrics(spark, folder).collect()
    assert all(r.processed == r.stored_duplicates + r.batch_duplicates + r.inserted for r in m)
    new = loading.unstored_valid_records(spark, folder)
    assert new.count() == sum(r.inserted for r in m)
    loaded = loading.load_row_feed(spark, folder)
    ids = sorted(r.id for r in loaded.select("id").collect())
    top = Tables(spark, folder).regulations.agg(F.max("id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert {r.row_id for r in loaded.collect()} == {r.row_id for r in new.collect()}


def test_rerun_inserts_nothing(spark, folder):
    rows = loading.rerun_idempotence_check(spark, folder).collect()
    assert rows and all(r.second_inserted == 0 and r.new_parents_without_child == 0 for r in rows)
    assert sum(r.first_inserted for r in rows) > 0


def test_replay_equals_one_load_and_resumes(spark, folder):
    t = Tables(spark, folder)
    book = rule_book(t)
    batch = runs.validated(t, book)
    work = fresh_work_dir(spark, "test-replay")
    once = load_batch(batch, Store(spark, f"{work}/once", base=folder), t.agencies, f"{work}/s")
    expected = {(r.id, r.source, r.source_id, r.row_num) for r in once.inserted.collect()}

    store = Store(spark, f"{work}/store", base=folder)
    replay = runs.Replay(spark, t, store, f"{work}/replay", period="quarter")
    early = batch.where(F.col("started_at") < F.lit("2026-01-01").cast("timestamp_ntz"))
    replay.run(early)
    resumed = runs.Replay(spark, t, store, f"{work}/replay", period="quarter").run(batch)
    got = {(r.id, r.source, r.source_id, r.row_num) for r in resumed.collect()}
    assert got == expected
    kids = store.children().groupBy("regulations_id").count().where("count <> 1")
    new_ids = resumed.select(F.col("id").alias("regulations_id"))
    assert kids.join(new_ids, "regulations_id").count() == 0
    assert store.children().join(new_ids, "regulations_id").count() == len(expected)


def test_gated_load_counts(spark, folder):
    out = runs.gated_load(spark, folder).collect()
    assert len(out) == Tables(spark, folder).crawl_runs.count()
    assert all(r.rows_inserted == 0 and r.rows_scraped == 0 for r in out if r.status == "no_new_content")
    assert all(r.rows_inserted <= r.rows_scraped for r in out)
    assert {r.status for r in out} <= {"no_new_content", "new_content_found", "forced_scrape"}


def test_extract_validate_load_ids_are_dense(spark, folder):
    out = pages.extract_validate_load(spark, folder)
    ids = sorted(r.id for r in out.select("id").collect())
    top = Tables(spark, folder).regulations.agg(F.max("id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_monthly_inserts_add_up_to_the_run_funnel(spark, folder):
    monthly = runs.entity_monthly_inserts(spark, folder).agg(F.sum("inserted")).first()[0]
    funnel = runs.run_summary(spark, folder).agg(F.sum("inserted")).first()[0]
    assert monthly == funnel and monthly > 0


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            loaded = loading.load_row_feed(spark, folder)
            results.append({(r.id, r.row_id) for r in loaded.select("id", "row_id").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]

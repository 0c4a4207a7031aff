"""Run-by-run jobs checked against plain Python loops over collected rows of
the small sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from regloom.functions.dates import lenient_timestamp
from regloom.plans import runs
from regloom.plans.checks import rule_book
from regloom.tables import Tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def strip(s):
    return None if s is None else s.strip()


def test_gated_load_matches_a_sequential_loop(spark, folder):
    t = Tables(spark, folder)
    book = rule_book(t)
    cands = runs.candidates(t).withColumn("lenient", lenient_timestamp(F.col("created_at")))
    cand_rows = cands.select("run_id", "page_num", "num_pages", "lenient").collect()
    valid = runs.validated(t, book).collect()
    run_rows = sorted(t.crawl_runs.collect(), key=lambda r: (r.started_at, r.run_id))
    names = {r.entity_id: r.entity_name for r in t.agencies.collect()}
    stored = [(r.entity, strip(r.title), r.created_at, r.external_link or "") for r in t.regulations.collect()]
    keys = set(stored)
    marks = {}
    for e, _, c, _ in stored:
        if e is not None and c is not None:
            marks[e] = max(marks.get(e, c), c)
    by_run_cands, by_run_valid = {}, {}
    for r in cand_rows:
        by_run_cands.setdefault(r.run_id, []).append(r)
    for r in valid:
        by_run_valid.setdefault(r.run_id, []).append(r)
    expected = {}
    for run in run_rows:
        name = names[run.entity_id]
        mark = marks.get(name)
        checked = [c.lenient for c in by_run_cands.get(run.run_id, [])
                   if c.page_num < min(3, run.num_pages) and c.lenient is not None]
        newest = max(checked) if checked else None
        fresh = newest is not None and (mark is None or newest > mark)
        status = "forced_scrape" if run.force_scrape else ("new_content_found" if fresh else "no_new_content")
        inserted = 0
        if run.force_scrape or fresh:
            rows = sorted((v for v in by_run_valid.get(run.run_id, []) if v.page_num < run.num_pages),
                          key=lambda v: (v.page_num, v.row_num, v.source_id))
            for v in rows:
                key = (v.entity, strip(v.title), v.created_at, v.external_link or "")
                if key not in keys:
                    keys.add(key)
                    inserted += 1
                if v.created_at is not None and v.entity is not None:
                    marks[v.entity] = max(marks.get(v.entity, v.created_at), v.created_at)
        expected[run.run_id] = (status, inserted)
    got = {r.run_id: (r.status, r.rows_inserted) for r in runs.gated_load(spark, folder).collect()}
    assert got == expected


def test_listing_churn_matches_set_differences(spark, folder):
    t = Tables(spark, folder)
    items = {}
    for r in runs.candidates(t).select("run_id", "title", "created_at", "external_link").collect():
        items.setdefault(r.run_id, set()).add((r.title, r.created_at, r.external_link))
    previous = {}
    order = sorted(t.crawl_runs.collect(), key=lambda r: (r.entity_id, r.started_at, r.run_id))
    for a, b in zip(order, order[1:]):
        if a.entity_id == b.entity_id:
            previous[b.run_id] = a.run_id
    expected = {}
    for r in order:
        cur = items.get(r.run_id, set())
        old = items.get(previous.get(r.run_id), set()) if r.run_id in previous else set()
        expected[r.run_id] = (len(cur), len(cur - old), len(cur & old), len(old - cur))
    got = {r.run_id: (r.items, r.added, r.kept, r.gone) for r in runs.listing_churn_by_run(spark, folder).collect()}
    assert got == expected

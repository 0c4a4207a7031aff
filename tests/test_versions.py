"""Versions, identities and crawl depth against plain Python loops, on rows built here and on the samples."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from regloom import schemas
from regloom.operators import validation as val
from regloom.operators.groups import connected_groups
from regloom.plans import versions
from regloom.plans.checks import rule_book
from regloom.plans.pages import all_records
from regloom.tables import Tables

D = [dt.datetime(2024, 1, day) for day in range(1, 9)]
RECORD = ("entity_id long, external_link string, run_id long, started_at timestamp_ntz, page_num long, row_num int, source_id long, "
          "title string, created_at timestamp_ntz, summary string")


def plain_versions(records):
    """{(entity_id, link): [[state, valid_from, runs], ...]}"""
    listed = defaultdict(dict)
    for r in sorted(records, key=lambda r: (r.page_num, r.row_num, r.source_id)):
        listed[r.entity_id, r.external_link].setdefault((r.started_at, r.run_id), (r.title, r.created_at, r.summary))
    out = {}
    for key, states in listed.items():
        out[key] = found = []
        for (start, _), state in sorted(states.items(), key=lambda x: x[0]):
            if found and found[-1][0] == state:
                found[-1][2] += 1
            else:
                found.append([state, start, 1])
    return out


def as_plain(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.version):
        found[r.entity_id, r.external_link].append([(r.title, r.created_at, r.summary), r.valid_from, r.runs])
        assert r.version == len(found[r.entity_id, r.external_link])
    return dict(found)


def test_a_state_that_comes_back_is_a_new_version(spark):
    rows = [(1, "a", 1, D[0], 0, 0, 1, "A", D[0], None), (1, "a", 1, D[0], 0, 1, 1, "not first", D[0], None),
            (1, "a", 2, D[1], 0, 0, 1, "A", D[0], None), (1, "a", 3, D[2], 0, 0, 1, "A", D[0], "s"),
            (1, "a", 5, D[4], 0, 0, 1, "A", D[0], None), (1, "b", 4, D[2], 0, 0, 1, "B", None, None),
            (2, "a", 4, D[2], 0, 0, 1, "A", None, None)]
    found = versions.state_versions(spark.createDataFrame(rows, RECORD)).orderBy("entity_id", "external_link", "version").collect()
    assert [(r.entity_id, r.external_link, r.version, r.summary, r.valid_from, r.valid_to, r.runs) for r in found] == [
        (1, "a", 1, None, D[0], D[2], 2), (1, "a", 2, "s", D[2], D[4], 1), (1, "a", 3, None, D[4], None, 1),
        (1, "b", 1, None, D[2], None, 1), (2, "a", 1, None, D[2], None, 1)]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_versions_of_all_runs(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    t = Tables(spark, folder)
    records = val.validate(all_records(t), rule_book(t)).collect()
    assert as_plain(versions.listing_versions(spark, folder).collect()) == plain_versions(records)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_depth_of_new_regulations(spark, data_root, sample):
    def key(r):
        return r.entity, None if r.title is None else r.title.strip(), r.created_at, r.external_link or ""

    folder = os.path.join(data_root, sample)
    t = Tables(spark, folder)
    stored = {key(r) for r in t.regulations.collect()}
    depth = {}
    for r in val.validate(all_records(t), rule_book(t)).collect():
        if key(r) not in stored:
            at = (r.entity_id, key(r))
            depth[at] = min(depth.get(at, r.page_num + 1), r.page_num + 1)
    rows = versions.crawl_depth_coverage(spark, folder).collect()
    assert len(rows) == len({(agency, pages) for (agency, _), pages in depth.items()})
    for r in rows:
        pages = [p for (agency, _), p in depth.items() if agency == r.entity_id]
        assert (r.added, r.found) == (pages.count(r.pages), sum(p <= r.pages for p in pages))
        assert r.share == r.found / len(pages)


def plain_groups(ties):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in ties:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_groups_over_long_chains_and_hubs(spark, scratch):
    ties = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 400)] + [(90, 80), (85, 90), (85, 80), (70, 70)]
    groups = connected_groups(spark.createDataFrame(ties, "a long, b long"), scratch + "/groups").collect()
    assert len(groups) == len({r.id for r in groups})
    assert {r.id: r.root for r in groups} == plain_groups([t for t in ties if t[0] != t[1]])


def test_identities_follow_chains_and_ignore_missing_values(spark, scratch):
    def parent(i, title, entity, link, date=D[0]):
        return (i, date, D[0], True, title, "link", entity, link, 14, None, 13)

    parents = spark.createDataFrame([
        parent(1, "A", "X", "l1"), parent(2, "B ", "Y", "l1"), parent(3, "\tB", "Y", "l2"), parent(4, "C", "Z", "l2"),
        parent(5, "b", "Y", "l3"), parent(6, None, "Y", None), parent(7, None, "Y", None), parent(8, "D", "", ""),
        parent(9, "D", "", ""), parent(10, "E", "X", None, None), parent(11, "E", "X", "", None), parent(12, "F", "X", None),
        parent(13, "F", "X", "")], schemas.REGULATIONS)
    rows = versions.identities(parents, scratch + "/some").collect()
    assert {r.id: (r.regulation_id, r.rows) for r in rows} == (
        {i: (1, 4) for i in range(1, 5)} | {i: (i, 1) for i in range(5, 12)} | {12: (12, 2), 13: (12, 2)})


def test_identities_cover_the_store_after_the_replay(spark, sf001):
    rows = versions.regulation_identities(spark, sf001).collect()
    members = defaultdict(list)
    for r in rows:
        members[r.regulation_id].append(r)
    assert len({r.id for r in rows}) == len(rows) > Tables(spark, sf001).regulations.count()
    assert all(r.rows == len(group) and root == min(x.id for x in group) for root, group in members.items() for r in group)

"""The whole crawl with a stub transport that serves pages built here."""

import datetime as dt
import zlib

from regloom import schemas
from regloom.plans.crawl import archived_answers, crawl_validate_load, offline_crawl
from regloom.plans.pages import extract_validate_load
from regloom.sources.fetch import page_manifest
from regloom.sources.store import Store
from regloom.tables import Tables

# A made-up listing page for the test.
PAGE = """<html><body><table><tbody>
<tr><td class="views-field views-field-title"><a href="/files/{n}.pdf">Decreto {n} de 2022</a></td>
<td class="views-field views-field-body">POR la cual</td>
<td class="views-field views-field-field-fecha--1"><span class="date-display-single"
 content="2022-07-29T00:00:00-05:00">29/07/2022</span></td></tr>
</tbody></table></body></html>"""


def transport(url, timeout):
    if url.endswith("&page=2"):
        raise OSError("connection reset")
    if url.endswith("&page=1"):
        return 503, "<p>mantenimiento</p>"
    return 200, PAGE.format(n=zlib.crc32(url.encode()) % 1000)


def test_crawl_lands_pages_and_loads(spark, scratch):
    runs = spark.createDataFrame([(1, 1, dt.datetime(2025, 7, 1), 3, False, 1, "html")], schemas.CRAWL_RUNS)
    agencies = spark.createDataFrame([(1, "Agencia", "https://a.example", "https://a.example/l?x=1", 10, 13, 7)],
                                     schemas.AGENCIES)
    rules = spark.createDataFrame([(1, 1, "title", "string", True, "^.{1,65}$"),
                                   (2, 1, "external_link", "url", True, None),
                                   (3, 1, "created_at", "date", True, None)], schemas.FIELD_RULES)
    store = Store(spark, f"{scratch}/store")
    store.create_missing()
    out = crawl_validate_load(spark, runs, agencies, rules, store, f"{scratch}/work", transport=transport,
                              connections=2)
    pages = sorted((r.page_num, r.http_status, r.error is None) for r in out.pages.collect())
    assert pages == [(0, 200, True), (1, 503, False), (2, None, False)]
    assert out.load.count == 1
    row = store.parents().first()
    assert row.title.startswith("Decreto ") and row.title.endswith(" de 2022") and row.summary == "Por la cual"
    assert row.external_link.startswith("https://a.example/files/")
    again = crawl_validate_load(spark, runs, agencies, rules, store, f"{scratch}/work2", transport=transport)
    assert again.load.count == 0 and store.children().count() == 1


def test_archived_pages_answer_like_the_load_of_pages(spark, sf001):
    """Each request once; what the archive answers loads as the fetched pages do."""
    t = Tables(spark, sf001)
    rows = offline_crawl(spark, sf001).collect()
    asked = page_manifest(t.crawl_runs.where("source = 'html'"), t.agencies).collect()
    assert sorted((r.run_id, r.page_num, r.url) for r in rows) == sorted((r.run_id, r.page_num, r.url) for r in asked)
    pages = {}
    for p in sorted(t.listing_pages.select("page_id", "run_id", "url", "html", "error").collect(), reverse=True):
        pages[p.run_id, p.url] = p.html is not None and p.error is None
    assert all(r.answered == pages.get((r.run_id, r.url), False) for r in rows)
    assert all(r.records >= r.valid >= r.inserted for r in rows) and all(r.answered or not r.records for r in rows)
    fetched = t.listing_pages.where("error IS NULL").select("page_id")
    loaded = extract_validate_load(spark, sf001).join(fetched, "page_id", "left_semi").count()
    assert sum(r.inserted for r in rows) == loaded > 0


def test_requests_without_a_good_page_fail(spark):
    requests = spark.createDataFrame([(1, 1, i, f"u{i}") for i in range(5)],
                                     "run_id long, entity_id long, page_num long, url string")
    at = dt.datetime(2025, 7, 1)
    pages = spark.createDataFrame([
        (9, 1, 1, 0, "u0", at, 200, "later", None), (3, 1, 1, 0, "u0", at, 200, "first", None), (4, 2, 1, 1, "u1", at, 200, "x", None),
        (5, 1, 1, 2, "u2", at, 503, "<p>", "HTTP 503"), (6, 1, 1, 3, "u3", at, 200, None, None)], schemas.LISTING_PAGES)
    rows = archived_answers(pages)(requests).orderBy("page_num").collect()
    assert [r.html if r.error is None else r.error for r in rows] == [
        "first", "not in the archive", "HTTP 503", "not in the archive", "not in the archive"]

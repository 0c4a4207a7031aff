"""The whole crawl for a set of runs: fetch their listing pages, land them,
extract and validate records, and load the unseen ones.

Fetching has side effects, so pages are landed once as a table before
anything reads them; every later step reads the landed table, and a task
retried by Spark never fetches a page twice into the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.operators import records as rec
from regloom.operators import validation as val
from regloom.operators.loader import LoadResult, load_batch, stage
from regloom.session import fresh_work_dir
from regloom.sources import fetch, html
from regloom.sources.store import Store
from regloom.tables import Tables

# Requests (rows of a page manifest) to the same rows with fetched_at, http_status, html and error.
Answers = Callable[[DataFrame], DataFrame]


@dataclass
class CrawlResult:
    pages: DataFrame        # landed pages: one row per manifest URL, html or error
    records: DataFrame      # candidate records of the pages
    valid: DataFrame        # those that validation with the run's rule set keeps
    rejected_runs: DataFrame
    load: LoadResult | None  # None when no record was valid


def archived_answers(pages: DataFrame) -> Answers:
    """Answers each request with the page that its run fetched from the same URL before, of several the one with
    the smallest id. A request without such a page, or whose page has no html, fails."""
    def answer(requests: DataFrame) -> DataFrame:
        first = pages.groupBy("run_id", "url").agg(F.min("page_id").alias("page_id"))
        kept = pages.join(first.select("page_id"), "page_id", "left_semi").select(
            "run_id", "url", "fetched_at", "http_status", "html", "error")
        return requests.join(kept, ["run_id", "url"], "left").withColumn(
            "error", F.coalesce("error", F.when(F.col("html").isNull(), "not in the archive")))

    return answer


def crawl_validate_load(spark: SparkSession, runs: DataFrame, agencies: DataFrame, field_rules: DataFrame,
                        store: Store, work: str, transport: fetch.Transport | None = None,
                        connections: int = 8, answers: Answers | None = None) -> CrawlResult:
    """Crawl every page that ``runs`` ask for, the first one at least, and load them.

    ``answers`` supplies the pages; without it they are fetched through
    ``transport``. Runs with a fatal rule set are reported and load nothing; an
    empty batch skips the write.
    """
    book = val.RuleBook.from_table(field_rules)
    manifest = fetch.page_manifest(runs, agencies)
    fetched = answers(manifest) if answers else fetch.fetch_pages(manifest, connections=connections, transport=transport)
    with_ids = fetched.withColumn("page_id", F.xxhash64("run_id", "page_num"))
    pages = stage(with_ids, f"{work}/listing_pages")
    raw = html.pages_to_raw_rows(pages.where(F.col("error").isNull()))  # an error page may hold a table too
    records = stage(rec.records_from_raw(raw, agencies, runs, ["page_id"]), f"{work}/records")
    valid = stage(val.validate(records, book), f"{work}/valid").withColumns(
        {"source": F.lit("html"), "source_id": F.col("page_id")})
    rejected = val.rejected_runs(runs, book)
    load = load_batch(valid, store, agencies, f"{work}/staging") if valid.take(1) else None
    return CrawlResult(pages, records, valid, rejected, load)


def offline_crawl(spark: SparkSession, folder: str, answers: Answers | None = None) -> DataFrame:
    """Crawl all html runs without a network, from the folder's fetched pages or from ``answers``; per request,
    whether it was answered and its records, valid records and inserted parents."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "offline-crawl")
    crawl = crawl_validate_load(
        spark, t.crawl_runs.where("source = 'html'"), t.agencies, t.field_rules, Store(spark, f"{work}/store", base=folder),
        work, answers=answers or archived_answers(t.listing_pages))
    request = ["run_id", "page_num"]
    out = crawl.pages.select(*request, "url", F.col("error").isNull().alias("answered"))
    found = {"records": crawl.records, "valid": crawl.valid, "inserted": crawl.load.inserted if crawl.load else crawl.valid.limit(0)}
    for name, rows in found.items():
        out = out.join(rows.groupBy(*request).agg(F.count(F.lit(1)).alias(name)), request, "left")
    return out.na.fill(0, list(found))

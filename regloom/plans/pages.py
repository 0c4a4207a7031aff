"""Jobs over fetched listing pages: parsing, extraction, health and the
html-run load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.operators import records as rec
from regloom.operators import validation as val
from regloom.operators.loader import load_batch, stage
from regloom.plans.checks import rule_book
from regloom.plans.feed import RECORD_OUTPUT, feed_records
from regloom.session import fresh_work_dir
from regloom.sources import fetch, html
from regloom.sources.store import Store
from regloom.tables import Tables

PAGE_RECORD_OUTPUT = ["page_id"] + [c for c in RECORD_OUTPUT if c != "row_id"]


def raw_page_rows(t: Tables) -> DataFrame:
    return html.pages_to_raw_rows(t.listing_pages)


def page_records(t: Tables, raw: DataFrame | None = None) -> DataFrame:
    """Candidate records of every fetched page, with run time and rule set."""
    raw = raw if raw is not None else raw_page_rows(t)
    return rec.records_from_raw(raw, t.agencies, t.crawl_runs, ["page_id"])


def pages_to_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw row strings of every listing row on every fetched page."""
    return raw_page_rows(Tables(spark, folder))


def extract_records_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whole extraction job: pages to candidate records, landed as a table,
    with skip reasons tallied per page beside it."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "extract-pages")
    raw = stage(raw_page_rows(t), f"{work}/raw_rows")
    valued = rec.with_record_values(raw, t.agencies, t.crawl_runs)
    rec.extraction_tallies(valued, ["page_id", "run_id", "page_num"]).write.parquet(f"{work}/tallies")
    records = stage(page_records(t, raw).select(*PAGE_RECORD_OUTPUT), f"{work}/records")
    return records


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Page URLs each crawl run must fetch."""
    t = Tables(spark, folder)
    return fetch.page_manifest(t.crawl_runs, t.agencies)


def fetch_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every manifest URL (15 s timeout, no retry), landing html or an
    error per page."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "fetch")
    return stage(fetch.fetch_pages(fetch.page_manifest(t.crawl_runs, t.agencies)), f"{work}/listing_pages")


def page_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency, fetched pages by outcome."""
    p = Tables(spark, folder).listing_pages.select("entity_id", "html", "error")
    ok = F.col("html").isNotNull() & F.col("error").isNull()
    with_table = html.has_table_outside_scripts(F.col("html"))
    return p.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("html").isNull()).alias("failed"),
        F.count_if(F.col("html").isNotNull() & F.col("error").isNotNull()).alias("http_error"),
        F.count_if(ok & ~with_table).alias("no_table"),
        F.count_if(ok & with_table).alias("with_table"),
    )


def all_records(t: Tables, raw_pages: DataFrame | None = None) -> DataFrame:
    """Records from pages and from the feed in one batch, duplicates kept, with their run's time and rule set.
    ``raw_pages`` reuses page rows already parsed."""
    pages = page_records(t, raw_pages).withColumns({"source": F.lit("html"), "source_id": F.col("page_id")}).drop("page_id")
    rows = feed_records(t).withColumns({"source": F.lit("rows"), "source_id": F.col("row_id")}).drop("row_id")
    return pages.unionByName(rows)


def combine_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Records from pages and from the feed in one batch, duplicates kept."""
    return all_records(Tables(spark, folder)).select(
        "source", "source_id", "run_id", "entity_id", "page_num", "row_num", "created_at", "update_at", "is_active", "title",
        "gtype", "entity", "external_link", "rtype_id", "summary", "classification_id")


def extract_validate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole html-run job: extract, validate with each run's rules, load the
    unseen records and their children into a store that starts from the
    folder's tables."""
    t = Tables(spark, folder)
    book = rule_book(t)
    work = fresh_work_dir(spark, "extract-validate-load")
    # Validated once: the counts and the load both read the flagged records.
    flagged = stage(val.apply_rules(page_records(t), book), f"{work}/flagged")
    checks = [F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("__keep")).alias("valid_rows")]
    flagged.groupBy("run_id").agg(*checks).write.parquet(f"{work}/validation_metrics")
    batch = flagged.where("__keep").drop(*[c for c in flagged.columns if c.startswith("__")]).withColumns(
        {"source": F.lit("html"), "source_id": F.col("page_id")})
    store = Store(spark, f"{work}/store", base=folder)
    result = load_batch(batch, store, t.agencies, f"{work}/staging")
    return result.inserted.select(
        "id", "page_id", "row_num", "run_id", "created_at", "update_at", "is_active", "title", "gtype", "entity",
        "external_link", "rtype_id", "summary", "classification_id")


def fetch_coverage_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per html run: pages its manifest asks for, pages fetched with html,
    pages that failed or returned an error, and manifest pages never fetched."""
    t = Tables(spark, folder)
    runs = t.crawl_runs.where(F.col("source") == "html").select("run_id")
    manifest = fetch.page_manifest(t.crawl_runs, t.agencies).join(runs, "run_id", "left_semi")
    fetched = t.listing_pages.select("run_id", "page_num", "html", "error")
    per_page = fetched.groupBy("run_id", "page_num").agg(
        F.count_if(F.col("html").isNotNull() & F.col("error").isNull()).alias("__ok"))
    joined = manifest.select("run_id", "page_num").join(per_page, ["run_id", "page_num"], "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("asked"),
        F.count_if(F.col("__ok") > 0).alias("fetched"),
        F.count_if(F.col("__ok") == 0).alias("failed"),
        F.count_if(F.col("__ok").isNull()).alias("missing"))

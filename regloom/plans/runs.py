"""Jobs over crawl runs in time order: the replayed load, the freshness gate,
per-run funnels and listing churn.

Runs are ordered by (started_at, run_id). Each run's records come from its
fetched pages (source 'html') or from its feed rows (source 'rows').
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regloom.functions import dates
from regloom.operators import incremental as inc
from regloom.operators import records as rec
from regloom.operators import validation as val
from regloom.operators.joins import join_dimension, null_safe_join
from regloom.operators.loader import LoadLedger, load_batch, stage
from regloom.plans.checks import rule_book
from regloom.plans.feed import feed_records
from regloom.plans.pages import page_records, raw_page_rows
from regloom.session import fresh_work_dir
from regloom.sources.store import Store
from regloom.tables import Tables

BATCH_COLUMNS = ["source", "source_id", "run_id", "entity_id", "page_num", "row_num", "started_at",
                 "num_pages", "rule_set_id", "created_at", "update_at", "is_active", "title", "gtype", "entity",
                 "external_link", "rtype_id", "summary", "classification_id"]
REPLAY_OUTPUT = ["id", "run_id", "source", "source_id", "row_num", "created_at", "update_at", "is_active", "title",
                 "gtype", "entity", "external_link", "rtype_id", "summary", "classification_id"]
CHECK_PAGES = 3


def candidates(t: Tables, raw_pages: DataFrame | None = None) -> DataFrame:
    """Candidate records of every run from its own source, with the run's
    page count and rule set; created_at is still the listing's date text.
    ``raw_pages`` reuses page rows already parsed."""
    pages = page_records(t, raw_pages).where(F.col("source") == "html").withColumn("source_id", F.col("page_id"))
    rows = feed_records(t).where(F.col("source") == "rows").withColumn("source_id", F.col("row_id"))
    return pages.select(*BATCH_COLUMNS).unionByName(rows.select(*BATCH_COLUMNS))


def validated(t: Tables, book: val.RuleBook, cands: DataFrame | None = None) -> DataFrame:
    """Every run's candidates validated with its rule set (fatal sets give none)."""
    return val.validate(cands if cands is not None else candidates(t), book)


# --------------------------------------------------------------------- replay

class Replay:
    """Loads runs period by period in time order into ``store``.

    A unit holds the runs of one calendar period; loading a period's runs
    together in listing order is the same as loading them one after another.
    Each run is recorded as loaded after both appends of its period; a
    restarted replay skips recorded runs and completes an interrupted period.
    """

    def __init__(self, spark: SparkSession, t: Tables, store: Store, root: str, period: str = "year"):
        self.spark, self.t, self.period = spark, t, period
        self.root = root.rstrip("/")
        self.ledger = LoadLedger(spark, store, f"{self.root}/ledger")

    def run(self, batch: DataFrame, runs: DataFrame | None = None) -> DataFrame:
        """Load every not yet recorded run of ``batch``; returns all parents the
        replay inserted, over every attempt. ``runs`` (run_id, started_at) adds
        runs that may have no record in the batch."""
        unit = F.concat(F.lit("p"), F.date_format(F.date_trunc(self.period, "started_at"), "yyyyMMdd"))
        self.ledger.finish_interrupted()
        runs = (batch if runs is None else runs).select("run_id", "started_at").distinct()
        loaded = self.ledger.loaded_runs()
        if loaded is not None:
            runs = runs.join(loaded, "run_id", "left_anti")
            batch = batch.join(loaded, "run_id", "left_anti")
        attempt = f"{self.root}/batch-{uuid.uuid4().hex[:12]}"
        runs = stage(runs.withColumn("__unit", unit), f"{attempt}/runs")
        # One value per calendar period: only period names reach the Spark driver.
        units = [r[0] for r in runs.select("__unit").distinct().orderBy("__unit").collect()]
        if units:
            with_unit = batch.withColumn("__unit", unit)
            with_unit.write.partitionBy("__unit").parquet(f"{attempt}/records")
            staged = self.spark.read.schema(with_unit.schema).parquet(f"{attempt}/records")
        for name in units:
            # A period may be loaded in parts, as its runs arrive.
            self.ledger.load(f"{name}-{uuid.uuid4().hex[:8]}", staged.where(F.col("__unit") == name).drop("__unit"),
                             self.t.agencies, runs=runs.where(F.col("__unit") == name), checked=True)
        out = self.ledger.inserted()
        if out is None:
            # Nothing was ever loaded: an empty result with the batch's columns and an id.
            return batch.limit(0).withColumn("id", F.lit(None).cast("bigint"))
        return out


def replay_runs_incremental(spark: SparkSession, folder: str, work: str | None = None,
                            raw_pages: DataFrame | None = None) -> DataFrame:
    """Load every crawl run in time order against the growing store. A second
    call with the same ``work`` folder goes on after the last run loaded.
    ``raw_pages`` reuses page rows already parsed."""
    t = Tables(spark, folder)
    work = work or fresh_work_dir(spark, "replay")
    store = Store(spark, f"{work}/store", base=folder)
    replay = Replay(spark, t, store, f"{work}/replay")
    return replay.run(validated(t, rule_book(t), candidates(t, raw_pages)), t.crawl_runs).select(*REPLAY_OUTPUT)


# ---------------------------------------------------------------- freshness

def entity_marks(t: Tables, parents: DataFrame | None = None) -> DataFrame:
    """Per agency: the latest stored created_at under its exact name."""
    parents = parents if parents is not None else t.regulations
    marks = parents.where(F.col("entity").isNotNull()).groupBy("entity").agg(F.max("created_at").alias("mark"))
    ag = t.agencies.select("entity_id", F.col("entity_name").alias("entity"))
    return ag.join(marks, "entity", "left").select("entity_id", "mark")


def newest_checked(cands: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: the latest lenient date among candidates on its first pages
    (below min(3, num_pages)); NULL when none parses or none is checked."""
    checked = cands.where(F.col("page_num") < F.least(F.lit(CHECK_PAGES), F.col("num_pages")))
    newest = checked.groupBy("run_id").agg(F.max(dates.lenient_timestamp(F.col("created_at"))).alias("newest"))
    return runs.select("run_id", "entity_id").join(newest, "run_id", "left")


def freshness_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each run's first pages list anything newer than the entity's
    latest stored date, against the store as it stands."""
    t = Tables(spark, folder)
    per_run = newest_checked(candidates(t), t.crawl_runs)
    out = join_dimension(per_run, entity_marks(t), "entity_id", "left")
    fresh = F.col("newest").isNotNull() & (F.col("mark").isNull() | (F.col("newest") > F.col("mark")))
    return out.select("run_id", "entity_id", "mark", "newest", fresh.alias("fresh"))


GATE_SCHEMA = "run_id long, entity_id long, status string, loaded boolean, before string, newest string, after string"


def _gate(pdf: pd.DataFrame) -> pd.DataFrame:
    """The gate over one agency's runs in time order. The mark only grows:
    after a loaded run it is the latest of itself and the run's valid dates."""
    pdf = pdf.sort_values(["started_at", "run_id"], kind="mergesort")
    whole = {c: [None if pd.isna(x) else int(x) for x in pdf[c]] for c in ("mark0", "newest", "contrib")}
    mark = whole["mark0"][0] if len(pdf) else None
    rows = []
    for forced, newest, contrib in zip(pdf["force_scrape"], whole["newest"], whole["contrib"]):
        fresh = newest is not None and (mark is None or newest > mark)
        go, before = bool(forced) or fresh, mark
        if go and contrib is not None:
            mark = contrib if mark is None or contrib > mark else mark
        status = "forced_scrape" if forced else ("new_content_found" if fresh else "no_new_content")
        rows.append((status, go, *(None if x is None else str(x) for x in (before, newest, mark))))
    out = pd.DataFrame(rows, columns=["status", "loaded", "before", "newest", "after"])
    return out.assign(run_id=pdf["run_id"].astype("int64").to_numpy(), entity_id=pdf["entity_id"].astype("int64").to_numpy())[
        ["run_id", "entity_id", "status", "loaded", "before", "newest", "after"]]


def gate_decisions(crawl_runs: DataFrame, marks: DataFrame, cands: DataFrame, valid: DataFrame) -> DataFrame:
    """Per run: gate status, whether it loads, its agency's mark before and after it, and its newest date.

    Whether a run loads depends on the mark left by the agency's earlier
    loaded runs, so the gate is a scan in time order per agency, from the given
    ``marks``. It runs on one summary row per run (never on row-level data),
    grouped by agency.
    """
    runs = crawl_runs.select("run_id", "entity_id", "started_at", "force_scrape", "num_pages")
    newest = newest_checked(cands, runs).select("run_id", "newest")
    contrib = valid.where(F.col("page_num") < F.col("num_pages")).groupBy("run_id").agg(
        F.max("created_at").alias("contrib"))
    summary = runs.join(newest, "run_id", "left").join(contrib, "run_id", "left")
    summary = join_dimension(summary, marks.withColumnRenamed("mark", "mark0"), "entity_id", "left")
    # pandas timestamps hold a few centuries only, so dates travel as whole microseconds, as text to stay exact.
    micros = {c: F.unix_micros(F.col(c).cast("timestamp")).cast("string") for c in ("mark0", "newest", "contrib")}
    decided = summary.withColumns(micros).groupBy("entity_id").applyInPandas(_gate, GATE_SCHEMA)
    return decided.withColumns({c: F.timestamp_micros(F.col(c).cast("long")).cast("timestamp_ntz")
                                for c in ("before", "newest", "after")})


@dataclass
class GatedLoad:
    candidates: DataFrame
    valid: DataFrame      # validated records of every run, loaded or not
    decisions: DataFrame  # per run: status and whether it loads
    inserted: DataFrame


def load_gated(spark: SparkSession, folder: str, work: str) -> GatedLoad:
    """Replays the runs that the gate lets through into a store under ``work``."""
    t = Tables(spark, folder)
    cands = stage(candidates(t), f"{work}/candidates")
    valid = stage(validated(t, rule_book(t), cands), f"{work}/validated")
    decisions = stage(gate_decisions(t.crawl_runs, entity_marks(t), cands, valid), f"{work}/decisions")
    loaded = decisions.where("loaded").select("run_id")
    batch = valid.where(F.col("page_num") < F.col("num_pages")).join(loaded, "run_id", "left_semi")
    store = Store(spark, f"{work}/store", base=folder)
    result = load_batch(batch, store, t.agencies, f"{work}/staging", with_metrics=False)
    return GatedLoad(cands, valid, decisions, result.inserted)


def gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay runs in time order, loading a run only when forced or when its
    first pages list something newer than the agency's latest stored date."""
    load = load_gated(spark, folder, fresh_work_dir(spark, "gated-load"))
    inserted = load.inserted.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    scraped = load.candidates.where(F.col("page_num") < F.col("num_pages")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_scraped"))
    out = load.decisions.join(scraped, "run_id", "left").join(inserted, "run_id", "left")
    return out.select(
        "run_id", "entity_id", "status",
        F.when(F.col("loaded"), F.coalesce("rows_scraped", F.lit(0))).otherwise(0).cast("bigint").alias(
            "rows_scraped"),
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"))


# ------------------------------------------------------------------ funnels

def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl run, pages, raw rows, candidates, valid records and parents
    inserted by the in-order replay."""
    t = Tables(spark, folder)
    book = rule_book(t)
    work = fresh_work_dir(spark, "run-summary")
    parsed = stage(raw_page_rows(t), f"{work}/raw_page_rows")
    runs = t.crawl_runs.select("run_id", "entity_id", "source", "rule_set_id")
    page_counts = t.listing_pages.groupBy("run_id").agg(F.count(F.lit(1)).alias("html_pages"))
    raw_pages = parsed.groupBy("run_id").agg(F.count(F.lit(1)).alias("html_raw"))
    feed = rec.distinct_rows(t.listing_rows, "run_id", "page_num").groupBy("run_id").agg(
        F.count_distinct("page_num").alias("rows_pages"), F.count(F.lit(1)).alias("rows_raw"))
    cands = stage(candidates(t, parsed), f"{work}/candidates")
    cand_counts = cands.groupBy("run_id").agg(F.count(F.lit(1)).alias("candidates"))
    valid = stage(validated(t, book, cands), f"{work}/validated")
    valid_counts = valid.groupBy("run_id").agg(F.count(F.lit(1)).alias("valid"))
    inserted = inc.new_rows(valid, t.regulations).groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted"))
    out = runs
    for df in (page_counts, raw_pages, feed, cand_counts, valid_counts, inserted):
        out = out.join(df, "run_id", "left")
    html_run = F.col("source") == "html"
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "entity_id", "source",
        F.coalesce(F.when(html_run, F.col("html_pages")).otherwise(F.col("rows_pages")), zero).alias("pages"),
        F.coalesce(F.when(html_run, F.col("html_raw")).otherwise(F.col("rows_raw")), zero).alias("raw_rows"),
        F.coalesce("candidates", zero).alias("candidates"),
        F.coalesce("valid", zero).alias("valid"),
        F.coalesce("inserted", zero).alias("inserted"),
        (~F.col("rule_set_id").isin(book.fatal_sets) if book.fatal_sets else F.lit(True)).alias("rule_set_ok"))


ITEM = ["title", "created_at", "external_link"]


def listing_churn_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, listed items new, kept or gone against the agency's previous run."""
    t = Tables(spark, folder)
    items = candidates(t).select("run_id", *ITEM).distinct()
    runs = t.crawl_runs.select("run_id", "entity_id", "started_at")
    # One row per run: the window runs over the run table, never over items.
    prev = runs.withColumn("prev_run", F.lag("run_id").over(Window.partitionBy("entity_id").orderBy(
        "started_at", "run_id")))
    nxt = prev.where(F.col("prev_run").isNotNull()).select(F.col("prev_run").alias("run_id"),
                                                           F.col("run_id").alias("next_run"))
    previous_items = items.join(nxt, "run_id", "inner").select(F.col("next_run").alias("run_id"), *ITEM)
    cur = items.withColumn("__cur", F.lit(True))
    old = previous_items.withColumn("__old", F.lit(True))
    run_key = F.coalesce(cur["run_id"], old["run_id"])
    both = cur.join(old, [cur[c].eqNullSafe(old[c]) for c in ["run_id", *ITEM]], "full").select(
        run_key.alias("run_id"), cur["__cur"], old["__old"])
    counts = both.groupBy("run_id").agg(
        F.count_if(F.col("__cur").isNotNull()).alias("items"),
        F.count_if(F.col("__cur").isNotNull() & F.col("__old").isNull()).alias("added"),
        F.count_if(F.col("__cur").isNotNull() & F.col("__old").isNotNull()).alias("kept"),
        F.count_if(F.col("__cur").isNull() & F.col("__old").isNotNull()).alias("gone"))
    zero = F.lit(0).cast("bigint")
    out = runs.join(counts, "run_id", "left")
    return out.select("run_id", "entity_id", *[F.coalesce(c, zero).alias(c) for c in ["items", "added", "kept",
                                                                                        "gone"]])


def entity_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency, distinct valid listed regulations still missing from the store."""
    t = Tables(spark, folder)
    valid = inc.with_key(validated(t, rule_book(t)))
    listed = valid.groupBy(*inc.KEY).agg(F.min_by("entity_id", "started_at").alias("entity_id"),
                                         F.max("started_at").alias("last_listed"))
    stored = inc.stored_keys(t.regulations).select(*inc.KEY)
    missing = null_safe_join(listed, stored, inc.KEY, "left_anti")
    return missing.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("missing"), F.min("__k_created").alias("oldest"),
        F.max("__k_created").alias("newest"), F.max("last_listed").alias("last_listed"))


def approx_distinct_keys_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency: exact listed feed rows, approximate distinct items (1% error)."""
    records = feed_records(Tables(spark, folder))
    return records.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.approx_count_distinct(F.struct(*ITEM), 0.01).cast("double").alias("approx_items"))


def entity_monthly_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency and month of creation date, parents the in-order replay of
    every run would insert: how far back each agency's backlog reaches."""
    t = Tables(spark, folder)
    new = inc.new_rows(validated(t, rule_book(t)), t.regulations)
    month = F.to_date(F.date_trunc("month", F.col("created_at")))
    return new.groupBy("entity_id", month.alias("month")).agg(F.count(F.lit(1)).alias("inserted"))

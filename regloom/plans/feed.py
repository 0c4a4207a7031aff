"""Jobs over the row feed: raw listing rows to records, and the column checks
that run over every raw cell.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.functions import coerce, dates, text
from regloom.operators import records as rec
from regloom.operators.joins import join_dimension
from regloom.tables import Tables

RECORD_OUTPUT = [
    "row_id", "run_id", "entity_id", "page_num", "row_num", "created_at", "update_at", "is_active",
    "title", "gtype", "entity", "external_link", "rtype_id", "summary", "classification_id",
]


def feed_records(t: Tables) -> DataFrame:
    """Candidate records of the feed with the run's time and rule set."""
    return rec.records_from_feed(t.listing_rows, t.agencies, t.crawl_runs)


def clean_quotes_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw title and summary with quote marks removed and white space collapsed."""
    rows = rec.distinct_rows(Tables(spark, folder).listing_rows, "title_raw", "summary_raw")
    return rows.select("row_id", text.clean_text(F.col("title_raw")).alias("title_clean"),
                       text.clean_text(F.col("summary_raw")).alias("summary_clean"))


def sentence_case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw summary cleaned and sentence-cased."""
    rows = rec.distinct_rows(Tables(spark, folder).listing_rows, "summary_raw")
    summary = F.when(F.col("summary_raw").isNotNull(), text.sentence_case(text.clean_text(F.col("summary_raw"))))
    return rows.select("row_id", summary.alias("summary"))


def absolute_link(spark: SparkSession, folder: str) -> DataFrame:
    """Raw links made absolute with the agency's origin."""
    t = Tables(spark, folder)
    rows = rec.distinct_rows(t.listing_rows, "entity_id", "href").where(F.col("href").isNotNull() & (F.col("href") != ""))
    rows = join_dimension(rows.select("row_id", "entity_id", "href"), t.agencies.select("entity_id", "origin"),
                          "entity_id", "left")
    return rows.select("row_id", text.absolute_link(F.col("href"), F.col("origin")).alias("link"))


def normalise_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """The listing's date text from the raw date cells, and whether it is present."""
    rows = rec.distinct_rows(Tables(spark, folder).listing_rows, "date_attr", "date_span", "date_cell")
    d = dates.normalise_date_text(F.col("date_attr"), F.col("date_span"), F.col("date_cell"))
    return rows.select("row_id", d.alias("date_text")).withColumn("present", ~text.is_blank(F.col("date_text")))


def strip_time_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Span content timestamps read as wall clock, with the offset split off."""
    rows = rec.distinct_rows(Tables(spark, folder).listing_rows, "date_attr").where(F.col("date_attr").isNotNull())
    return rows.select("row_id", dates.wall_clock(F.col("date_attr")).alias("wall_clock"),
                       dates.utc_offset(F.col("date_attr")).alias("utc_offset"))


def records_from_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate regulation records of the row feed."""
    return feed_records(Tables(spark, folder)).select(*RECORD_OUTPUT)


def lenient_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Record date text parsed the way the freshness gate parses it."""
    r = feed_records(Tables(spark, folder))
    return r.select("row_id", F.col("created_at").alias("value"),
                    dates.lenient_timestamp(F.col("created_at")).alias("parsed"))


def extraction_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per (run, page) by the first record rule they fail, or kept."""
    t = Tables(spark, folder)
    raw = rec.with_record_values(rec.without_summary(t.listing_rows), t.agencies, t.crawl_runs)
    return rec.extraction_tallies(raw, ["run_id", "page_num"])


def skip_reasons_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency, share of raw rows lost at extraction by each skip reason."""
    t = Tables(spark, folder)
    raw = rec.with_record_values(rec.without_summary(t.listing_rows), t.agencies, t.crawl_runs)
    counts = rec.extraction_tallies(raw, ["entity_id"])
    totals = counts.groupBy("entity_id").agg(F.sum("rows").alias("__total"))
    out = counts.join(totals, "entity_id")
    out = join_dimension(out, t.agencies.select("entity_id", "entity_name"), "entity_id", "left")
    return out.select("entity_id", "entity_name", "reason", "rows",
                      (F.col("rows") / F.col("__total")).cast("double").alias("share"))


def late_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, feed rows delivered more than a day after the run started."""
    t = Tables(spark, folder)
    rows = rec.distinct_rows(t.listing_rows, "run_id", "seen_at").select("row_id", "run_id", "seen_at")
    rows = join_dimension(rows, t.crawl_runs.select("run_id", "started_at"), "run_id", "inner")
    delay_s = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("seen_at"))
    rows = rows.withColumn("__delay_us", delay_s)
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__delay_us") > F.lit(86400 * 1_000_000)).alias("late_rows"),
        (F.max("__delay_us") / F.lit(3600e6)).cast("double").alias("max_delay_hours"),
    )


def coerce_integer_values(spark: SparkSession, folder: str) -> DataFrame:
    """The integer rule applied to every raw date span cell."""
    rows = rec.distinct_rows(Tables(spark, folder).listing_rows, "date_span")
    out = rows.select("row_id", F.col("date_span").alias("value"),
                      coerce.coerce_integer(F.col("date_span")).alias("parsed"))
    return out.withColumn("valid", F.col("parsed").isNotNull() | F.col("value").isNull())


def coerce_boolean_values(spark: SparkSession, folder: str) -> DataFrame:
    """The boolean rule applied to every raw summary cell."""
    rows = rec.distinct_rows(Tables(spark, folder).listing_rows, "summary_raw")
    out = rows.select("row_id", F.col("summary_raw").alias("value"),
                      coerce.coerce_boolean(F.col("summary_raw")).alias("parsed"))
    return out.withColumn("valid", F.col("parsed").isNotNull() | F.col("value").isNull())


def coerce_date_values(spark: SparkSession, folder: str) -> DataFrame:
    """The date rule applied to every record's date text."""
    r = feed_records(Tables(spark, folder))
    out = r.select("row_id", F.col("created_at").alias("value"), dates.coerce_date(F.col("created_at")).alias("parsed"))
    return out.withColumn("valid", F.col("parsed").isNotNull())


def check_url_values(spark: SparkSession, folder: str) -> DataFrame:
    """The url rule applied to every record's absolute link."""
    r = feed_records(Tables(spark, folder))
    out = r.select("row_id", F.col("external_link").alias("value"),
                   coerce.coerce_url(F.col("external_link")).alias("parsed"))
    return out.withColumn("valid", F.col("parsed").isNotNull())

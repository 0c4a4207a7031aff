"""Raw listing rows to candidate regulation records.

A raw row carries the strings the listing shows for one item (anchor text,
link, summary cell, date span or cell). The record rules clean the title and
drop it above 65 characters, make the link absolute, sentence-case the
summary, normalise the date text, classify the type and stamp the agency's
constants and the run time. Every step is a Spark expression, so the whole
transformation is one narrow, code-generated stage after the two dimension
joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.functions import dates, text
from regloom.operators.joins import join_dimension

TITLE_MAX_CHARS = 65

# Skip reasons, in the order the record rules check them.
NO_TITLE, TITLE_TOO_LONG, NO_LINK, NO_DATE, KEPT = "no_title", "title_too_long", "no_link", "no_date", "kept"

RECORD_COLUMNS = [
    "created_at", "update_at", "is_active", "title", "gtype", "entity",
    "external_link", "rtype_id", "summary", "classification_id",
]


def distinct_rows(listing_rows: DataFrame, *columns: str) -> DataFrame:
    """One row per ``row_id``, with ``columns`` or all: rows delivered twice
    are verbatim copies, so ``distinct`` removes them.

    Only the named columns are read and shuffled. ``distinct`` has no
    aggregation buffers and combines before the shuffle: a row delivered many
    times costs one shuffled row per map partition.
    """
    return (listing_rows.select("row_id", *columns) if columns else listing_rows).distinct()


def without_summary(listing_rows: DataFrame) -> DataFrame:
    """Distinct rows for questions that the summary, the longest text, has no part in."""
    kept = [c for c in listing_rows.columns if c not in ("row_id", "summary_raw")]
    return distinct_rows(listing_rows, *kept).withColumn("summary_raw", F.lit(None).cast("string"))


def skip_reason(title_raw: Column, title: Column, href: Column, created_at: Column) -> Column:
    """The first record rule a raw row fails, or 'kept'."""
    return (
        F.when(title_raw.isNull(), NO_TITLE)
        .when(F.length(title) > TITLE_MAX_CHARS, TITLE_TOO_LONG)
        .when(href.isNull() | (href == ""), NO_LINK)
        .when(text.is_blank(created_at), NO_DATE)
        .otherwise(KEPT)
    )


def with_record_values(raw: DataFrame, agencies: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows with every record value computed and a ``reason`` column.

    ``raw`` needs ``run_id``, ``entity_id`` and the raw string columns. The
    agency supplies the entity text, link origin and classification; the run
    supplies the load time, rule set and page count.
    """
    ag = agencies.select("entity_id", "entity_name", "origin", F.col("classification_id").alias("__class_id"))
    rn = runs.select("run_id", "started_at", "rule_set_id", "num_pages", "force_scrape", "source")
    df = join_dimension(raw, ag, "entity_id", "left")
    df = join_dimension(df, rn, "run_id", "left")
    title = text.clean_text(F.col("title_raw"))
    created = dates.normalise_date_text(F.col("date_attr"), F.col("date_span"), F.col("date_cell"))
    # Cleaned once in its own projection: sentence case reads it three times,
    # and summaries run to several kilobytes.
    df = df.withColumns({
        "title": title,
        "created_at": created,
        "__summary_clean": text.clean_text(F.col("summary_raw")),
    })
    df = df.withColumn("summary", F.when(F.col("summary_raw").isNotNull(),
                                         text.sentence_case(F.col("__summary_clean")))).drop("__summary_clean")
    return df.withColumns({
        "reason": skip_reason(F.col("title_raw"), F.col("title"), F.col("href"), F.col("created_at")),
        "external_link": text.absolute_link(F.col("href"), F.col("origin")),
        "gtype": F.lit("link"),
        "entity": F.col("entity_name"),
        "classification_id": F.col("__class_id"),
        "is_active": F.lit(True),
        "update_at": F.col("started_at"),
        "rtype_id": text.classify_rtype(F.col("title")),
    })


def records_from_raw(raw: DataFrame, agencies: DataFrame, runs: DataFrame, keep: list[str]) -> DataFrame:
    """Candidate records of the raw rows that pass every record rule.

    ``keep`` names the identifying columns carried through (for example
    ``row_id`` or ``page_id``); the run's ``started_at`` and ``rule_set_id``
    are kept for validation and ordering.
    """
    df = with_record_values(raw, agencies, runs).where(F.col("reason") == KEPT)
    return df.select(*keep, "run_id", "entity_id", "page_num", "row_num", *RECORD_COLUMNS,
                     "started_at", "rule_set_id", "num_pages", "source")


def records_from_feed(listing_rows: DataFrame, agencies: DataFrame, runs: DataFrame) -> DataFrame:
    """Candidate records of the row feed, one per distinct ``row_id``."""
    return records_from_raw(distinct_rows(listing_rows), agencies, runs, ["row_id"])


def extraction_tallies(raw_with_values: DataFrame, by: list[str]) -> DataFrame:
    """Rows per skip reason (including 'kept') for each group in ``by``."""
    return raw_with_values.groupBy(*by, "reason").agg(F.count(F.lit(1)).alias("rows"))

"""What is one regulation: its listed versions over time, the stored rows that
belong to it, and how deep in the listings new ones are found."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regloom.functions.text import strip_ws
from regloom.operators import incremental as inc
from regloom.operators import validation as val
from regloom.operators.groups import connected_groups
from regloom.operators.joins import null_safe_join
from regloom.plans import runs
from regloom.plans.checks import rule_book
from regloom.plans.pages import all_records
from regloom.session import fresh_work_dir
from regloom.sources.store import Store
from regloom.tables import Tables

LISTED = ["entity_id", "external_link"]
STATE = ["title", "created_at", "summary"]


def state_versions(records: DataFrame) -> DataFrame:
    """The versions of every listed regulation in run order.

    Each run counts with its first record of a regulation. A version begins
    where the state differs from the run before, so a window sorts one row per
    regulation and run. A regulation without a link is one per agency.
    """
    place = F.struct("page_num", "row_num", "source_id", *STATE)
    per_run = records.groupBy(*LISTED, "run_id").agg(F.min("started_at").alias("started_at"), F.min(place).alias("__first"))
    per_run = per_run.select(*LISTED, "run_id", "started_at", *[F.col(f"__first.{c}") for c in STATE])
    in_time = Window.partitionBy(*LISTED).orderBy("started_at", "run_id")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_time)) for c in STATE])
    begins = (F.row_number().over(in_time) == 1) | ~same
    numbered = per_run.withColumn("__begins", begins.cast("long")).withColumn("version", F.sum("__begins").over(in_time))
    begun = F.struct("started_at", "run_id", *STATE)
    versions = numbered.groupBy(*LISTED, "version").agg(F.min(begun).alias("__first"), F.count(F.lit(1)).alias("runs"))
    following = F.lead("__first.started_at").over(Window.partitionBy(*LISTED).orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        *LISTED, "version", *[F.col(f"__first.{c}") for c in STATE], F.col("__first.started_at").alias("valid_from"), "valid_to",
        "runs")


def listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each listed regulation's title, date and summary, and from when to when it was listed so."""
    t = Tables(spark, folder)
    return state_versions(val.validate(all_records(t), rule_book(t)))


def depths(records: DataFrame, regulations: DataFrame) -> DataFrame:
    """Per agency and number of pages, the new regulations that runs of so many pages find."""
    keyed = inc.with_key(records).groupBy("entity_id", *inc.KEY).agg((F.min("page_num") + 1).alias("pages"))
    new = null_safe_join(keyed, inc.stored_keys(regulations).select(*inc.KEY), inc.KEY, "left_anti")
    added = new.groupBy("entity_id", "pages").agg(F.count(F.lit(1)).alias("added"))
    of_agency = Window.partitionBy("entity_id")
    found = F.sum("added").over(of_agency.orderBy("pages"))
    return added.select("entity_id", F.col("pages").cast("bigint").alias("pages"), "added", found.alias("found"),
                        (found / F.sum("added").over(of_agency)).alias("share"))


def crawl_depth_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each agency's new regulations are still found if every run stops after so many pages."""
    t = Tables(spark, folder)
    return depths(val.validate(all_records(t), rule_book(t)), t.regulations)


def identities(parents: DataFrame, staging: str) -> DataFrame:
    """Per stored row, the smallest id of its regulation and how many rows that has.

    Rows with an equal link are one regulation, and so are rows whose entity,
    stripped title and date are all equal, also over a chain of other rows. A
    NULL or empty value ties nothing.
    """
    rows = parents.select("id", "entity", strip_ws(F.col("title")).alias("title"), "created_at", "external_link")

    def tied(columns: list[str], filled: str) -> DataFrame:
        some = rows.where(filled).select("id", *columns)
        first = some.groupBy(*columns).agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
        return some.join(first, columns).select(F.col("id").alias("a"), "b")

    ties = tied(["external_link"], "external_link <> ''").unionByName(
        tied(["entity", "title", "created_at"], "entity <> '' AND title <> '' AND created_at IS NOT NULL"))
    groups = connected_groups(ties, staging)
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select("id").join(groups.join(sizes, "root"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("regulation_id"), F.coalesce("rows", F.lit(1)).cast("bigint").alias("rows"))


def regulation_identities(spark: SparkSession, folder: str) -> DataFrame:
    """After the replay of all runs, which stored rows are one regulation under edited titles, dates, links or names."""
    work = fresh_work_dir(spark, "identities")
    runs.replay_runs_incremental(spark, folder, work)
    return identities(Store(spark, f"{work}/store", base=folder).parents(), f"{work}/groups")

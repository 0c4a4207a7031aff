"""Reports, exports and maintenance jobs over the parent and child tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regloom.functions import dates, text
from regloom.functions.coerce import coerce_url
from regloom.operators import incremental as inc
from regloom.operators.joins import null_safe_join
from regloom.operators.loader import repair_children, stage
from regloom.session import fresh_work_dir
from regloom.sources import csv as csv_sink
from regloom.sources.store import Store
from regloom.tables import Tables

NO_SUMMARY, NO_LINK = "[Sin resumen]", "[Sin enlace]"
TITLE_MAX_CHARS = 65


def table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row totals of the parent and child tables."""
    t = Tables(spark, folder)
    parents = t.regulations.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("regulations").alias("table_name"),
                                                                          "rows")
    children = t.regulations_component.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("regulations_component").alias("table_name"), "rows")
    return parents.unionByName(children)


def rows_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Stored parents per exact entity text, NULL as its own group."""
    return Tables(spark, folder).regulations.groupBy("entity").agg(F.count(F.lit(1)).alias("rows"))


def rows_per_gtype(spark: SparkSession, folder: str) -> DataFrame:
    """Stored parents per document type, NULL types left out."""
    regs = Tables(spark, folder).regulations.where(F.col("gtype").isNotNull())
    return regs.groupBy("gtype").agg(F.count(F.lit(1)).alias("rows"))


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; Spark plans the
    limit as a top-k per partition, so no full sort happens."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def latest_regulations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten parents with the latest creation date (NULL dates first)."""
    regs = Tables(spark, folder).regulations.select("id", "title", "entity", "gtype", "created_at")
    out = _ranked_top(regs, [F.desc_nulls_first("created_at"), F.asc("id")], 10)
    return out.select("rank", "id", "title", "entity", "gtype", "created_at")


def latest_components(spark: SparkSession, folder: str) -> DataFrame:
    """The ten child rows with the highest child id, with their parent's title and entity."""
    t = Tables(spark, folder)
    kids = t.regulations_component.select("id", "regulations_id", "components_id")
    parents = t.regulations.select(F.col("id").alias("regulations_id"), "title", "entity")
    joined = kids.join(parents, "regulations_id", "inner")
    out = _ranked_top(joined, [F.desc("id")], 10)
    return out.select("rank", "id", "title", "entity", "components_id")


def newest_ids_of_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity text, its ten highest parent ids."""
    regs = Tables(spark, folder).regulations.where(F.col("entity").isNotNull()).select("entity", "id")
    w = Window.partitionBy("entity").orderBy(F.desc("id"))
    ranked = regs.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 10).select("entity", "rank", "id")


def component_rollup(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Per parent id: number of non-NULL child components and their sorted
    list (NULL when none). Children are aggregated before the join."""
    per_parent = children.where(F.col("components_id").isNotNull()).groupBy("regulations_id").agg(
        F.count(F.lit(1)).alias("component_count"),
        F.sort_array(F.collect_list("components_id")).alias("component_ids"))
    joined = parents.join(per_parent.withColumnRenamed("regulations_id", "id"), "id", "left")
    return joined.withColumn("component_count", F.coalesce("component_count", F.lit(0)).cast("bigint"))


def regulations_with_components(spark: SparkSession, folder: str) -> DataFrame:
    """Children rolled up per parent: count and sorted component ids."""
    t = Tables(spark, folder)
    return component_rollup(t.regulations.select("id"), t.regulations_component).select(
        "id", "component_count", "component_ids")


EXPORT_COLUMNS = ["id", "title", "entity", "gtype", "created_at", "update_at", "is_active", "external_link",
                  "rtype_id", "summary", "classification_id", "component_count", "component_ids"]


def newest_first(rows: DataFrame) -> DataFrame:
    """Rows of ``export_rows`` by their exact creation time, missing ones first, then by id."""
    return rows.orderBy(F.desc_nulls_first("__created"), F.asc("id"))


def export_rows(parents: DataFrame, children: DataFrame, limit: int | None = None) -> DataFrame:
    """Every parent with its children rolled up, formatted for export, or the
    ``limit`` newest. ``__created`` keeps the exact time to sort by."""
    out = component_rollup(parents, children).select(
        "id", "title", "entity", "gtype",
        dates.format_seconds(F.col("created_at")).alias("created_at"),
        dates.format_seconds(F.col("update_at")).alias("update_at"),
        "is_active", F.coalesce("external_link", F.lit(NO_LINK)).alias("external_link"), "rtype_id",
        F.coalesce("summary", F.lit(NO_SUMMARY)).alias("summary"), "classification_id", "component_count",
        F.array_join(F.col("component_ids").cast("array<string>"), ", ").alias("component_ids"),
        F.col("created_at").alias("__created"))
    return newest_first(out).limit(limit) if limit else out


def regulations_export(parents: DataFrame, children: DataFrame, limit: int | None = None) -> DataFrame:
    """The export's rows newest first (NULL dates first, then id)."""
    return newest_first(export_rows(parents, children, limit)).select(*EXPORT_COLUMNS)


def write_regulations_csv(parents: DataFrame, children: DataFrame, output: str, work: str, limit: int | None = None,
                          single_file: bool = True) -> DataFrame:
    """Writes the parent export to ``output`` and its profile under ``work``; returns the rows written."""
    rows = stage(export_rows(parents, children, limit), f"{work}/rows")
    csv_sink.write_csv(newest_first(rows).select(*EXPORT_COLUMNS), output, single_file)
    profile(rows.select("entity", F.col("__created").alias("created_at"))).write.parquet(f"{work}/profile")
    return rows.select(*EXPORT_COLUMNS)


def export_regulations_csv(spark: SparkSession, folder: str, output: str | None = None,
                           limit: int | None = None) -> DataFrame:
    """Export every parent with its children, or the ``limit`` newest, to one
    CSV with header under ``output``; the rows written are returned, and their
    profile is written beside the staged rows."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "export-regulations")
    return write_regulations_csv(t.regulations, t.regulations_component, output or f"{work}/regulations_csv", work, limit)


def components_export(parents: DataFrame, children: DataFrame, limit: int | None = None) -> DataFrame:
    """Every child with its parent's title, entity and date, newest child first."""
    p = parents.select(F.col("id").alias("regulations_id"), F.col("title").alias("regulation_title"), "entity",
                       F.col("created_at").alias("regulation_date"))
    joined = children.join(p, "regulations_id", "inner").select(
        F.col("id").alias("component_id"), "regulations_id", "components_id", "regulation_title", "entity",
        "regulation_date").orderBy(F.desc("component_id"))
    return joined.limit(limit) if limit else joined


def write_components_csv(parents: DataFrame, children: DataFrame, output: str, work: str, limit: int | None = None,
                         single_file: bool = True) -> DataFrame:
    """Writes the child export to ``output``; returns the rows written."""
    # Joined once: the sink and the caller both read the staged rows.
    rows = stage(components_export(parents, children, limit), f"{work}/rows")
    csv_sink.write_csv(rows.orderBy(F.desc("component_id")), output, single_file)
    return rows


def export_components_csv(spark: SparkSession, folder: str, output: str | None = None,
                          limit: int | None = None) -> DataFrame:
    """Export every child joined to its parent, or the ``limit`` newest, to one
    CSV with header under ``output``; the rows written are returned."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "export-components")
    return write_components_csv(t.regulations, t.regulations_component, output or f"{work}/components_csv", work, limit)


def profile(parents: DataFrame) -> DataFrame:
    """Rows, distinct entities, earliest and latest creation date."""
    return parents.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("entity").alias("entities"),
        dates.format_seconds(F.min("created_at")).alias("first_date"),
        dates.format_seconds(F.max("created_at")).alias("last_date"))


def export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the parent export: rows, entities, first and last date."""
    return profile(Tables(spark, folder).regulations)


def approx_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows; distinct entities and links by HyperLogLog (1% error)."""
    regs = Tables(spark, folder).regulations
    return regs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("entity", 0.01).cast("double").alias("approx_entities"),
        F.approx_count_distinct("external_link", 0.01).cast("double").alias("approx_links"))


def approx_created_date_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, approximate median and 90th percentile of creation dates,
    as days since 1970-01-01."""
    regs = Tables(spark, folder).regulations.where(F.col("entity").isNotNull() & F.col("created_at").isNotNull())
    days = regs.select("entity", dates.days_since_epoch(F.col("created_at")).alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9], 10000)
    out = days.groupBy("entity").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("entity", "rows", F.col("q")[0].alias("p50_day"), F.col("q")[1].alias("p90_day"))


def store_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys stored more than once, with copy counts and id range."""
    regs = inc.with_key(Tables(spark, folder).regulations)
    out = regs.groupBy(*inc.KEY).agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                                      F.max("id").alias("last_id")).where(F.col("copies") >= 2)
    return out.select(F.col("__k_entity").alias("entity"), F.col("__k_title").alias("title"),
                      F.col("__k_created").alias("created_at"), F.col("__k_link").alias("external_link"),
                      "copies", "first_id", "last_id")


def duplicate_parents(parents: DataFrame) -> DataFrame:
    """(removed_id, kept_id) for every stored copy of a key beyond the one with the smallest id."""
    keyed = inc.with_key(parents.select("id", "entity", "title", "created_at", "external_link"))
    kept = keyed.groupBy(*inc.KEY).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("__n")).where(
        F.col("__n") > 1)
    return null_safe_join(keyed.select("id", *inc.KEY), kept, inc.KEY, "inner").where(
        F.col("id") != F.col("kept_id")).select(F.col("id").alias("removed_id"), "kept_id")


def duplicate_removals(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Every removed copy with the parent kept for it and the children that move there."""
    moved = children.groupBy("regulations_id").agg(F.count(F.lit(1)).alias("children_moved"))
    out = duplicate_parents(parents).join(moved.withColumnRenamed("regulations_id", "removed_id"), "removed_id", "left")
    return out.withColumn("children_moved", F.coalesce("children_moved", F.lit(0)).cast("bigint"))


def deduplicate(store: Store, staging: str) -> tuple[DataFrame, Store]:
    """Remove stored copies of every key but the oldest id and re-point their
    children; writes a new version of both tables and returns it."""
    parents, children = store.parents(), store.children()
    removals = stage(duplicate_removals(parents, children), f"{staging}/removals")
    kept_parents = parents.join(removals.select(F.col("removed_id").alias("id")), "id", "left_anti")
    remap = removals.select(F.col("removed_id").alias("regulations_id"), "kept_id")
    moved_children = children.join(remap, "regulations_id", "left").select(
        "id", F.coalesce("kept_id", "regulations_id").alias("regulations_id"), "components_id")
    return removals, store.rewrite(kept_parents, moved_children, "deduplicated")


def deduplicate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stored duplicates of a natural key, keeping the oldest id."""
    work = fresh_work_dir(spark, "deduplicate")
    store = Store(spark, f"{work}/store", base=folder)
    removals, _ = deduplicate(store, f"{work}/staging")
    return removals


def parents_without_components(spark: SparkSession, folder: str) -> DataFrame:
    """Stored parents that no child row points at."""
    t = Tables(spark, folder)
    linked = t.regulations_component.select(F.col("regulations_id").alias("id")).where(F.col("id").isNotNull())
    return t.regulations.select("id", "entity", "update_at").join(linked, "id", "left_anti")


def orphan_components(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose parent reference is NULL or matches no parent."""
    t = Tables(spark, folder)
    return t.regulations_component.join(t.regulations.select(F.col("id").alias("regulations_id")),
                                        "regulations_id", "left_anti").select("id", "regulations_id",
                                                                               "components_id")


def repair_missing_components(spark: SparkSession, folder: str) -> DataFrame:
    """Give every parent without a child its child (components_id 7)."""
    work = fresh_work_dir(spark, "repair")
    store = Store(spark, f"{work}/store", base=folder)
    return repair_children(spark, store)


def classify_rtype(spark: SparkSession, folder: str) -> DataFrame:
    """Regulation type recomputed from each stored title, and whether the
    stored type agrees."""
    regs = Tables(spark, folder).regulations.where(F.col("title").isNotNull())
    expected = text.classify_rtype(F.col("title"))
    return regs.select("id", expected.alias("expected_rtype"),
                       F.coalesce(expected == F.col("rtype_id"), F.lit(False)).alias("agrees"))


def store_title_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored titles that are not clean, too long or empty."""
    regs = Tables(spark, folder).regulations.select("id", "title")
    cleaned = text.clean_text(F.col("title"))
    regs = regs.withColumn("cleaned", cleaned)
    problems = F.array_compact(F.array(
        F.when(F.col("title").isNotNull() & (F.col("title") != F.col("cleaned")), F.lit("not_clean")),
        F.when(F.length("cleaned") > TITLE_MAX_CHARS, F.lit("too_long")),
        F.when(F.col("title").isNull() | (F.col("cleaned") == ""), F.lit("empty")),
    ))
    return regs.select("id", F.explode(problems).alias("problem"), "title", "cleaned")


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold_udf(values: pd.Series) -> pd.Series:
    """Canonical decomposition, combining marks removed, lower case."""
    return values.map(_fold)


def name_variants(regulations: DataFrame, agencies: DataFrame) -> DataFrame:
    """Stored entity spellings that equal no agency's name, but exactly one when
    case and accents are ignored: variant, entity_id and the rows with it. Only
    distinct spellings reach the Python fold."""
    spellings = regulations.where(F.col("entity").isNotNull()).groupBy("entity").agg(F.count(F.lit(1)).alias("rows"))
    spellings = spellings.withColumn("__fold", fold_udf(F.col("entity")))
    names = agencies.select("entity_id", "entity_name").withColumn("__fold", fold_udf(F.col("entity_name")))
    unique_folds = names.groupBy("__fold").agg(F.count(F.lit(1)).alias("__n"), F.min("entity_id").alias("entity_id"))
    unique_folds = unique_folds.where(F.col("__n") == 1).select("__fold", "entity_id")
    exact = names.select(F.col("entity_name").alias("entity"))
    out = spellings.join(exact, "entity", "left_anti").join(unique_folds, "__fold", "inner")
    return out.select(F.col("entity").alias("variant"), "entity_id", "rows")


def entity_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entity spellings that match one agency only when case and accents are ignored."""
    t = Tables(spark, folder)
    return name_variants(t.regulations, t.agencies)


def create_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the parent and child tables where absent; report each with
    whether it was created and its rows afterwards."""
    work = fresh_work_dir(spark, "create-store")
    store = Store(spark, f"{work}/store", base=folder)
    created = store.create_missing()
    counts = {"regulations": store.parents().count(), "regulations_component": store.children().count()}
    return spark.createDataFrame([(name, flag, counts[name]) for name, flag in created],
                                 "table_name string, created boolean, rows bigint")


def store_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored entity text: parents whose link the url rule would reject
    now (missing, percent-encoded, not http(s), undotted host)."""
    regs = Tables(spark, folder).regulations.select("entity", "external_link")
    bad = coerce_url(F.col("external_link")).isNull()
    return regs.groupBy("entity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("external_link").isNull()).alias("no_link"),
        F.count_if(F.col("external_link").isNotNull() & bad).alias("rejected"))


def stored_summary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored summaries that the extraction rules would have written
    differently: not clean text, or clean but not sentence-cased."""
    regs = Tables(spark, folder).regulations.where(F.col("summary").isNotNull()).select("id", "summary")
    regs = regs.withColumn("__clean", text.clean_text(F.col("summary")))
    regs = regs.withColumn("expected", text.sentence_case(F.col("__clean")))
    problems = F.array_compact(F.array(
        F.when(F.col("summary") != F.col("__clean"), F.lit("not_clean")),
        F.when(F.col("__clean") != F.col("expected"), F.lit("not_sentence_case")),
    ))
    return regs.select("id", F.explode(problems).alias("problem"), "expected")

"""Validation jobs: rule set checks, validated records and their metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.functions import coerce
from regloom.operators import validation as val
from regloom.operators.joins import join_dimension
from regloom.plans.feed import RECORD_OUTPUT, feed_records
from regloom.session import fresh_work_dir
from regloom.tables import Tables


def rule_book(t: Tables) -> val.RuleBook:
    return val.RuleBook.from_table(t.field_rules)


def validated_feed(t: Tables, book: val.RuleBook | None = None) -> DataFrame:
    """Feed records validated with their run's rule set, with the run time and
    a ``source``/``source_id`` pair for ordering against page records."""
    book = book or rule_book(t)
    out = val.validate(feed_records(t), book)
    return out.withColumns({"source": F.lit("rows"), "source_id": F.col("row_id")})


def rule_set_check(spark: SparkSession, folder: str) -> DataFrame:
    """Defects of every rule: bad pattern (fatal), unknown or missing type,
    unknown field."""
    return val.rule_defects(Tables(spark, folder).field_rules)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records validated with each run's rule set. Every rule set is
    checked first; runs whose set is fatal are written to a report table and
    give no rows."""
    t = Tables(spark, folder)
    book = rule_book(t)
    work = fresh_work_dir(spark, "validate-records")
    val.rejected_runs(t.crawl_runs, book).write.parquet(f"{work}/rejected_runs")
    return validated_feed(t, book).select(*RECORD_OUTPUT)


def validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and ruled field: input, valid and dropped rows, values invalidated."""
    t = Tables(spark, folder)
    book = rule_book(t)
    flagged = val.apply_rules(feed_records(t), book).where(F.col("rule_set_id").isin(book.usable_sets))
    fields = book.ruled_fields()
    aggs = [F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("__keep")).alias("valid_rows")]
    aggs += [F.count_if(F.col(f"__inv_{f}")).alias(f"__inv_{f}") for f in fields]
    per_run = flagged.groupBy("run_id", "rule_set_id").agg(*aggs)
    rules = t.field_rules.where(F.col("rule_set_id").isin(book.usable_sets)).select("rule_set_id", "field_name")
    out = join_dimension(per_run, rules, "rule_set_id", "inner")
    invalid = reduce(lambda acc, f: acc.when(F.col("field_name") == f, F.col(f"__inv_{f}")),
                     fields[1:], F.when(F.col("field_name") == fields[0], F.col(f"__inv_{fields[0]}"))) \
        if fields else F.lit(0)
    return out.select(
        "run_id", "field_name", "input_rows", "valid_rows",
        (F.col("input_rows") - F.col("valid_rows")).alias("dropped_rows"),
        F.coalesce(invalid, F.lit(0)).cast("bigint").alias("invalid"),
    )


def required_field_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records a run's rule set drops, one row per missing required field."""
    t = Tables(spark, folder)
    book = rule_book(t)
    flagged = val.apply_rules(feed_records(t), book).where(F.col("rule_set_id").isin(book.usable_sets))
    fields = book.ruled_fields()
    missing = F.array_compact(F.array(*[F.when(F.col(f"__missing_{f}"), F.lit(f)) for f in fields]))
    return flagged.select("row_id", "run_id", F.explode(missing).alias("field_name"))


def regex_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable title pattern applied to every candidate title."""
    t = Tables(spark, folder)
    book = rule_book(t)
    title_rules = [r for r in book.rules
                   if r.field_name == "title" and r.pattern is not None and val.python_pattern_ok(r.pattern)]
    records = feed_records(t).select("row_id", "title")
    checks = F.array(*[
        F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                 coerce.matches_at_start(F.col("title"), r.pattern).alias("matched"))
        for r in title_rules
    ]) if title_rules else F.array().cast("array<struct<rule_id:bigint,matched:boolean>>")
    return records.select("row_id", F.explode(checks).alias("c")).select("c.rule_id", "row_id", "c.matched")


def rule_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and dropped records per agency under every usable rule set, in one
    scan: each set's keep flag is a column, and the counts are unpivoted."""
    t = Tables(spark, folder)
    book = rule_book(t)
    records = val.with_ruled_fields(feed_records(t), book)
    if not book.usable_sets:
        return spark.createDataFrame([], "rule_set_id bigint, entity_id bigint, input_rows bigint, "
                                         "valid_rows bigint, dropped_rows bigint")
    flags = {f"__keep_{s}": val.keep_condition(records, book, s) for s in book.usable_sets}
    aggs = [F.count(F.lit(1)).alias("input_rows")] + [
        F.count_if(F.col(f"__keep_{s}")).alias(f"__valid_{s}") for s in book.usable_sets]
    per_entity = records.withColumns(flags).groupBy("entity_id").agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(s).cast("bigint").alias("rule_set_id"), F.col(f"__valid_{s}").alias("valid_rows"))
        for s in book.usable_sets]))
    out = per_entity.select("entity_id", "input_rows", stack.alias("v"))
    return out.select("v.rule_set_id", "entity_id", "input_rows", "v.valid_rows",
                      (F.col("input_rows") - F.col("v.valid_rows")).alias("dropped_rows"))

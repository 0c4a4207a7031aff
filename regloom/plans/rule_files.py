"""Trying out rule files before they are put to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regloom.operators import validation as val
from regloom.plans.pages import combine_batches
from regloom.session import fresh_work_dir
from regloom.tables import Tables


def validate_with_rule_files(spark: SparkSession, folder: str, rule_files: str | None = None) -> DataFrame:
    """What every rule of every rule file would cost, over all candidate records.

    ``rule_files`` names a folder of YAML files, one for each rule set; without
    it they are written from the table ``field_rules`` first. Files with a
    malformed pattern are listed in a table of their own and give no rows.
    """
    work = fresh_work_dir(spark, "rule-files")
    if rule_files is None:
        rule_files = f"{work}/rule_files"
        val.write_rule_files(Tables(spark, folder).field_rules, rule_files)
    book = val.RuleBook.from_folder(spark, rule_files)
    bad = [(r.rule_set_id, r.field_name, r.pattern) for r in book.rules if not val.python_pattern_ok(r.pattern)]
    spark.createDataFrame(bad, "rule_set_id bigint, field_name string, pattern string").write.parquet(f"{work}/rejected_files")
    return val.rule_costs(combine_batches(spark, folder), book)

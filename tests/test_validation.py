"""Rule-driven validation on small record tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from regloom import schemas
from regloom.operators import validation as val
from regloom.operators.validation import Rule, RuleBook

DEFAULT = [
    Rule(1, 1, "title", "string", True, "^.{1,65}$"),
    Rule(2, 1, "external_link", "url", True, None),
    Rule(3, 1, "created_at", "date", True, None),
    Rule(4, 1, "entity", "string", True, None),
    Rule(5, 1, "summary", "string", False, None),
    Rule(6, 1, "rtype_id", "integer", False, None),
    Rule(7, 1, "is_active", "boolean", False, None),
]
RECORDS = ("k int, rule_set_id bigint, title string, external_link string, created_at string, entity string, "
           "summary string, rtype_id string, is_active string")


def records(spark, rows):
    return spark.createDataFrame(rows, RECORDS)


def test_nulls_drops_and_counts(spark):
    book = RuleBook(DEFAULT)
    df = records(spark, [
        (1, 1, "Decreto 1", "https://a.co/1", "2022-07-29", "E", None, "14", "true"),
        (2, 1, None, "https://a.co/2", "2022-07-29", "E", None, "14", None),        # NULL title: dropped
        (3, 1, "Decreto 3", "https://a.co/3", "2022-07-29", "E", None, "15.0", None),  # bad integer, kept
        (4, 1, "x" * 66, "ftp://a.co/4", "2022-07-29", "E", None, None, None),       # two bad required fields
        (5, 1, "", "https://a.co/5", "2022-07-29", "E", "", None, "t"),              # '' fails the title pattern
    ])
    flagged = val.apply_rules(df, book).orderBy("k").collect()
    assert [r["__keep"] for r in flagged] == [True, False, True, False, False]
    assert [r["__inv_title"] for r in flagged] == [False, False, False, True, True]
    assert [r["__inv_rtype_id"] for r in flagged] == [False, False, True, False, False]
    assert [r["__inv_external_link"] for r in flagged] == [False, False, False, True, False]
    assert [r["__inv_is_active"] for r in flagged] == [False, False, False, False, True]
    assert flagged[2]["rtype_id"] is None and flagged[0]["rtype_id"] == "14"
    assert flagged[0]["created_at"] == dt.datetime(2022, 7, 29)
    assert [r["__missing_title"] for r in flagged] == [False, True, False, True, True]
    kept = val.validate(df, book).orderBy("k").collect()
    assert [r.k for r in kept] == [1, 3]


def test_fatal_set_and_unruled_set(spark):
    rules = DEFAULT + [Rule(9, 4, "title", "string", True, "^(.{1,65}$")]
    book = RuleBook(rules)
    assert book.fatal_sets == [4] and book.usable_sets == [1]
    df = records(spark, [(1, 4, "Decreto 1", "https://a.co/1", "2022-07-29", "E", None, None, None),
                         (2, 1, "Decreto 1", "https://a.co/1", "2022-07-29", "E", None, None, None)])
    assert [r.k for r in val.validate(df, book).collect()] == [2]


def test_pattern_on_coerced_date_text(spark):
    book = RuleBook([Rule(1, 5, "created_at", "date", True, "^20"), Rule(2, 5, "title", "string", True,
                                                                           "(?i)^(resoluci[oó]n|decreto)")])
    df = records(spark, [(1, 5, "RESOLUCIÓN 1", None, "2022-7-9", "E", None, None, None),
                         (2, 5, "Circular 2", None, "2022-07-09", "E", None, None, None),
                         (3, 5, "decreto 3", None, "1999-01-01", "E", None, None, None)])
    assert [r.k for r in val.validate(df, book).orderBy("k").collect()] == [1]


def test_missing_ruled_field_is_added(spark):
    book = RuleBook([Rule(1, 1, "review_note", "string", False, None), Rule(2, 1, "title", "string", True, None)])
    df = records(spark, [(1, 1, "T", None, None, None, None, None, None)])
    out = val.apply_rules(df, book)
    assert "review_note" in out.columns and out.first()["__keep"] is True


def test_rule_defects(spark):
    rules = spark.createDataFrame(
        [(1, 4, "title", "string", True, "^(.{1,65}$"), (2, 4, "external_link", "link", True, None),
         (3, 4, "created_at", None, True, None), (4, 4, "review_note", "string", False, None),
         (5, 1, "title", "string", True, "^.{1,65}$")],
        "rule_id bigint, rule_set_id bigint, field_name string, rule_type string, required boolean, pattern string")
    got = sorted((r.rule_id, r.problem, r.fatal) for r in val.rule_defects(rules).collect())
    assert got == [(1, "bad_pattern", True), (2, "unknown_type", False), (3, "no_type", False),
                   (4, "unknown_field", False)]


def test_keep_condition_matches_validate(spark):
    book = RuleBook(DEFAULT)
    df = records(spark, [(1, 1, "T", "https://a.co/1", "2022-07-29", "E", None, None, None),
                         (2, 1, "T", "https://a.co/1", "bad", "E", None, None, None)])
    df = val.with_ruled_fields(df, book)
    flags = [r[0] for r in df.orderBy("k").select(val.keep_condition(df, book, 1)).collect()]
    assert flags == [True, False]
    assert F is not None


def test_rules_from_a_file_equal_rules_from_a_table(spark, scratch):
    path = f"{scratch}/rules.yaml"
    with open(path, "w", encoding="utf-8") as file:
        file.write('title:\n  type: string\n  required: true\n  regex: "^.{1,65}$"\nsummary:\n  type: string\n')
    table = spark.createDataFrame([(1, 1, "title", "string", True, "^.{1,65}$"), (2, 1, "summary", "string", False, None)],
                                  schemas.FIELD_RULES)
    assert RuleBook.from_file(path).rules == sorted(RuleBook.from_table(table).rules, key=lambda r: r.rule_id)

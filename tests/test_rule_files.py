"""Rule files: written, read back, and what their rules cost."""

import os
from collections import Counter

import pytest

from regloom import schemas
from regloom.operators import validation as val
from regloom.plans import feed
from regloom.plans.rule_files import validate_with_rule_files
from regloom.tables import Tables

PATTERNS = [None, "", "^.{1,65}$", r"(?i)\s*résolución\d+ # no \"comment\": 'x'", "tab\tend\n", " \x85 é 𝄞", "- yes", "null", "  a  "]


def test_patterns_return_character_for_character(spark, scratch):
    rows = [(i, 7 + i % 2, f"field {i}", [None, "string", "no"][i % 3], i % 2 == 0, p) for i, p in enumerate(PATTERNS)]
    rows += [(100, 7, "twice", "date", True, "old"), (101, 7, "twice", None, False, "new"), (102, 9, "1", "url", True, None)]
    val.write_rule_files(spark.createDataFrame(rows, schemas.FIELD_RULES), f"{scratch}/rules")
    book = val.RuleBook.from_folder(spark, f"{scratch}/rules")
    got = {(r.rule_set_id, r.field_name): (r.rule_type, r.required, r.pattern) for r in book.rules}
    assert got == {(r[1], r[2]): r[3:] for r in rows if r[0] != 100}
    assert len(os.listdir(f"{scratch}/rules")) == 3 + 2  # a success mark and its checksum


def test_an_empty_file_has_no_rules():
    assert val.RuleBook.from_text("").rules == [] and val.RuleBook.from_text("# nothing\n").rules == []


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_costs_equal_counts_of_single_sets(spark, data_root, sample):
    """Against every record's flags under one set at a time, counted in plain Python."""
    t = Tables(spark, os.path.join(data_root, sample))
    book = val.RuleBook.from_table(t.field_rules)
    records = feed.feed_records(t)
    want = {}
    for s in book.usable_sets:
        flagged = val.apply_rules(records, book, only_set=s)
        fields = [r.field_name for r in book.sets[s]]
        counts = Counter()
        for row in flagged.select("__keep", *[f"__{x}_{f}" for f in fields for x in ("inv", "missing")]).toLocalIterator():
            missing = [f for f in fields if row[f"__missing_{f}"]]
            counts.update(["input"] + ["valid"] * row["__keep"] + [("invalid", f) for f in fields if row[f"__inv_{f}"]])
            counts.update([("only", *missing)] if len(missing) == 1 else [])
        want |= {(s, f): (counts["input"], counts["valid"], counts["invalid", f], counts["only", f]) for f in fields}
    rows = val.rule_costs(records, book).collect()
    assert {(r.rule_set_id, r.field_name): (r.input_rows, r.valid_rows, r.invalid, r.only_reason) for r in rows} == want
    assert len(rows) == len(want)


def test_a_named_folder_supplies_the_rules(spark, sf001, scratch):
    """The pattern is broken on purpose in the second file."""
    for rule_set, text in ((3, "title: {type: string, required: true, regex: '^Res'}\n"), (4, "title: {regex: '('}\n"), (5, "\n")):
        os.makedirs(f"{scratch}/own/rule_set_id={rule_set}")
        with open(f"{scratch}/own/rule_set_id={rule_set}/rules.yaml", "w", encoding="utf-8") as file:
            file.write(text)
    [row] = validate_with_rule_files(spark, sf001, f"{scratch}/own").collect()
    assert (row.rule_set_id, row.field_name, row.pattern) == (3, "title", "^Res")
    assert 0 < row.valid_rows < row.input_rows and row.invalid == row.only_reason == row.input_rows - row.valid_rows

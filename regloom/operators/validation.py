"""Rule-driven validation of candidate records.

A rule set is a list of (field, type, required, pattern) rules kept as rows of
a table. Validation coerces each ruled field by its type, applies the pattern
to the coerced value's text (anchored at the start), turns failures into NULL
and drops rows with NULL in a required field. NULL input is always valid and
'' satisfies ``required``.

Rule sets are configuration: the rules of the sets in use are collected to
the Spark driver (their number is checked) and compiled into one Spark expression
per field that switches on the row's ``rule_set_id``. Records of every run are
therefore validated in a single narrow, code-generated pass with no shuffle,
whatever mix of rule sets the runs use.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regloom.functions import coerce, dates

KNOWN_TYPES = ["string", "integer", "boolean", "date", "url"]
KNOWN_FIELDS = [
    "created_at", "update_at", "is_active", "title", "gtype", "entity",
    "external_link", "rtype_id", "summary", "classification_id",
]
BAD_PATTERN, UNKNOWN_TYPE, NO_TYPE, UNKNOWN_FIELD = "bad_pattern", "unknown_type", "no_type", "unknown_field"

# Rule sets are configuration; more rules than this is a mistake upstream.
MAX_RULES = 100_000

RULE_COSTS = ("rule_set_id bigint, field_name string, rule_type string, required boolean, pattern string, "
              "input_rows bigint, valid_rows bigint, invalid bigint, only_reason bigint")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_set_id: int
    field_name: str
    rule_type: str | None
    required: bool
    pattern: str | None


def python_pattern_ok(pattern: str | None) -> bool:
    if pattern is None:
        return True
    try:
        re.compile(pattern)
        return True
    except (re.error, RecursionError, OverflowError):
        return False


@F.pandas_udf(T.BooleanType())
def _pattern_ok_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(python_pattern_ok).astype(bool)


def rule_defects(field_rules: DataFrame) -> DataFrame:
    """One row per (rule, defect): malformed pattern (fatal), unknown type,
    missing type, or a field no record carries."""
    checks = F.array(
        F.when(F.col("pattern").isNotNull() & ~_pattern_ok_udf(F.col("pattern")), F.lit(BAD_PATTERN)),
        F.when(F.col("rule_type").isNotNull() & ~F.col("rule_type").isin(KNOWN_TYPES), F.lit(UNKNOWN_TYPE)),
        F.when(F.col("rule_type").isNull(), F.lit(NO_TYPE)),
        F.when(~F.col("field_name").isin(KNOWN_FIELDS), F.lit(UNKNOWN_FIELD)),
    )
    return (
        field_rules.select("rule_id", "rule_set_id", "field_name", F.explode(F.array_compact(checks)).alias("problem"))
        .withColumn("fatal", F.col("problem") == BAD_PATTERN)
    )


class RuleBook:
    """The rule sets of a ``field_rules`` table, ready to compile."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.sets: dict[int, list[Rule]] = {}
        for r in rules:
            self.sets.setdefault(r.rule_set_id, []).append(r)
        self.fatal_sets = sorted({r.rule_set_id for r in rules if not python_pattern_ok(r.pattern)})
        self.usable_sets = sorted(s for s in self.sets if s not in self.fatal_sets)

    @classmethod
    def from_table(cls, field_rules: DataFrame, max_rules: int = MAX_RULES) -> "RuleBook":
        rows = field_rules.limit(max_rules + 1).collect()
        if len(rows) > max_rules:
            raise ValueError(f"more than {max_rules} validation rules; rule sets must stay configuration-sized")
        return cls([Rule(r.rule_id, r.rule_set_id, r.field_name, r.rule_type, bool(r.required), r.pattern)
                    for r in rows])

    @classmethod
    def from_text(cls, text: str, rule_set_id: int = 1) -> "RuleBook":
        """One rule set from YAML: field names with type, required and regex. An empty text has no rules."""
        import yaml

        fields = {str(name): rule or {} for name, rule in (yaml.safe_load(text) or {}).items()}
        return cls([Rule(i, rule_set_id, name, rule.get("type"), bool(rule.get("required", False)), rule.get("regex"))
                    for i, (name, rule) in enumerate(fields.items(), 1)])

    @classmethod
    def from_file(cls, path: str, rule_set_id: int = 1) -> "RuleBook":
        """One rule set from a YAML file on this machine."""
        with open(path, encoding="utf-8") as file:
            return cls.from_text(file.read(), rule_set_id)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, max_files: int = MAX_RULES) -> "RuleBook":
        """The rule files of a folder on any file system Spark reads, laid out as ``write_rule_files`` does."""
        found = spark.read.text(folder, wholetext=True)
        if "rule_set_id" not in found.columns:  # a folder without any file
            return cls([])
        files = found.limit(max_files + 1).collect()
        if len(files) > max_files:
            raise ValueError(f"more than {max_files} rule files; rule sets must stay configuration-sized")
        return cls([rule for file in sorted(files, key=lambda f: f.rule_set_id)
                    for rule in cls.from_text(file.value, file.rule_set_id).rules])

    def ruled_fields(self) -> list[str]:
        seen: list[str] = []
        for s in self.usable_sets:
            for r in self.sets[s]:
                if r.field_name not in seen:
                    seen.append(r.field_name)
        return seen


def _text_of(value: Column, dtype: T.DataType) -> Column:
    """The text a coerced value shows to a pattern."""
    if isinstance(dtype, T.BooleanType):
        return F.when(value, F.lit("True")).when(~value, F.lit("False"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return dates.format_seconds(value)
    return value.cast("string")


def _coerce(value: Column, dtype: T.DataType, rule_type: str | None, out_type: T.DataType) -> tuple[Column, Column]:
    """(coerced value in ``out_type``, its text) for one rule type."""
    is_str = isinstance(dtype, T.StringType)
    is_int = isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    is_bool = isinstance(dtype, T.BooleanType)
    is_ts = isinstance(dtype, (T.TimestampNTZType, T.TimestampType))
    null = F.lit(None).cast(out_type)
    if rule_type == "integer":
        if is_int:
            return value.cast(out_type), value.cast("string")
        if is_str:
            parsed = coerce.coerce_integer(value)
            return parsed.cast(out_type), parsed.cast("string")
        return null, F.lit(None).cast("string")
    if rule_type == "boolean":
        if is_bool:
            return value.cast(out_type), _text_of(value, dtype)
        if is_str or is_int:
            parsed = coerce.coerce_boolean(value.cast("string"))
            return parsed.try_cast(out_type), _text_of(parsed, T.BooleanType())
        return null, F.lit(None).cast("string")
    if rule_type == "date":
        if is_ts:
            whole = F.date_part(F.lit("SECOND"), value) == F.floor(F.date_part(F.lit("SECOND"), value))
            kept = F.when(whole, value)
            return kept.cast(out_type) if not isinstance(out_type, T.StringType) else dates.format_seconds(kept), \
                dates.format_seconds(kept)
        if is_str:
            parsed = dates.coerce_date(value)
            out = parsed if not isinstance(out_type, T.StringType) else dates.format_seconds(parsed)
            return out, dates.format_seconds(parsed)
        return null, F.lit(None).cast("string")
    if rule_type == "url":
        parsed = coerce.coerce_url(value.cast("string"))
        return parsed.try_cast(out_type), parsed
    # 'string', a missing type and an unknown type keep the value as it is;
    # only a text date column is still read as a timestamp for storage.
    if is_str and isinstance(out_type, T.TimestampNTZType):
        return dates.coerce_date(value), _text_of(value, dtype)
    return value.cast(out_type), _text_of(value, dtype)


def output_types(schema: dict[str, T.DataType], fields: list[str]) -> dict[str, T.DataType]:
    """Validated column types: created_at becomes a timestamp, others keep theirs."""
    out = {f: schema[f] for f in fields}
    if "created_at" in out:
        out["created_at"] = T.TimestampNTZType()
    return out


def with_ruled_fields(records: DataFrame, book: RuleBook) -> DataFrame:
    """Add every ruled field the records lack, as NULL text."""
    missing = [f for f in book.ruled_fields() if f not in records.columns]
    return records.withColumns({f: F.lit(None).cast("string") for f in missing}) if missing else records


def _rule_of(book: RuleBook, rule_set: int, field: str) -> Rule | None:
    for r in book.sets.get(rule_set, []):
        if r.field_name == field:
            return r
    return None


def _signature(r: Rule) -> tuple:
    return (r.field_name, r.rule_type, r.pattern)


def _coerce_rule(r: Rule, schema: dict[str, T.DataType], out_types: dict[str, T.DataType]) -> Column:
    """The coerced value of one rule's field, NULL when it fails."""
    coerced, as_text = _coerce(F.col(r.field_name), schema[r.field_name], r.rule_type, out_types[r.field_name])
    if r.pattern is not None:
        coerced = F.when(coerce.matches_at_start(as_text, r.pattern), coerced)
    return coerced


def keep_condition(records: DataFrame, book: RuleBook, rule_set: int) -> Column:
    """Whether a row passes every required field of one rule set, as a column
    over ``records`` (which must carry every ruled field)."""
    schema = {f.name: f.dataType for f in records.schema.fields}
    rules = [r for r in book.sets.get(rule_set, []) if r.required]
    out_types = output_types(schema, list(dict.fromkeys(r.field_name for r in rules)))
    keep = F.lit(True)
    for r in rules:
        keep = keep & _coerce_rule(r, schema, out_types).isNotNull()
    return keep


def apply_rules(records: DataFrame, book: RuleBook, set_col: str = "rule_set_id",
                only_set: int | None = None) -> DataFrame:
    """Coerce ruled fields and flag failures, without dropping rows.

    Adds ``__inv_<field>`` (a non-NULL value invalidated), ``__missing_<field>``
    (a required field NULL after coercion) and ``__keep`` (the row survives).
    Rows whose set is fatal are never kept. With ``only_set``, every row is
    checked against that one set regardless of its own.

    Each distinct (field, type, pattern) rule is coerced once, in its own
    column and only for rows of the sets that use it; the per-set switches
    then read those columns, which keeps the generated code small.
    """
    fields = book.ruled_fields()
    df = with_ruled_fields(records, book)
    schema = {f.name: f.dataType for f in df.schema.fields}
    typed = list(dict.fromkeys(fields + (["created_at"] if "created_at" in schema else [])))
    out_types = output_types(schema, typed)
    sets = [only_set] if only_set is not None else book.usable_sets
    rs = F.col(set_col)

    users: dict[tuple, list[int]] = {}
    rule_by_sig: dict[tuple, Rule] = {}
    for s in sets:
        for f in fields:
            r = _rule_of(book, s, f)
            if r is not None:
                users.setdefault(_signature(r), []).append(s)
                rule_by_sig.setdefault(_signature(r), r)
    names = {sig: f"__c{i}" for i, sig in enumerate(users)}
    coerced_cols = {}
    for sig, used_by in users.items():
        value = _coerce_rule(rule_by_sig[sig], schema, out_types)
        coerced_cols[names[sig]] = value if only_set is not None else F.when(rs.isin(used_by), value)
    df = df.withColumns(coerced_cols)

    def switch(branches: dict[int, Column], default: Column) -> Column:
        if only_set is not None:
            return branches.get(only_set, default)
        expr = None
        for s, b in branches.items():
            expr = F.when(rs == s, b) if expr is None else expr.when(rs == s, b)
        return default if expr is None else expr.otherwise(default)

    def coerced_of(s: int, f: str) -> Column | None:
        r = _rule_of(book, s, f)
        return None if r is None else F.col(names[_signature(r)])

    out: dict[str, Column] = {}
    keep_by_set = {s: F.lit(True) for s in sets}
    for f in fields:
        per_set = {s: coerced_of(s, f) for s in sets if coerced_of(s, f) is not None}
        out[f"__inv_{f}"] = switch({s: F.col(f).isNotNull() & c.isNull() for s, c in per_set.items()}, F.lit(False))
        required = {s: c for s, c in per_set.items() if _rule_of(book, s, f).required}
        out[f"__missing_{f}"] = switch({s: c.isNull() for s, c in required.items()}, F.lit(False))
        for s, c in required.items():
            keep_by_set[s] = keep_by_set[s] & c.isNotNull()
    keep = switch(keep_by_set, F.lit(True))
    if only_set is None and book.fatal_sets:
        keep = keep & ~rs.isin(book.fatal_sets)
    out["__keep"] = keep
    # An always-true, non-deterministic column pins this projection: a filter
    # that reads it stays above it, instead of being rewritten into the full
    # rule expressions and pushed into the join that brings in the rule set.
    out["__pin"] = F.spark_partition_id() >= 0
    for f in typed:
        if f == "created_at" and isinstance(schema[f], T.StringType):
            default = dates.coerce_date(F.col(f))
        else:
            default = F.col(f)
        per_set = {s: coerced_of(s, f) for s in sets if coerced_of(s, f) is not None}
        out[f] = switch(per_set, default).cast(out_types[f])
    # Flags and values are computed together from the original values.
    return df.withColumns(out).drop(*coerced_cols)


def where_flag(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose flag from ``apply_rules`` is true. Reading the pin
    column keeps the filter above the projection, so the flag is evaluated
    once, together with the values."""
    return df.where(F.col(flag) & F.col("__pin"))


def validate(records: DataFrame, book: RuleBook, set_col: str = "rule_set_id") -> DataFrame:
    """Validated records: runs with a fatal rule set give nothing; failing
    values are NULL; rows missing a required field are dropped."""
    flagged = apply_rules(records, book, set_col)
    helper = [c for c in flagged.columns if c.startswith("__")]
    return where_flag(flagged, "__keep").drop(*helper)


@F.pandas_udf(T.StringType())
def _rule_text_udf(rules: pd.Series) -> pd.Series:
    import yaml

    def text(rules: list[dict]) -> str:
        known = [{"type": r["rule_type"], "required": bool(r["required"]), "regex": r["pattern"]} for r in rules]
        return yaml.safe_dump({r["field_name"]: {k: v for k, v in rule.items() if v is not None}
                               for r, rule in zip(rules, known)}, sort_keys=False)

    return rules.map(text)


def write_rule_files(field_rules: DataFrame, folder: str) -> None:
    """One YAML file per rule set, in ``folder/rule_set_id=N``. Of a field's
    rules the one with the largest id counts; a missing type or pattern is left out."""
    rule = F.struct("rule_id", "field_name", "rule_type", "required", "pattern")
    latest = field_rules.groupBy("rule_set_id", "field_name").agg(F.max_by(rule, "rule_id").alias("rule"))
    sets = latest.groupBy("rule_set_id").agg(F.sort_array(F.collect_list("rule")).alias("rules"))
    sets.select("rule_set_id", _rule_text_udf("rules").alias("value")).write.partitionBy("rule_set_id").text(folder)


def rule_costs(records: DataFrame, book: RuleBook) -> DataFrame:
    """What each rule of each usable set costs if all ``records`` are validated with the set.

    One row per set and ruled field, none without records: the rule, input_rows
    and valid_rows of the set, invalid (non-NULL values that type or pattern
    turn NULL) and only_reason (records dropped for this field alone). Each
    distinct rule is evaluated once for all sets, in one pass over the records.
    """
    df = with_ruled_fields(records, book)
    schema = {f.name: f.dataType for f in df.schema.fields}
    out_types = output_types(schema, book.ruled_fields())
    rules = [(s, _rule_of(book, s, f)) for s in book.usable_sets for f in dict.fromkeys(r.field_name for r in book.sets[s])]
    if not rules:
        return records.sparkSession.createDataFrame([], RULE_COSTS)
    names = {sig: f"__null_{i}" for i, sig in enumerate(dict.fromkeys(_signature(r) for _, r in rules))}
    first = {_signature(r): r for _, r in reversed(rules)}
    nulls = df.select(*dict.fromkeys(book.ruled_fields()),
                      *[_coerce_rule(first[sig], schema, out_types).isNull().alias(name) for sig, name in names.items()])
    missing = {s: sum((F.col(names[_signature(r)]).cast("int") for of, r in rules if of == s and r.required), F.lit(0))
               for s in book.usable_sets}
    counted = nulls.withColumns({f"__missing_{i}": missing[s] for i, s in enumerate(book.usable_sets)})
    place = {s: f"__missing_{i}" for i, s in enumerate(book.usable_sets)}
    sums = counted.agg(
        F.count(F.lit(1)).alias("input_rows"),
        *[F.count_if(F.col(place[s]) == 0).alias(f"__valid{place[s]}") for s in book.usable_sets],
        *[F.count_if(F.col(sig[0]).isNotNull() & F.col(name)).alias(f"__invalid{name}") for sig, name in names.items()],
        *[F.count_if(F.col(names[_signature(r)]) & (F.col(place[s]) == 1)).alias(f"__only_{i}")
          for i, (s, r) in enumerate(rules) if r.required])
    rows = F.array(*[F.struct(
        F.lit(s).cast("bigint").alias("rule_set_id"), F.lit(r.field_name).alias("field_name"),
        F.lit(r.rule_type).cast("string").alias("rule_type"), F.lit(r.required).alias("required"),
        F.lit(r.pattern).cast("string").alias("pattern"), F.col("input_rows"), F.col(f"__valid{place[s]}").alias("valid_rows"),
        F.col(f"__invalid{names[_signature(r)]}").alias("invalid"),
        (F.col(f"__only_{i}") if r.required else F.lit(0).cast("bigint")).alias("only_reason")) for i, (s, r) in enumerate(rules)])
    return sums.where("input_rows > 0").select(F.inline(rows))


def rejected_runs(runs: DataFrame, book: RuleBook) -> DataFrame:
    """Runs whose rule set has a fatal defect, reported before loading."""
    if not book.fatal_sets:
        return runs.where(F.lit(False)).select("run_id", "entity_id", "rule_set_id")
    return runs.where(F.col("rule_set_id").isin(book.fatal_sets)).select("run_id", "entity_id", "rule_set_id")

"""Independent SQL statements of what several jobs return, for DuckDB over
the same tables registered as views under their names.

They restate each job's definition in plain SQL, without sharing code with
the Spark plans, and the test suite compares both on the sample tables.
"""

from __future__ import annotations

# Python's white space set and the sixteen quote marks, as in the column functions.
_WS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
_QUOTES = "\"'`«´»‘’‚“”„′″‹›"
_Q_SQL = _QUOTES.replace("'", "''")


def _clean(col: str) -> str:
    return f"trim(regexp_replace(translate({col}, '{_Q_SQL}', ''), '{_WS}+', ' ', 'g'))"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sentence(col: str) -> str:
    first = f"left({col}, 1)"
    return (f"(CASE WHEN length(upper({first})) = 1 THEN upper({first}) ELSE {first} END"
            f" || lower(substr({col}, 2)))")


def _pad2(x: str) -> str:
    return f"(CASE WHEN length({x}) < 2 THEN lpad({x}, 2, '0') ELSE {x} END)"


_SPAN = "coalesce(r.date_attr, r.date_span)"
_PARTS = f"string_split({_SPAN}, '/')"
_DATE_TEXT = f"""CASE WHEN r.date_attr IS NOT NULL OR r.date_span IS NOT NULL THEN
        CASE WHEN strpos({_SPAN}, 'T') > 0 THEN split_part({_SPAN}, 'T', 1)
             WHEN len({_PARTS}) = 3 THEN {_PARTS}[3] || '-' || {_pad2(_PARTS + '[2]')} || '-' || {_pad2(_PARTS + '[1]')}
             ELSE {_SPAN} END
        ELSE r.date_cell END"""

# Raw feed rows (verbatim copies removed) with every record value and the skip reason.
_VALUED = f"""
rows_once AS (SELECT DISTINCT * FROM listing_rows),
valued0 AS (
    SELECT r.row_id, r.run_id, r.entity_id, r.page_num, r.row_num, r.title_raw, r.href, r.summary_raw,
           {_clean('r.title_raw')} AS title,
           {_DATE_TEXT} AS created_at,
           CASE WHEN r.summary_raw IS NULL THEN NULL ELSE {_sentence(_clean('r.summary_raw'))} END AS summary,
           a.entity_name AS entity, a.origin, a.classification_id, c.started_at
    FROM rows_once r
    LEFT JOIN agencies a ON a.entity_id = r.entity_id
    LEFT JOIN crawl_runs c ON c.run_id = r.run_id
),
valued AS (
    SELECT *,
        CASE WHEN title_raw IS NULL THEN 'no_title'
             WHEN length(title) > 65 THEN 'title_too_long'
             WHEN href IS NULL OR href = '' THEN 'no_link'
             WHEN created_at IS NULL OR {_strip('created_at')} = '' THEN 'no_date'
             ELSE 'kept' END AS reason
    FROM valued0
),
records AS (
    SELECT row_id, run_id, entity_id, page_num, row_num, created_at,
           started_at AS update_at, true AS is_active, title, 'link' AS gtype, entity,
           CASE WHEN starts_with(href, 'http') THEN href ELSE origin || href END AS external_link,
           CAST(CASE WHEN contains(lower(title), 'resolución') OR contains(lower(title), 'resolucion')
                     THEN 15 ELSE 14 END AS INTEGER) AS rtype_id,
           summary, classification_id
    FROM valued WHERE reason = 'kept'
)"""

RECORDS_FROM_ROWS = f"WITH {_VALUED} SELECT * FROM records"

CLEAN_QUOTES_TEXT = f"""
SELECT row_id, {_clean('title_raw')} AS title_clean, {_clean('summary_raw')} AS summary_clean
FROM (SELECT DISTINCT * FROM listing_rows)"""

SENTENCE_CASE_SUMMARY = f"""
SELECT row_id, CASE WHEN summary_raw IS NULL THEN NULL ELSE {_sentence(_clean('summary_raw'))} END AS summary
FROM (SELECT DISTINCT * FROM listing_rows)"""

ABSOLUTE_LINK = """
SELECT r.row_id, CASE WHEN starts_with(r.href, 'http') THEN r.href ELSE a.origin || r.href END AS link
FROM (SELECT DISTINCT * FROM listing_rows) r LEFT JOIN agencies a ON a.entity_id = r.entity_id
WHERE r.href IS NOT NULL AND r.href <> ''"""

NORMALISE_DATE_TEXT = f"""
SELECT row_id, date_text, NOT (date_text IS NULL OR {_strip('date_text')} = '') AS present
FROM (SELECT r.row_id, {_DATE_TEXT} AS date_text FROM (SELECT DISTINCT * FROM listing_rows) r)"""

EXTRACTION_TALLIES = f"""
WITH {_VALUED}
SELECT run_id, page_num, reason, count(*) AS rows FROM valued GROUP BY run_id, page_num, reason"""

SKIP_REASONS_BY_ENTITY = f"""
WITH {_VALUED},
counts AS (SELECT entity_id, reason, count(*) AS rows FROM valued GROUP BY entity_id, reason)
SELECT c.entity_id, a.entity_name, c.reason, c.rows,
       CAST(c.rows AS DOUBLE) / sum(c.rows) OVER (PARTITION BY c.entity_id) AS share
FROM counts c LEFT JOIN agencies a ON a.entity_id = c.entity_id"""

COERCE_INTEGER_VALUES = f"""
SELECT row_id, value,
       CASE WHEN regexp_full_match({_strip('value')}, '[+-]?[0-9]+(_[0-9]+)*')
            THEN TRY_CAST(replace({_strip('value')}, '_', '') AS BIGINT) END AS parsed,
       value IS NULL OR (regexp_full_match({_strip('value')}, '[+-]?[0-9]+(_[0-9]+)*')
            AND TRY_CAST(replace({_strip('value')}, '_', '') AS BIGINT) IS NOT NULL) AS valid
FROM (SELECT row_id, date_span AS value FROM (SELECT DISTINCT * FROM listing_rows))"""

COERCE_BOOLEAN_VALUES = f"""
SELECT row_id, value,
       CASE WHEN lower({_strip('value')}) IN ('true', '1', 'yes', 'y') THEN true
            WHEN lower({_strip('value')}) IN ('false', '0', 'no', 'n') THEN false END AS parsed,
       value IS NULL OR lower({_strip('value')}) IN ('true', '1', 'yes', 'y', 'false', '0', 'no', 'n') AS valid
FROM (SELECT row_id, summary_raw AS value FROM (SELECT DISTINCT * FROM listing_rows))"""

_URL = r"^https?://[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_.\-][\p{L}\p{N}_.\-~:/?#\[\]@!$&'()*+,;=]+$".replace("'", "''")

CHECK_URL_VALUES = f"""
WITH {_VALUED}
SELECT row_id, external_link AS value,
       CASE WHEN regexp_matches({_strip('external_link')}, '{_URL}') THEN {_strip('external_link')} END AS parsed,
       coalesce(regexp_matches({_strip('external_link')}, '{_URL}'), false) AS valid
FROM records"""

LATE_FEED_ROWS = """
SELECT r.run_id, count(*) AS rows,
       count(*) FILTER (WHERE r.seen_at - c.started_at > INTERVAL 1 DAY) AS late_rows,
       max(epoch_us(r.seen_at) - epoch_us(c.started_at)) / 3600e6 AS max_delay_hours
FROM (SELECT DISTINCT * FROM listing_rows) r JOIN crawl_runs c ON c.run_id = r.run_id
GROUP BY r.run_id"""

PAGE_MANIFEST = """
SELECT c.run_id, c.entity_id, p.page_num,
       CASE WHEN p.page_num = 0 THEN a.base_url ELSE a.base_url || '&page=' || CAST(p.page_num AS VARCHAR) END AS url
FROM crawl_runs c JOIN agencies a ON a.entity_id = c.entity_id,
     LATERAL (SELECT CAST(unnest(range(0, greatest(c.num_pages, 1))) AS BIGINT) AS page_num) p"""

PAGE_FETCH_HEALTH = r"""
SELECT entity_id, count(*) AS pages,
       count(*) FILTER (WHERE html IS NULL) AS failed,
       count(*) FILTER (WHERE html IS NOT NULL AND error IS NOT NULL) AS http_error,
       count(*) FILTER (WHERE html IS NOT NULL AND error IS NULL AND NOT contains(lower(
           regexp_replace(html, '(?is)<script\b.*?(</script\s*>|$)', '', 'g')), '<tbody')) AS no_table,
       count(*) FILTER (WHERE html IS NOT NULL AND error IS NULL AND contains(lower(
           regexp_replace(html, '(?is)<script\b.*?(</script\s*>|$)', '', 'g')), '<tbody')) AS with_table
FROM listing_pages GROUP BY entity_id"""

TABLE_TOTALS = """
SELECT 'regulations' AS table_name, count(*) AS rows FROM regulations
UNION ALL SELECT 'regulations_component', count(*) FROM regulations_component"""

ROWS_PER_ENTITY = "SELECT entity, count(*) AS rows FROM regulations GROUP BY entity"

ROWS_PER_GTYPE = "SELECT gtype, count(*) AS rows FROM regulations WHERE gtype IS NOT NULL GROUP BY gtype"

LATEST_REGULATIONS = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, title, entity, gtype, created_at
FROM regulations ORDER BY created_at DESC NULLS FIRST, id LIMIT 10"""

LATEST_COMPONENTS = """
SELECT CAST(row_number() OVER (ORDER BY c.id DESC) AS INTEGER) AS rank, c.id, r.title, r.entity, c.components_id
FROM regulations_component c JOIN regulations r ON r.id = c.regulations_id
ORDER BY c.id DESC LIMIT 10"""

NEWEST_IDS_OF_ENTITY = """
SELECT entity, CAST(rank AS INTEGER) AS rank, id FROM (
    SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY id DESC) AS rank
    FROM regulations WHERE entity IS NOT NULL)
WHERE rank <= 10"""

REGULATIONS_WITH_COMPONENTS = """
SELECT r.id, coalesce(k.n, 0) AS component_count, k.ids AS component_ids
FROM regulations r LEFT JOIN (
    SELECT regulations_id, count(*) AS n, list_sort(list(components_id)) AS ids
    FROM regulations_component WHERE components_id IS NOT NULL GROUP BY regulations_id
) k ON k.regulations_id = r.id"""

EXPORT_PROFILE = """
SELECT count(*) AS rows, count(DISTINCT entity) AS entities,
       strftime(min(created_at), '%Y-%m-%d %H:%M:%S') AS first_date,
       strftime(max(created_at), '%Y-%m-%d %H:%M:%S') AS last_date
FROM regulations"""

EXPORT_COMPONENTS_CSV = """
SELECT c.id AS component_id, c.regulations_id, c.components_id, r.title AS regulation_title, r.entity,
       r.created_at AS regulation_date
FROM regulations_component c JOIN regulations r ON r.id = c.regulations_id"""

HIGH_WATER_MARK = """
SELECT a.entity_id, a.entity_name, count(r.id) AS stored_rows, max(r.created_at) AS mark
FROM agencies a LEFT JOIN regulations r ON r.entity = a.entity_name
GROUP BY a.entity_id, a.entity_name"""

_KEY = f"entity, {_strip('title')} AS k_title, created_at, coalesce(external_link, '') AS k_link"

STORE_KEY_DUPLICATES = f"""
SELECT entity, k_title AS title, created_at, k_link AS external_link, count(*) AS copies,
       min(id) AS first_id, max(id) AS last_id
FROM (SELECT id, {_KEY} FROM regulations)
GROUP BY entity, k_title, created_at, k_link HAVING count(*) >= 2"""

DEDUPLICATE_STORE = f"""
WITH keyed AS (SELECT id, {_KEY} FROM regulations),
kept AS (
    SELECT id AS removed_id,
           min(id) OVER (PARTITION BY entity, k_title, created_at, k_link) AS kept_id FROM keyed)
SELECT k.removed_id, k.kept_id, count(c.id) AS children_moved
FROM kept k LEFT JOIN regulations_component c ON c.regulations_id = k.removed_id
WHERE k.removed_id <> k.kept_id
GROUP BY k.removed_id, k.kept_id"""

PARENTS_WITHOUT_COMPONENTS = """
SELECT r.id, r.entity, r.update_at FROM regulations r
WHERE NOT EXISTS (SELECT 1 FROM regulations_component c WHERE c.regulations_id = r.id)"""

ORPHAN_COMPONENTS = """
SELECT c.id, c.regulations_id, c.components_id FROM regulations_component c
WHERE c.regulations_id IS NULL OR NOT EXISTS (SELECT 1 FROM regulations r WHERE r.id = c.regulations_id)"""

REPAIR_MISSING_COMPONENTS = """
SELECT (SELECT coalesce(max(id), 0) FROM regulations_component)
         + row_number() OVER (ORDER BY r.id DESC) AS id,
       r.id AS regulations_id, CAST(7 AS INTEGER) AS components_id
FROM regulations r
WHERE NOT EXISTS (SELECT 1 FROM regulations_component c WHERE c.regulations_id = r.id)"""

CLASSIFY_RTYPE = """
SELECT id, expected_rtype, coalesce(expected_rtype = rtype_id, false) AS agrees FROM (
    SELECT id, rtype_id,
           CAST(CASE WHEN contains(lower(title), 'resolución') OR contains(lower(title), 'resolucion')
                     THEN 15 ELSE 14 END AS INTEGER) AS expected_rtype
    FROM regulations WHERE title IS NOT NULL)"""

STORE_TITLE_AUDIT = f"""
WITH t AS (SELECT id, title, {_clean('title')} AS cleaned FROM regulations)
SELECT id, 'not_clean' AS problem, title, cleaned FROM t WHERE title IS NOT NULL AND title <> cleaned
UNION ALL SELECT id, 'too_long', title, cleaned FROM t WHERE length(cleaned) > 65
UNION ALL SELECT id, 'empty', title, cleaned FROM t WHERE title IS NULL OR cleaned = ''"""

FETCH_COVERAGE_BY_RUN = """
WITH manifest AS (
    SELECT c.run_id, CAST(unnest(range(0, greatest(c.num_pages, 1))) AS BIGINT) AS page_num
    FROM crawl_runs c JOIN agencies a ON a.entity_id = c.entity_id WHERE c.source = 'html'),
per_page AS (
    SELECT run_id, page_num, count(*) FILTER (WHERE html IS NOT NULL AND error IS NULL) AS ok
    FROM listing_pages GROUP BY run_id, page_num)
SELECT m.run_id, count(*) AS asked, count(*) FILTER (WHERE p.ok > 0) AS fetched,
       count(*) FILTER (WHERE p.ok = 0) AS failed, count(*) FILTER (WHERE p.ok IS NULL) AS missing
FROM manifest m LEFT JOIN per_page p ON p.run_id = m.run_id AND p.page_num = m.page_num
GROUP BY m.run_id"""

STORE_LINK_AUDIT = f"""
SELECT entity, count(*) AS rows, count(*) FILTER (WHERE external_link IS NULL) AS no_link,
       count(*) FILTER (WHERE external_link IS NOT NULL
                        AND NOT regexp_matches({_strip('external_link')}, '{_URL}')) AS rejected
FROM regulations GROUP BY entity"""

_NOT_WS = r"[^\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"


def _single_spaced(col: str) -> str:
    return f"regexp_replace({col}, '{_WS}+', ' ', 'g')"


_DATE_SHAPE = r"\d{4}-\d{1,2}-\d{1,2}"
_TIME_SHAPE = r"\d{1,2}:\d{1,2}:\d{1,2}"


def _parse_full(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DATE_SHAPE} {_TIME_SHAPE}') AND NOT starts_with({text}, '0000')"
            f" THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")


def _parse_day(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DATE_SHAPE}') AND NOT starts_with({text}, '0000')"
            f" THEN try_strptime({text}, '%Y-%m-%d') END")


LENIENT_TIMESTAMP = f"""
WITH {_VALUED}
SELECT row_id, created_at AS value,
       coalesce({_parse_full(_single_spaced('created_at'))},
                {_parse_day(f"regexp_extract(created_at, '^{_WS}*({_NOT_WS}+)', 1)")}) AS parsed
FROM records"""

COERCE_DATE_VALUES = f"""
WITH {_VALUED},
s AS (SELECT row_id, created_at AS value, {_single_spaced(_strip('created_at'))} AS t FROM records)
SELECT row_id, value, coalesce({_parse_full('t')}, {_parse_day('t')}) AS parsed,
       coalesce({_parse_full('t')}, {_parse_day('t')}) IS NOT NULL AS valid
FROM s"""

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?"

STRIP_TIME_ZONE = f"""
SELECT row_id,
       CASE WHEN regexp_full_match(date_attr, '{_ISO}') AND NOT starts_with(date_attr, '0000')
            THEN try_strptime(left(date_attr, 19), '%Y-%m-%dT%H:%M:%S') END AS wall_clock,
       CASE WHEN regexp_full_match(date_attr, '{_ISO}') AND length(date_attr) > 19 THEN substr(date_attr, 20) END
           AS utc_offset
FROM (SELECT DISTINCT * FROM listing_rows) WHERE date_attr IS NOT NULL"""

ENTITY_NAME_VARIANTS = """
WITH names AS (SELECT entity_id, entity_name, lower(strip_accents(entity_name)) AS f FROM agencies),
folds AS (SELECT f, min(entity_id) AS entity_id FROM names GROUP BY f HAVING count(*) = 1),
spellings AS (SELECT entity, count(*) AS rows FROM regulations WHERE entity IS NOT NULL GROUP BY entity)
SELECT s.entity AS variant, f.entity_id, s.rows
FROM spellings s JOIN folds f ON lower(strip_accents(s.entity)) = f.f
WHERE s.entity NOT IN (SELECT entity_name FROM names)"""

REPAIR_STORE = f"""
WITH names AS (SELECT entity_name, lower(strip_accents(entity_name)) AS f FROM agencies),
folds AS (SELECT f, min(entity_name) AS entity_name FROM names GROUP BY f HAVING count(*) = 1),
named AS (
    SELECT r.id, r.created_at, r.external_link, {_strip('r.title')} AS title,
           CASE WHEN r.entity IN (SELECT entity_name FROM names) THEN r.entity ELSE coalesce(f.entity_name, r.entity) END AS entity
    FROM regulations r LEFT JOIN folds f ON f.f = lower(strip_accents(r.entity))),
grouped AS (SELECT *, min(id) OVER (PARTITION BY entity, title, created_at, coalesce(external_link, '')) AS kept_id FROM named),
kids AS (
    SELECT g.kept_id, count(DISTINCT coalesce(c.components_id, -1)) AS children
    FROM regulations_component c JOIN grouped g ON g.id = c.regulations_id GROUP BY g.kept_id)
SELECT g.id, g.entity, g.title, m.n - 1 AS merged, coalesce(k.children, 1) AS children
FROM grouped g JOIN (SELECT kept_id, count(*) AS n FROM grouped GROUP BY kept_id) m ON m.kept_id = g.id
LEFT JOIN kids k ON k.kept_id = g.id"""

RESTORE_FROM_EXPORTS = """
SELECT r.id, date_trunc('second', r.created_at) AS created_at, date_trunc('second', r.update_at) AS update_at, r.is_active,
       nullif(r.title, '') AS title, nullif(r.gtype, '') AS gtype, nullif(r.entity, '') AS entity,
       nullif(r.external_link, '[Sin enlace]') AS external_link, r.rtype_id, nullif(r.summary, '[Sin resumen]') AS summary,
       r.classification_id, coalesce(c.n, 0) AS children
FROM regulations r LEFT JOIN (SELECT regulations_id, count(*) AS n FROM regulations_component GROUP BY ALL) c
ON c.regulations_id = r.id"""

STORED_SUMMARY_AUDIT = f"""
WITH c AS (SELECT id, summary, {_clean('summary')} AS cleaned FROM regulations WHERE summary IS NOT NULL),
e AS (SELECT id, summary, cleaned, {_sentence('cleaned')} AS expected FROM c)
SELECT id, 'not_clean' AS problem, expected FROM e WHERE summary <> cleaned
UNION ALL SELECT id, 'not_sentence_case', expected FROM e WHERE cleaned <> expected"""

QUERIES = {
    "restore_from_exports": RESTORE_FROM_EXPORTS,
    "repair_store": REPAIR_STORE,
    "stored_summary_audit": STORED_SUMMARY_AUDIT,
    "lenient_timestamp": LENIENT_TIMESTAMP,
    "coerce_date_values": COERCE_DATE_VALUES,
    "strip_time_zone": STRIP_TIME_ZONE,
    "entity_name_variants": ENTITY_NAME_VARIANTS,
    "fetch_coverage_by_run": FETCH_COVERAGE_BY_RUN,
    "store_link_audit": STORE_LINK_AUDIT,
    "records_from_rows": RECORDS_FROM_ROWS,
    "clean_quotes_text": CLEAN_QUOTES_TEXT,
    "sentence_case_summary": SENTENCE_CASE_SUMMARY,
    "absolute_link": ABSOLUTE_LINK,
    "normalise_date_text": NORMALISE_DATE_TEXT,
    "extraction_tallies": EXTRACTION_TALLIES,
    "skip_reasons_by_entity": SKIP_REASONS_BY_ENTITY,
    "coerce_integer_values": COERCE_INTEGER_VALUES,
    "coerce_boolean_values": COERCE_BOOLEAN_VALUES,
    "check_url_values": CHECK_URL_VALUES,
    "late_feed_rows": LATE_FEED_ROWS,
    "page_manifest": PAGE_MANIFEST,
    "page_fetch_health": PAGE_FETCH_HEALTH,
    "table_totals": TABLE_TOTALS,
    "rows_per_entity": ROWS_PER_ENTITY,
    "rows_per_gtype": ROWS_PER_GTYPE,
    "latest_regulations": LATEST_REGULATIONS,
    "latest_components": LATEST_COMPONENTS,
    "newest_ids_of_entity": NEWEST_IDS_OF_ENTITY,
    "regulations_with_components": REGULATIONS_WITH_COMPONENTS,
    "export_profile": EXPORT_PROFILE,
    "export_components_csv": EXPORT_COMPONENTS_CSV,
    "high_water_mark": HIGH_WATER_MARK,
    "store_key_duplicates": STORE_KEY_DUPLICATES,
    "deduplicate_store": DEDUPLICATE_STORE,
    "parents_without_components": PARENTS_WITHOUT_COMPONENTS,
    "orphan_components": ORPHAN_COMPONENTS,
    "repair_missing_components": REPAIR_MISSING_COMPONENTS,
    "classify_rtype": CLASSIFY_RTYPE,
    "store_title_audit": STORE_TITLE_AUDIT,
}


# ---------------------------------------------------------------- validation

def _rec_sql(every_set: bool) -> str:
    """Records with the rule set to check them with: the run's own, or every
    usable set for every record."""
    if every_set:
        return ("SELECT x.*, s.rule_set_id FROM records x, "
                "(SELECT DISTINCT rule_set_id FROM field_rules WHERE rule_set_id NOT IN (SELECT rule_set_id FROM fatal)) s")
    return ("SELECT x.*, c.rule_set_id FROM records x JOIN crawl_runs c ON c.run_id = x.run_id "
            "WHERE c.rule_set_id NOT IN (SELECT rule_set_id FROM fatal)")

# Rule patterns are tested for validity with the SQL engine's own regex syntax,
# which agrees with Python's for the patterns a rule set holds in practice
# (anchors, classes, repetition, alternation, inline case folding).

_STRING_FIELDS = ["title", "gtype", "entity", "external_link", "summary", "created_at"]
_INT_FIELDS = ["rtype_id", "classification_id"]
_FIELDS = _STRING_FIELDS + _INT_FIELDS + ["is_active", "update_at"]
_TRUE = "('true', '1', 'yes', 'y')"
_FALSE = "('false', '0', 'no', 'n')"


def _ts_text(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d %H:%M:%S')"


def _date_of_text(x: str) -> str:
    t = _single_spaced(_strip(x))
    return f"coalesce({_parse_full(t)}, {_parse_day(t)})"


def _coerced(f: str, a: str) -> tuple[str, str]:
    """(coerced value, its text) of field ``f`` under the rule aliased ``a``."""
    c = f"r.{f}"
    t = f"{a}.rule_type"
    if f in _STRING_FIELDS:
        s = _strip(c)
        as_int = f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(_[0-9]+)*') THEN TRY_CAST(replace({s}, '_', '') AS BIGINT) END"
        as_bool = (f"CASE WHEN lower({s}) IN {_TRUE} THEN true WHEN lower({s}) IN {_FALSE} THEN false END")
        as_date = _date_of_text(c)
        as_url = f"CASE WHEN regexp_matches({s}, '{_URL}') THEN {s} END"
        if f == "created_at":
            value = (f"CASE WHEN {t} = 'date' THEN {_ts_text(as_date)} WHEN {t} = 'integer' THEN TRY_CAST({as_int} AS VARCHAR)"
                     f" WHEN {t} = 'boolean' THEN CAST({as_bool} AS VARCHAR) WHEN {t} = 'url' THEN {as_url}"
                     f" ELSE {c} END")
            # Stored as a timestamp whatever the rule.
            value_ts = (f"CASE WHEN {t} = 'date' THEN {as_date} WHEN {t} IN ('integer', 'boolean', 'url')"
                        f" THEN {_date_of_text('(' + value + ')')} ELSE {as_date} END")
            text = (f"CASE WHEN {t} = 'date' THEN {_ts_text(as_date)} WHEN {t} = 'boolean' THEN"
                    f" CASE WHEN {as_bool} THEN 'True' WHEN NOT {as_bool} THEN 'False' END ELSE ({value}) END")
            return value_ts, text
        value = (f"CASE WHEN {t} = 'integer' THEN CAST({as_int} AS VARCHAR) WHEN {t} = 'boolean' THEN"
                 f" CAST({as_bool} AS VARCHAR) WHEN {t} = 'date' THEN {_ts_text(as_date)} WHEN {t} = 'url' THEN"
                 f" {as_url} ELSE {c} END")
        text = (f"CASE WHEN {t} = 'boolean' THEN CASE WHEN {as_bool} THEN 'True' WHEN NOT {as_bool} THEN 'False' END"
                f" ELSE ({value}) END")
        return value, text
    if f in _INT_FIELDS:
        s = f"CAST({c} AS VARCHAR)"
        value = (f"CASE WHEN {t} = 'boolean' THEN CASE WHEN {s} IN {_TRUE} THEN 1 WHEN {s} IN {_FALSE} THEN 0 END"
                 f" WHEN {t} IN ('date') THEN NULL WHEN {t} = 'url' THEN NULL ELSE {c} END")
        text = (f"CASE WHEN {t} = 'boolean' THEN CASE WHEN {s} IN {_TRUE} THEN 'True' WHEN {s} IN {_FALSE} THEN 'False'"
                f" END ELSE CAST(({value}) AS VARCHAR) END")
        return f"CAST(({value}) AS INTEGER)", text
    if f == "is_active":
        value = f"CASE WHEN {t} IN ('integer', 'date', 'url') THEN NULL ELSE {c} END"
        text = f"CASE WHEN ({value}) THEN 'True' WHEN NOT ({value}) THEN 'False' END"
        return value, text
    # update_at, a timestamp
    value = (f"CASE WHEN {t} IN ('integer', 'boolean', 'url') THEN NULL"
             f" WHEN {t} = 'date' AND epoch_us({c}) % 1000000 <> 0 THEN NULL ELSE {c} END")
    return value, _ts_text(f"({value})")


def _checked(f: str, a: str) -> str:
    value, text = _coerced(f, a)
    return (f"CASE WHEN {a}.pattern IS NULL OR ({value}) IS NULL THEN ({value})"
            f" WHEN regexp_matches(({text}), '^(?:' || {a}.pattern || ')') THEN ({value}) END")


def _validated_cte(every_set: bool = False) -> str:
    joins = "\n".join(
        f"    LEFT JOIN field_rules q{i} ON q{i}.rule_set_id = r.rule_set_id AND q{i}.field_name = '{f}'"
        for i, f in enumerate(_FIELDS))
    cols = ",\n".join(f"        {_checked(f, f'q{i}')} AS v_{f}" for i, f in enumerate(_FIELDS))
    given = ",\n".join(f"        r.{f} IS NOT NULL AS g_{f}, q{i}.rule_id IS NOT NULL AS ruled_{f},"
                       f" coalesce(q{i}.required, false) AS req_{f}" for i, f in enumerate(_FIELDS))
    keep = " AND ".join(f"(NOT req_{f} OR v_{f} IS NOT NULL)" for f in _FIELDS)
    known = ", ".join(f"'{f}'" for f in _FIELDS)
    return f"""
fatal AS (
    SELECT DISTINCT rule_set_id FROM field_rules
    WHERE pattern IS NOT NULL AND try(regexp_matches('', pattern)) IS NULL),
rec AS ({_rec_sql(every_set)}),
coerced AS (
    SELECT r.row_id, r.run_id, r.entity_id, r.page_num, r.row_num, r.rule_set_id,
{cols},
{given},
        EXISTS (SELECT 1 FROM field_rules u WHERE u.rule_set_id = r.rule_set_id AND u.required
                AND u.field_name NOT IN ({known})) AS lacks_required
    FROM rec r
{joins}
),
validated AS (
    SELECT row_id, run_id, entity_id, page_num, row_num, v_created_at AS created_at, v_update_at AS update_at,
           v_is_active AS is_active, v_title AS title, v_gtype AS gtype, v_entity AS entity,
           v_external_link AS external_link, v_rtype_id AS rtype_id, v_summary AS summary,
           v_classification_id AS classification_id
    FROM coerced WHERE {keep} AND NOT lacks_required)"""


VALIDATE_RECORDS = f"WITH {_VALUED},{_validated_cte()}\nSELECT * FROM validated"

QUERIES["validate_records"] = VALIDATE_RECORDS

_NULL_SAFE = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in ["k_entity", "k_title", "k_created", "k_link"])
_KEYS = "k_entity, k_title, k_created, k_link"

_LOAD_CTES = f"""
keyed AS (
    SELECT v.*, c.started_at, v.entity AS k_entity, {_strip('v.title')} AS k_title, v.created_at AS k_created,
           coalesce(v.external_link, '') AS k_link
    FROM validated v JOIN crawl_runs c ON c.run_id = v.run_id),
stored AS (
    SELECT entity AS k_entity, {_strip('title')} AS k_title, created_at AS k_created,
           coalesce(external_link, '') AS k_link, count(*) AS matches, min(id) AS first_id
    FROM regulations GROUP BY ALL),
ranked AS (
    SELECT k.*, row_number() OVER (PARTITION BY {_KEYS} ORDER BY started_at, run_id, page_num, row_num, row_id) AS rn,
           EXISTS (SELECT 1 FROM stored b WHERE {_NULL_SAFE.replace('a.', 'k.')}) AS is_stored
    FROM keyed k)"""


def _with_load(select: str) -> str:
    if select.lstrip().startswith("previews AS"):
        return f"WITH {_VALUED},{_validated_cte()},{_LOAD_CTES},\n{select}"
    return f"WITH {_VALUED},{_validated_cte()},{_LOAD_CTES}\n{select}"


UNSTORED_VALID_RECORDS = _with_load("""
SELECT row_id, run_id, created_at, k_title AS title, entity, external_link, summary, rtype_id
FROM ranked WHERE rn = 1 AND NOT is_stored""")

STORED_DUPLICATE_ROWS = _with_load(f"""
SELECT a.row_id, a.run_id, b.matches, b.first_id FROM keyed a JOIN stored b ON {_NULL_SAFE}""")

LOAD_METRICS = _with_load("""
SELECT r.entity_id, count(*) AS processed,
       (SELECT count(*) FROM regulations g JOIN agencies ag ON g.entity = ag.entity_name
        WHERE ag.entity_id = r.entity_id) AS existing,
       count(*) FILTER (WHERE is_stored) AS stored_duplicates,
       count(*) FILTER (WHERE NOT is_stored AND rn > 1) AS batch_duplicates,
       count(*) FILTER (WHERE NOT is_stored AND rn = 1) AS inserted
FROM ranked r GROUP BY r.entity_id""")

TOP_CREATED_DATES = _with_load("""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, created_at NULLS FIRST) AS INTEGER) AS rank, created_at, rows
FROM (SELECT created_at, count(*) AS rows FROM ranked WHERE rn = 1 AND NOT is_stored GROUP BY created_at)
ORDER BY rows DESC, created_at NULLS FIRST LIMIT 5""")

_MISSING = "\nUNION ALL ".join(
    f"SELECT row_id, run_id, '{f}' AS field_name FROM coerced WHERE req_{f} AND v_{f} IS NULL" for f in _FIELDS)

REQUIRED_FIELD_FILTER = f"""WITH {_VALUED},{_validated_cte()}
{_MISSING}
UNION ALL SELECT c.row_id, c.run_id, u.field_name FROM coerced c
JOIN field_rules u ON u.rule_set_id = c.rule_set_id AND u.required
WHERE u.field_name NOT IN ({", ".join(f"'{f}'" for f in _FIELDS)})"""

_INVALID = "\n".join(
    f"        WHEN '{f}' THEN count(*) FILTER (WHERE g_{f} AND ruled_{f} AND v_{f} IS NULL)" for f in _FIELDS)

VALIDATION_METRICS = f"""WITH {_VALUED},{_validated_cte()},
per_run AS (SELECT run_id, rule_set_id, count(*) AS input_rows FROM coerced GROUP BY run_id, rule_set_id),
valid_per_run AS (SELECT run_id, count(*) AS valid_rows FROM validated GROUP BY run_id),
invalid AS (
    SELECT c.run_id, u.field_name,
           {" + ".join(f"count(*) FILTER (WHERE u.field_name = '{f}' AND c.g_{f} AND c.v_{f} IS NULL)" for f in _FIELDS)}
               AS invalid
    FROM coerced c JOIN field_rules u ON u.rule_set_id = c.rule_set_id
    GROUP BY c.run_id, u.field_name)
SELECT p.run_id, i.field_name, p.input_rows, coalesce(v.valid_rows, 0) AS valid_rows,
       p.input_rows - coalesce(v.valid_rows, 0) AS dropped_rows, i.invalid
FROM per_run p JOIN invalid i ON i.run_id = p.run_id LEFT JOIN valid_per_run v ON v.run_id = p.run_id"""

QUERIES.update({
    "unstored_valid_records": UNSTORED_VALID_RECORDS,
    "stored_duplicate_rows": STORED_DUPLICATE_ROWS,
    "load_metrics": LOAD_METRICS,
    "top_created_dates": TOP_CREATED_DATES,
    "required_field_filter": REQUIRED_FIELD_FILTER,
    "validation_metrics": VALIDATION_METRICS,
})

RULE_SET_COMPARISON = f"""WITH {_VALUED},{_validated_cte(every_set=True).replace(
    "SELECT row_id, run_id, entity_id, page_num, row_num, v_created_at", "SELECT rule_set_id, row_id, run_id, entity_id, page_num, row_num, v_created_at")},
inputs AS (SELECT entity_id, count(*) AS input_rows FROM records GROUP BY entity_id),
kept AS (SELECT rule_set_id, entity_id, count(*) AS valid_rows FROM validated GROUP BY rule_set_id, entity_id),
sets AS (SELECT DISTINCT rule_set_id FROM field_rules WHERE rule_set_id NOT IN (SELECT rule_set_id FROM fatal))
SELECT s.rule_set_id, i.entity_id, i.input_rows, coalesce(k.valid_rows, 0) AS valid_rows,
       i.input_rows - coalesce(k.valid_rows, 0) AS dropped_rows
FROM sets s CROSS JOIN inputs i LEFT JOIN kept k ON k.rule_set_id = s.rule_set_id AND k.entity_id = i.entity_id"""

REGEX_RULE_CHECK = f"""WITH {_VALUED}
SELECT q.rule_id, x.row_id, x.title IS NULL OR regexp_matches(x.title, '^(?:' || q.pattern || ')') AS matched
FROM records x, (SELECT rule_id, pattern FROM field_rules
                 WHERE field_name = 'title' AND pattern IS NOT NULL
                   AND try(regexp_matches('', pattern)) IS NOT NULL) q"""

QUERIES.update({
    "rule_set_comparison": RULE_SET_COMPARISON,
    "regex_rule_check": REGEX_RULE_CHECK,
})

STREAM_VALIDATION_METRICS = f"""WITH {_VALUED},{_validated_cte()},
raw AS (
    SELECT r.run_id, count(*) AS raw_rows,
           count(*) FILTER (WHERE r.seen_at > c.started_at + INTERVAL 1 DAY) AS late_rows
    FROM rows_once r JOIN crawl_runs c ON c.run_id = r.run_id
    WHERE c.rule_set_id IN (SELECT rule_set_id FROM field_rules)
      AND c.rule_set_id NOT IN (SELECT rule_set_id FROM fatal)
    GROUP BY r.run_id),
inp AS (SELECT run_id, count(*) AS n FROM coerced GROUP BY run_id),
val AS (SELECT run_id, count(*) AS n FROM validated GROUP BY run_id)
SELECT raw.run_id, raw.raw_rows, coalesce(inp.n, 0) AS input_rows, coalesce(val.n, 0) AS valid_rows,
       coalesce(inp.n, 0) - coalesce(val.n, 0) AS dropped_rows, raw.late_rows
FROM raw LEFT JOIN inp ON inp.run_id = raw.run_id LEFT JOIN val ON val.run_id = raw.run_id"""

_LENIENT = ("coalesce(" + _parse_full(_single_spaced("x.created_at")) + ", "
            + _parse_day(f"regexp_extract(x.created_at, '^{_WS}*({_NOT_WS}+)', 1)") + ")")

STREAM_FRESHNESS_ALERTS = f"""WITH {_VALUED},
dated AS (
    SELECT x.row_id, x.run_id, x.entity_id, o.seen_at, {_LENIENT} AS listed_date
    FROM records x JOIN rows_once o ON o.row_id = x.row_id),
marks AS (
    SELECT a.entity_id, max(g.created_at) AS mark
    FROM agencies a LEFT JOIN regulations g ON g.entity = a.entity_name GROUP BY a.entity_id),
fresh AS (
    SELECT d.* FROM dated d LEFT JOIN marks m ON m.entity_id = d.entity_id
    WHERE d.listed_date IS NOT NULL AND (m.mark IS NULL OR d.listed_date > m.mark))
SELECT run_id, entity_id, row_id, seen_at, listed_date FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seen_at, row_id) AS rn FROM fresh)
WHERE rn = 1"""

QUERIES.update({
})

LOAD_ROW_FEED = _with_load("""
SELECT (SELECT coalesce(max(id), 0) FROM regulations)
         + row_number() OVER (ORDER BY started_at, run_id, page_num, row_num, row_id) AS id,
       row_id, run_id, created_at, update_at, is_active, k_title AS title, gtype, entity, external_link, rtype_id,
       summary, classification_id
FROM ranked WHERE rn = 1 AND NOT is_stored""")

RERUN_IDEMPOTENCE_CHECK = _with_load("""
SELECT entity_id, count(*) FILTER (WHERE rn = 1 AND NOT is_stored) AS first_inserted, CAST(0 AS BIGINT) AS second_inserted,
       CAST(0 AS BIGINT) AS new_parents_without_child
FROM ranked GROUP BY entity_id""")

INSERT_PREVIEWS = _with_load(f"""
, previews AS (
    SELECT a.entity_id, 'duplicate' AS kind, a.row_id, left(a.title, 50) AS title, a.created_at,
           CAST(NULL AS VARCHAR) AS external_link, CAST(NULL AS VARCHAR) AS summary,
           row_number() OVER (PARTITION BY a.entity_id ORDER BY a.started_at, a.run_id, a.page_num, a.row_num,
                              a.row_id) AS seq
    FROM keyed a JOIN stored b ON {_NULL_SAFE}
    UNION ALL
    SELECT entity_id, 'new', row_id, left(k_title, 60), created_at, left(external_link, 50),
           coalesce(left(summary, 80), '[Sin resumen]'),
           row_number() OVER (PARTITION BY entity_id ORDER BY started_at, run_id, page_num, row_num, row_id)
    FROM ranked WHERE rn = 1 AND NOT is_stored)
SELECT entity_id, kind, CAST(seq AS INTEGER) AS seq, row_id, title, created_at, external_link, summary
FROM previews WHERE (kind = 'duplicate' AND seq <= 3) OR (kind = 'new' AND seq <= 10)""".replace("\n, previews", "previews", 1))

QUERIES.update({
    "load_row_feed": LOAD_ROW_FEED,
    "rerun_idempotence_check": RERUN_IDEMPOTENCE_CHECK,
    "insert_previews": INSERT_PREVIEWS,
})

RULE_SET_CHECK = f"""
SELECT rule_id, rule_set_id, field_name, problem, problem = 'bad_pattern' AS fatal FROM (
    SELECT rule_id, rule_set_id, field_name, 'bad_pattern' AS problem FROM field_rules
    WHERE pattern IS NOT NULL AND try(regexp_matches('', pattern)) IS NULL
    UNION ALL SELECT rule_id, rule_set_id, field_name, 'unknown_type' FROM field_rules
    WHERE rule_type IS NOT NULL AND rule_type NOT IN ('string', 'integer', 'boolean', 'date', 'url')
    UNION ALL SELECT rule_id, rule_set_id, field_name, 'no_type' FROM field_rules WHERE rule_type IS NULL
    UNION ALL SELECT rule_id, rule_set_id, field_name, 'unknown_field' FROM field_rules
    WHERE field_name NOT IN ({", ".join(f"'{f}'" for f in _FIELDS)}))"""

# Over tables that already exist: nothing is created and the rows are counted.
CREATE_STORE_TABLES = """
SELECT 'regulations' AS table_name, false AS created, count(*) AS rows FROM regulations
UNION ALL SELECT 'regulations_component', false, count(*) FROM regulations_component"""

QUERIES.update({
    "rule_set_check": RULE_SET_CHECK,
    "create_store_tables": CREATE_STORE_TABLES,
})

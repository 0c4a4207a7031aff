"""Explicit schemas of every table the library reads or writes.

Reading with a declared schema keeps plans stable (no inference pass over the
files) and makes a drifted upstream file fail loudly instead of silently
changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

AGENCIES = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("classification_id", T.IntegerType()),
    T.StructField("component_id", T.IntegerType()),
])

FIELD_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_set_id", T.LongType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("pattern", T.StringType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("num_pages", T.IntegerType()),
    T.StructField("force_scrape", T.BooleanType()),
    T.StructField("rule_set_id", T.LongType()),
    T.StructField("source", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("page_num", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])

LISTING_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("page_num", T.LongType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("title_raw", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("summary_raw", T.StringType()),
    T.StructField("date_attr", T.StringType()),
    T.StructField("date_span", T.StringType()),
    T.StructField("date_cell", T.StringType()),
    T.StructField("seen_at", T.TimestampNTZType()),
])

REGULATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("update_at", T.TimestampNTZType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("gtype", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("external_link", T.StringType()),
    T.StructField("rtype_id", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("classification_id", T.IntegerType()),
])

REGULATIONS_COMPONENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("regulations_id", T.LongType()),
    T.StructField("components_id", T.IntegerType()),
])

# Raw strings of one listing row, as the HTML parser (or an upstream feed)
# hands them over. NULL: element or attribute absent; '': present but empty.
RAW_ROW_FIELDS = ["title_raw", "href", "summary_raw", "date_attr", "date_span", "date_cell"]

PAGE_RAW_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("page_num", T.LongType()),
    T.StructField("row_num", T.IntegerType()),
] + [T.StructField(c, T.StringType()) for c in RAW_ROW_FIELDS])

# The ten fields of a candidate record, in their stored order.
RECORD_FIELDS = [
    "created_at", "update_at", "is_active", "title", "gtype", "entity",
    "external_link", "rtype_id", "summary", "classification_id",
]

TABLES = {
    "agencies": AGENCIES,
    "field_rules": FIELD_RULES,
    "crawl_runs": CRAWL_RUNS,
    "listing_pages": LISTING_PAGES,
    "listing_rows": LISTING_ROWS,
    "regulations": REGULATIONS,
    "regulations_component": REGULATIONS_COMPONENT,
}

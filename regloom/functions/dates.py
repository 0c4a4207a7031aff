"""Column functions for listing dates.

The listing shows dates as a span whose ``content`` attribute carries an ISO
timestamp with an offset, or as ``d/m/y`` text. These functions turn the raw
cells into the record's date text and parse that text the ways the load and the
freshness gate do. Parsing checks the calendar (2022-02-30 fails) and rejects
year 0, without ever raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regloom.functions.text import NOT_WS, WS, single_spaced, strip_ws

DATE_RE = r"^\d{4}-\d{1,2}-\d{1,2}$"
ISO_OFFSET_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"


def normalise_date_text(date_attr: Column, date_span: Column, date_cell: Column) -> Column:
    """The listing's date text from the raw date cells.

    With a span: its ``content`` attribute when present (even ''), else its
    text; cut before the first 'T', or reorder exactly three '/' parts d/m/y
    to y-mm-dd; other text unchanged. Without a span: the cell text unchanged.
    """
    s = F.coalesce(date_attr, date_span)
    parts = F.split(s, "/", -1)
    padded = F.transform(parts, lambda x, i: F.when((i < 2) & (F.length(x) < 2), F.lpad(x, 2, "0")).otherwise(x))
    from_span = (
        F.when(F.instr(s, "T") > 0, F.substring_index(s, "T", 1))
        .when(F.size(parts) == 3, F.array_join(F.reverse(padded), "-"))
        .otherwise(s)
    )
    has_span = date_attr.isNotNull() | date_span.isNotNull()
    return F.when(has_span, from_span).otherwise(date_cell)


def _cast_guarded(text: Column, shape: Column) -> Column:
    """Cast text of a checked shape to a zone-less timestamp. The cast checks
    the calendar and time ranges; year 0 is rejected as Python rejects it."""
    return F.when(shape & ~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def parse_date_or_datetime(text: Column) -> Column:
    """``yyyy-m-d`` or ``yyyy-m-d h:m:s`` (one or two digits, any white space
    between date and time) to a timestamp; anything else NULL. No stripping."""
    spaced = single_spaced(text)
    shape = spaced.rlike(r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?$")
    return _cast_guarded(spaced, shape)


def coerce_date(text: Column) -> Column:
    """The date rule: strip, then a full timestamp or a date at midnight."""
    return parse_date_or_datetime(strip_ws(text))


def lenient_timestamp(text: Column) -> Column:
    """The freshness gate's parse: the whole text as ``yyyy-m-d h:m:s``, else
    the first white-space separated word as ``yyyy-m-d``, else NULL."""
    spaced = single_spaced(text)
    full = _cast_guarded(spaced, spaced.rlike(r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"))
    first_word = F.regexp_extract(text, f"^{WS}*({NOT_WS}+)", 1)
    day = _cast_guarded(first_word, first_word.rlike(DATE_RE))
    return F.coalesce(full, day)


def wall_clock(attr: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with an optional offset, read as written with
    the offset dropped (not applied)."""
    local = F.substring(attr, 1, 19)
    return _cast_guarded(F.translate(local, "T", " "), attr.rlike(ISO_OFFSET_RE))


def utc_offset(attr: Column) -> Column:
    """The offset text of an ISO timestamp, NULL when absent or unparsed."""
    off = F.substring(attr, 20, 6)
    return F.when(attr.rlike(ISO_OFFSET_RE) & (off != ""), off)


def format_seconds(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def days_since_epoch(ts: Column) -> Column:
    """Fractional days since 1970-01-01 of a zone-less timestamp."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    return (F.unix_date(F.to_date(ts)) + seconds / F.lit(86400.0)).cast("double")

"""Column functions for listing text: cleaning, case, links and keywords.

All of them are built from Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen quote marks removed from listing text: U+0022 U+0027 U+0060 U+00AB
# U+00B4 U+00BB U+2018 U+2019 U+201A U+201C U+201D U+201E U+2032 U+2033 U+2039 U+203A.
QUOTES = r"""["'`«´»[\x{2018}-\x{203a}&&[\x{2018}-\x{201a}\x{201c}-\x{201e}\x{2032}\x{2033}\x{2039}\x{203a}]]]"""

# Python's white space set: space separators, tab to carriage return, U+001C to
# U+001F and U+0085. In these classes one look at a table and one comparison settle
# most characters; looking up categories takes several times as long.
WS_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_WIDE_WS = r"\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_NARROW_WS = r"\t\n\x{0b}\f\r\x{1c}\x{1d}\x{1e}\x{1f} \x{85}\x{a0}"
WS = rf"[{_NARROW_WS}[\x{{1680}}-\x{{3000}}&&[{_WIDE_WS}]]]"
NOT_WS = f"[^{_NARROW_WS}{_WIDE_WS}]"

# Keyword rules for the regulation type, first match wins; anything else is 14.
RTYPE_KEYWORDS = [("resolución", 15), ("resolucion", 15), ("decreto", 14)]
DEFAULT_RTYPE_ID = 14


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Python's ``str.strip``)."""
    return F.trim(c, F.lit(WS_CHARS))


def single_spaced(c: Column) -> Column:
    """Every run of white space as one space. Single spaces, the usual case, are left alone."""
    return F.regexp_replace(c, f"{WS}(?:{WS}+|(?<! ))", " ")


def clean_text(c: Column) -> Column:
    """Delete quote marks, collapse white space runs to one space, trim.

    NULL stays NULL and '' stays ''.
    """
    return F.trim(single_spaced(F.regexp_replace(c, f"{QUOTES}+", "")))


def sentence_case(c: Column) -> Column:
    """First character upper case, every other character lower case.

    A first character whose upper case is not a single character is kept. Each
    character is lowered by itself: a dotted capital I gives one character, and
    a final sigma is not treated apart.
    """
    first = F.substring(c, 1, 1)
    upper_first = F.upper(first)
    first_out = F.when(F.length(upper_first) == 1, upper_first).otherwise(first)
    rest = F.substring(c, 2, 2147483647)
    for upper, lower in ("İi", "Σσ"):
        rest = F.replace(rest, F.lit(upper), F.lit(lower))
    return F.concat(first_out, F.lower(rest))


def absolute_link(href: Column, origin: Column) -> Column:
    """Prefix the origin unless the link starts with lower-case ``http``."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(origin, href))


def classify_rtype(title: Column) -> Column:
    """Regulation type from keywords in the lower-cased title."""
    lowered = F.lower(title)
    expr = F.lit(DEFAULT_RTYPE_ID)
    for keyword, rtype in reversed(RTYPE_KEYWORDS):
        expr = F.when(lowered.contains(keyword), F.lit(rtype)).otherwise(expr)
    return expr.cast("int")


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after stripping white space."""
    return c.isNull() | (strip_ws(c) == "")


def cut(c: Column, width: int) -> Column:
    """The first ``width`` characters (code points) of the text."""
    return F.substring(c, 1, width)

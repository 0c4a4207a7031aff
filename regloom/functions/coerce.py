"""Column functions behind the validation rule types.

Each coercion returns the coerced value, or NULL when the value fails the
rule. NULL input stays NULL and is always valid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from regloom.functions.text import strip_ws

INTEGER_RE = r"^[+-]?[0-9]+(_[0-9]+)*$"

# Words the boolean rule accepts, after stripping and lower-casing.
TRUE_WORDS = ["true", "1", "yes", "y"]
FALSE_WORDS = ["false", "0", "no", "n"]

# Absolute http(s) link with a dotted host: H is a Unicode letter or digit,
# '_', '.' or '-'; the tail adds ~ : / ? # [ ] @ ! $ & ' ( ) * + , ; =.
_HOST = r"\p{L}\p{N}_.\-"
_TAIL = _HOST + r"~:/?#\[\]@!$&'()*+,;="
URL_RE = rf"^https?://[{_HOST}]+\.[{_HOST}][{_TAIL}]+$"

# Flags that give Java's regex engine Python's semantics for rule patterns:
# Unicode classes and case folding (?U), and only '\n' as a line break (?d).
PY_FLAGS = "(?U)(?d)"


def coerce_integer(text: Column) -> Column:
    """Optional sign, ASCII digits (groups joined by single '_'), 64 bits."""
    s = strip_ws(text)
    return F.when(s.rlike(INTEGER_RE), F.regexp_replace(s, "_", "").try_cast("bigint"))


def coerce_boolean(text: Column) -> Column:
    s = F.lower(strip_ws(text))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


def coerce_url(text: Column) -> Column:
    """The stripped link when it passes the url rule, else NULL."""
    s = strip_ws(text)
    return F.when(s.rlike(URL_RE), s)


def java_pattern(pattern: str) -> str:
    """A Python pattern in Java's notation: named groups become numbered names
    (Java allows no underscores in them), and ``\\Z`` the very end of the text."""
    names: dict[str, str] = {}

    def translated(found: re.Match) -> str:
        escaped, opened, referred = found.groups()
        if escaped:
            return r"\z" if escaped == r"\Z" else escaped
        name = names.setdefault(opened or referred, f"g{len(names) + 1}")
        return f"(?<{name}>" if opened else rf"\k<{name}>"

    return re.sub(r"(\\.)|\(\?P<(\w+)>|\(\?P=(\w+)\)", translated, pattern, flags=re.DOTALL)


def anchored_pattern(pattern: str) -> str:
    """A rule pattern as a Java regex that must match at the start of text."""
    return f"{PY_FLAGS}^(?:{java_pattern(pattern)})"


def matches_at_start(text: Column, pattern: str) -> Column:
    """True when the pattern matches at the start of the text; NULL is true."""
    return text.isNull() | text.rlike(anchored_pattern(pattern))

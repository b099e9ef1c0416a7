"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as white space: tab, newline,
# vertical tab, form feed, carriage return, the four ASCII separators
# U+001C..U+001F, space, next line, no-break space, Ogham space mark,
# U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL.

    Spark's ``trim`` removes only spaces, so tabs, newlines and Unicode spaces
    need a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def normalize_lower(col: Column | str) -> Column:
    """Strip white space, then lower-case."""
    return F.lower(strip_ws(col))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or empty after stripping white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == F.lit(""))


def title_label(col: Column | str) -> Column:
    """'missing_diagnosis_code' -> 'Missing Diagnosis Code'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.regexp_replace(c, "_", " "))

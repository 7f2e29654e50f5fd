"""Whitespace and blank handling as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: its Unicode white space, which
# includes the information separators U+001C..U+001F.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680"
    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
_STRIP_PATTERN = f"\\A{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+\\z"

# White space a numeric cast skips before the number.
NUMERIC_LEAD_SPACE = "[ \\t\\n\\x0b\\x0c\\r]*"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL counts as ''.

    Text between two printable ASCII characters, the usual case, needs no pattern.
    """
    s = F.coalesce(col_of(c), F.lit(""))
    bare = F.left(s, F.lit(1)).between("!", "~") & F.right(s, F.lit(1)).between("!", "~")
    return F.when((s == "") | bare, s).otherwise(F.regexp_replace(s, _STRIP_PATTERN, ""))


def trim_spaces(c: Column | str) -> Column:
    """Trim U+0020 spaces only, as SQL TRIM does; tabs and other white space stay."""
    return F.trim(col_of(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces, then turn '' into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def default_when_blank(c: Column | str, default: str) -> Column:
    """Trimmed text, or ``default`` when the text is NULL or blank."""
    return F.coalesce(blank_to_null(c), F.lit(default))

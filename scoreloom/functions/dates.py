"""Date normalizers for the vendor's day- and month-level fields.

Dates arrive in several layouts.  Text already shaped like an ISO date or
month passes unchecked; otherwise the first of six layouts that reads as a
real calendar date wins.  All of it is built from regular expressions and
``try_to_date``, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_unicode, trim_spaces

# Month and day have one or two digits.
_M = "(1[0-2]|0[1-9]|[1-9])"
_D = "(3[01]|[12][0-9]|0[1-9]|[1-9])"

# The vendor layouts, in the order they are tried: M/D/YYYY, M/D/YY, M-D-YYYY,
# M-D-YY, YYYY-M-D, YYYY-M (day 01).  A text can match at most one of them,
# so two patterns cover all six: month-day-year with one separator used
# twice, and year-month with an optional day.
MONTH_DAY_YEAR = f"\\A{_M}([/-]){_D}\\2([0-9]{{4}}|[0-9]{{2}})\\z"
YEAR_MONTH_DAY = f"\\A([0-9]{{4}})-{_M}(?:-{_D})?\\z"
ISO_DAY_SHAPE = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
ISO_MONTH_SHAPE = "\\A[0-9]{4}-[0-9]{2}\\z"

# Two-digit years 69-99 are 19xx, 00-68 are 20xx.
TWO_DIGIT_YEAR_PIVOT = 69


def _full_year(text: Column) -> Column:
    yy = text.cast("int")
    two_digit = F.when(yy >= TWO_DIGIT_YEAR_PIVOT, yy + 1900).otherwise(yy + 2000).cast("string")
    return F.when(F.length(text) == 2, two_digit).otherwise(text)


def parse_vendor_date(s: Column) -> Column:
    """The vendor layout that reads stripped text ``s`` as a real date, as 'YYYY-MM-DD'; NULL if none."""
    mdy = s.rlike(MONTH_DAY_YEAR)
    ymd = s.rlike(YEAR_MONTH_DAY)
    year = F.when(mdy, _full_year(F.regexp_extract(s, MONTH_DAY_YEAR, 4))).when(
        ymd, F.regexp_extract(s, YEAR_MONTH_DAY, 1)
    )
    month = F.when(mdy, F.regexp_extract(s, MONTH_DAY_YEAR, 1)).when(ymd, F.regexp_extract(s, YEAR_MONTH_DAY, 2))
    day = F.when(mdy, F.regexp_extract(s, MONTH_DAY_YEAR, 3)).when(
        ymd, F.coalesce(F.nullif(F.regexp_extract(s, YEAR_MONTH_DAY, 3), F.lit("")), F.lit("01"))
    )
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    real_date = F.try_to_date(iso, "yyyy-MM-dd").isNotNull() & (year.cast("int") >= 1)
    return F.when((mdy | ymd) & real_date, iso)


def normalize_date(c: Column | str, stripped: bool = False) -> Column:
    """Normalize a day-level date to 'YYYY-MM-DD' where a known layout parses.

    Blank or '--' gives ''; ISO-shaped text passes unchecked; unparseable text
    is returned stripped.  Never NULL.  ``stripped`` says the input is already
    stripped of white space and not NULL.
    """
    s = col_of(c) if stripped else strip_unicode(c)
    return (
        F.when((s == "") | (s == "--"), F.lit(""))
        .when(s.rlike(ISO_DAY_SHAPE) | s.rlike(ISO_MONTH_SHAPE), s)
        .otherwise(F.coalesce(parse_vendor_date(s), s))
    )


def normalize_month(c: Column | str, stripped: bool = False) -> Column:
    """Normalize a month field to 'YYYY-MM' where a known layout parses.

    ISO months pass; ISO-shaped days are cut to seven characters unchecked;
    other layouts as in :func:`normalize_date`; no match gives the stripped text.
    """
    s = col_of(c) if stripped else strip_unicode(c)
    return (
        F.when((s == "") | (s == "--"), F.lit(""))
        .when(s.rlike(ISO_MONTH_SHAPE), s)
        .when(s.rlike(ISO_DAY_SHAPE), F.substring(s, 1, 7))
        .otherwise(F.coalesce(F.substring(parse_vendor_date(s), 1, 7), s))
    )


def date_prefix(c: Column | str) -> Column:
    """Stored date text: NULL when blank after trimming spaces, else the first ten characters untrimmed."""
    c = col_of(c)
    return F.when(F.coalesce(trim_spaces(c), F.lit("")) != "", F.substring(c, 1, 10))


def is_real_date(c: Column | str) -> Column:
    """Whether text is a calendar date written YYYY-MM-DD; False for NULL."""
    c = col_of(c)
    real = c.rlike(ISO_DAY_SHAPE) & ~c.startswith("0000") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return F.coalesce(real, F.lit(False))

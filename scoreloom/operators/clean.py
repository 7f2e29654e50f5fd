"""Cleaning a feed by column name.

Five normalizers are applied by column name; every other column passes
through untouched.  The whole clean is one projection, so a scan, the clean
and a write form a single stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    strip_unicode,
    normalize_date,
    normalize_gender,
    normalize_grade,
    normalize_month,
    normalize_race_flag,
)
from ..layout import (
    CLEANED_COLUMNS,
    DATE_COLUMNS,
    FEED_COLUMNS,
    GENDER_COLUMN,
    GRADE_COLUMN,
    MONTH_COLUMNS,
    RACE_FLAG_COLUMNS,
)


def cleaning_rule(column: str) -> Callable[[Column], Column] | None:
    """The normalizer for a feed column name (any case), or None to pass it through."""
    name = column.lower()
    if name in DATE_COLUMNS:
        return normalize_date
    if name in MONTH_COLUMNS:
        return normalize_month
    if name == GENDER_COLUMN:
        return normalize_gender
    if name == GRADE_COLUMN:
        return normalize_grade
    if name in RACE_FLAG_COLUMNS:
        return normalize_race_flag
    return None


def clean_feed(feed: DataFrame) -> DataFrame:
    """Apply the cleaner to every known column present; columns keep their order.

    White space is stripped in a first projection, so each normalizer reads
    the stripped text once instead of recomputing it in every branch.
    """
    stripped = feed.select(*[
        strip_unicode(F.col(name)).alias(name) if cleaning_rule(name) else F.col(name) for name in feed.columns
    ])
    out = []
    for name in feed.columns:
        rule = cleaning_rule(name)
        out.append(rule(F.col(name), stripped=True).alias(name) if rule else F.col(name))
    return stripped.select(*out)


def clean_value_by_name(name: Column, value: Column) -> Column:
    """Clean one value given its column name at run time, for files whose headers vary.

    Each normalizer stands once, for all columns it cleans: the expression is
    planned anew for every file that lands.
    """
    columns: dict[Callable, list[str]] = {}
    for column in CLEANED_COLUMNS:
        columns.setdefault(cleaning_rule(column), []).append(column.upper())
    expr = F.when(~F.upper(name).isin([c for found in columns.values() for c in found]), value)
    for rule, found in columns.items():
        expr = expr.when(F.upper(name).isin(found), rule(value))
    return expr.otherwise(value)


def to_long(df: DataFrame, id_columns: Iterable[str], columns: Iterable[str] = FEED_COLUMNS,
            name_col: str = "field", value_col: str = "value") -> DataFrame:
    """One row per input row and column: the ids, the column name and its value."""
    return df.unpivot(list(id_columns), list(columns), name_col, value_col)


def reclean_changes(cleaned: DataFrame, id_columns: Iterable[str] = ("delivery_id", "line_no")) -> DataFrame:
    """Values a second cleaning pass would change, one row per row and changed column."""
    ids = list(id_columns)
    kept = [F.col(name).alias(f"{name} before") for name in CLEANED_COLUMNS]
    twice = clean_feed(cleaned.select(*ids, *CLEANED_COLUMNS, *kept))
    pairs = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"{name} before").alias("first_pass"), F.col(name).alias("second_pass"))
        for name in CLEANED_COLUMNS
    ]
    return (
        twice.select(*ids, F.inline(F.array(*pairs)))
        .where(~F.col("first_pass").eqNullSafe(F.col("second_pass")))
    )

"""Typing a cleaned feed the way the loader stores it.

The loader never infers a type: every column is cast explicitly by a rule
(text, flag, integer, real, date, school).  ``stage_feed`` computes all typed
values once, so the four table loads that read the staged feed do not repeat
the regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    blank_to_null,
    date_prefix,
    default_when_blank,
    lenient_double,
    lenient_long,
    three_state_flag,
)
from ..layout import (
    DEMOGRAPHICS_FIELDS,
    FLAG_FIELDS,
    SCORE_FIELDS,
    SCORE_MEASURE_FIELDS,
    UNKNOWN_SCHOOL,
)


def typed_value(rule: str, source: str) -> Column:
    """The stored value of feed column ``source`` under a typing rule."""
    c = F.col(source)
    if rule == "text":
        return blank_to_null(c)
    if rule == "school":
        return default_when_blank(c, UNKNOWN_SCHOOL)
    if rule == "flag":
        return three_state_flag(c)
    if rule == "int":
        return lenient_long(c)
    if rule == "real":
        return lenient_double(c)
    if rule == "date":
        return date_prefix(c)
    raise ValueError(f"unknown typing rule {rule!r}")


def vendor_id() -> Column:
    """c: the vendor student id, spaces trimmed, blank as NULL."""
    return blank_to_null("cb_id")


def school_code() -> Column:
    """a: the school code, spaces trimmed, blank as NULL."""
    return blank_to_null("ai_code")


def text_fields(cleaned: DataFrame) -> DataFrame:
    """Identifying and coded text fields typed as the loader stores them."""
    return cleaned.select(
        "delivery_id", "line_no",
        vendor_id().alias("cb_id"),
        school_code().alias("student_code"),
        default_when_blank("ai_name", UNKNOWN_SCHOOL).alias("school_id"),
        blank_to_null("gender").alias("gender"),
        blank_to_null("latest_registration_num").alias("registration_number"),
        blank_to_null("latest_sat_grade").alias("grade_level"),
        blank_to_null("derived_aggregate_race_eth").alias("aggregate_race_ethnicity"),
    )


def flag_fields(cleaned: DataFrame) -> DataFrame:
    """The seventeen yes/no fields as three-state integer flags."""
    return cleaned.select("delivery_id", "line_no", *[typed_value("flag", src).alias(name) for name, src in FLAG_FIELDS])


def number_fields(cleaned: DataFrame) -> DataFrame:
    """Cohort year and the eighteen measures as lenient numbers."""
    return cleaned.select(
        "delivery_id", "line_no",
        typed_value("int", "cohort_year").alias("cohort_year"),
        *[typed_value(rule, src).alias(name) for name, src, rule in SCORE_MEASURE_FIELDS],
    )


def date_fields(cleaned: DataFrame) -> DataFrame:
    """Birth, test and graduation dates cut to the stored ten-character text."""
    return cleaned.select(
        "delivery_id", "line_no",
        date_prefix("birth_date").alias("birth_date"),
        date_prefix("latest_sat_date").alias("assessment_date"),
        date_prefix("grad_date").alias("graduation_date"),
    )


def is_attempt() -> Column:
    """A row becomes a test attempt when it has a vendor id and a date, registration number or total."""
    return vendor_id().isNotNull() & F.coalesce(
        date_prefix("latest_sat_date"), blank_to_null("latest_registration_num"), blank_to_null("latest_sat_total")
    ).isNotNull()


def attempt_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that can become attempts, with the fields that qualify them."""
    return cleaned.where(is_attempt()).select(
        "delivery_id", "line_no",
        vendor_id().alias("cb_id"),
        date_prefix("latest_sat_date").alias("assessment_date"),
        blank_to_null("latest_registration_num").alias("registration_number"),
        blank_to_null("latest_sat_total").alias("total_text"),
    )


#: The parts of a staged row that only one table's load reads, with their fields.
STAGED_PARTS = {"demo": DEMOGRAPHICS_FIELDS, "score": SCORE_FIELDS}

#: The feed columns behind the keys, the student fields and the choice of newest rows and attempts.
STAGED_KEYS = ("cb_id", "ai_code", "ai_name", "name_last", "name_first", "name_mi", "birth_date",
               "latest_sat_date", "latest_registration_num", "latest_sat_total")


def staged_columns(parts: Sequence[str]) -> list[str]:
    """The feed columns that :func:`stage_feed` reads for ``parts``."""
    return list(dict.fromkeys([*STAGED_KEYS, *(source for part in parts for _, source, _ in STAGED_PARTS[part])]))


def stage_feed(cleaned: DataFrame, parts: Sequence[str] = tuple(STAGED_PARTS)) -> DataFrame:
    """The staged feed every table load reads: keys, order and all typed values.

    Columns: delivery_id, line_no, feed_order, c, a, school_name (for the
    schools table), the student fields, ``latest_key`` (order for the newest
    row), ``is_attempt``, ``demo`` (typed demographics struct) and ``score``
    (typed attempt struct).  Typed values are computed once in a flat
    projection and then packed, so no cleaned value is evaluated twice.  The
    two structs are there if ``parts`` names them; without one, its feed
    columns needn't be in ``cleaned``.
    """
    flat = cleaned.select(
        "delivery_id", "line_no", "feed_order",
        vendor_id().alias("c"),
        school_code().alias("a"),
        blank_to_null("ai_name").alias("school_name"),
        blank_to_null("name_last").alias("last_name"),
        blank_to_null("name_first").alias("first_name"),
        blank_to_null("name_mi").alias("middle_initial"),
        date_prefix("birth_date").alias("birth_date"),
        date_prefix("latest_sat_date").alias("_date"),
        blank_to_null("latest_registration_num").alias("_registration"),
        blank_to_null("latest_sat_total").alias("_total_text"),
        *[typed_value(rule, src).alias(f"_{part}_{name}") for part in parts for name, src, rule in STAGED_PARTS[part]],
    )
    date = F.col("_date")
    has_source = F.coalesce(date, F.col("_registration"), F.col("_total_text")).isNotNull()
    return flat.select(
        "delivery_id", "line_no", "feed_order", "c", "a", "school_name",
        "last_name", "first_name", "middle_initial", "birth_date",
        F.struct(date.isNotNull().alias("has_date"), date.alias("date"), F.col("feed_order").alias("seq")).alias(
            "latest_key"
        ),
        (F.col("c").isNotNull() & has_source).alias("is_attempt"),
        *[F.struct(*[F.col(f"_{part}_{n}").alias(n) for n, _, _ in STAGED_PARTS[part]]).alias(part) for part in parts],
    )

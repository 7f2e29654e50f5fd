"""Column-level functions: every cleaner and typing rule as a native Spark expression."""

from .codes import (
    lenient_double,
    lenient_long,
    normalize_gender,
    normalize_grade,
    normalize_race_flag,
    race_code,
    race_label,
    three_state_flag,
)
from .dates import date_prefix, is_real_date, normalize_date, normalize_month
from .text import blank_to_null, default_when_blank, strip_unicode, trim_spaces

__all__ = [
    "blank_to_null",
    "date_prefix",
    "default_when_blank",
    "is_real_date",
    "lenient_double",
    "lenient_long",
    "normalize_date",
    "normalize_gender",
    "normalize_grade",
    "normalize_month",
    "normalize_race_flag",
    "race_code",
    "race_label",
    "strip_unicode",
    "three_state_flag",
    "trim_spaces",
]

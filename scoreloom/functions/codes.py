"""Coded-field normalizers and the loader's lenient typing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layout import RACE_LABELS, UNKNOWN_RACE_LABEL
from .text import NUMERIC_LEAD_SPACE, col_of, strip_unicode, trim_spaces

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808

# Cleaner vocabularies (case ignored).
MALE_CODES = ("m", "male")
FEMALE_CODES = ("f", "female")
YES_CODES = ("y", "yes")
# Grade layout codes and the grades they stand for.
GRADE_CODES = (("6", "11"), ("7", "12"), ("8", "13"))
GRADE_MISSING = ("", "--", "NA", "N/A")

# Loader vocabularies for three-state flags (case ignored, spaces trimmed).
TRUE_TOKENS = ("1", "true", "t", "y", "yes")
FALSE_TOKENS = ("0", "false", "f", "n", "no")

# A real-number prefix: sign, digits with optional fraction or a dot and digits, optional exponent.
REAL_PREFIX = f"\\A{NUMERIC_LEAD_SPACE}([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# An integer prefix: sign and digits.
INTEGER_PREFIX = f"\\A{NUMERIC_LEAD_SPACE}([+-]?[0-9]+)"


def normalize_gender(c: Column | str, stripped: bool = False) -> Column:
    """'M' for m/male, 'F' for f/female (case ignored), '' for anything else."""
    s = F.lower(col_of(c) if stripped else strip_unicode(c))
    return F.when(s.isin(*MALE_CODES), "M").when(s.isin(*FEMALE_CODES), "F").otherwise("")


def normalize_race_flag(c: Column | str, stripped: bool = False) -> Column:
    """'1' for y/yes (case ignored), '0' for every other value, NULL included."""
    s = F.lower(col_of(c) if stripped else strip_unicode(c))
    return F.when(s.isin(*YES_CODES), "1").otherwise("0")


def normalize_grade(c: Column | str, stripped: bool = False) -> Column:
    """Recode layout codes 6, 7, 8 to grades 11, 12, 13; everything else is ''.

    Zeros are removed from both ends first, so '06' and '70' are codes too.
    """
    s = col_of(c) if stripped else strip_unicode(c)
    core = F.btrim(s, F.lit("0"))
    mapped = F.lit("")
    for code, grade in reversed(GRADE_CODES):
        mapped = F.when(core == code, grade).otherwise(mapped)
    return F.when(s.isin(*GRADE_MISSING), F.lit("")).otherwise(mapped)


def three_state_flag(c: Column | str) -> Column:
    """1 for a true token, 0 for a false token, NULL otherwise."""
    s = F.lower(trim_spaces(col_of(c)))
    return F.when(s.isin(*TRUE_TOKENS), F.lit(1)).when(s.isin(*FALSE_TOKENS), F.lit(0)).cast("int")


def _is_blank(c: Column) -> Column:
    return F.coalesce(trim_spaces(c), F.lit("")) == ""


def _plain_int(c: Column) -> Column:
    """The value of text that starts with a digit and reads as an int, fraction cut off; else NULL."""
    return F.when((c >= "0") & (c < ":"), c.try_cast("int"))


def _prefix_value(c: Column) -> Column:
    prefix = F.regexp_extract(c, REAL_PREFIX, 1)
    value = F.when(prefix == "", F.lit(0.0)).otherwise(prefix.try_cast("double"))
    return F.when(~_is_blank(c), value)


def lenient_double(c: Column | str) -> Column:
    """Numeric prefix as a double; 0.0 when there is none; NULL when blank.

    Plain whole numbers, the usual case, need no pattern.
    """
    c = col_of(c)
    return F.coalesce(F.when(~c.contains("."), _plain_int(c)).cast("double"), _prefix_value(c))


def lenient_long(c: Column | str) -> Column:
    """Numeric prefix truncated toward zero and clamped to bigint; 0 when there is none; NULL when blank."""
    c = col_of(c)
    d = _prefix_value(c)
    clamped = (
        F.when(d >= F.lit(9.223372036854775807e18), F.lit(LONG_MAX))
        .when(d <= F.lit(-9.223372036854775808e18), F.lit(LONG_MIN))
        .otherwise(d.cast("long"))
    )
    return F.coalesce(_plain_int(c).cast("long"), F.when(~_is_blank(c), clamped))


def race_code(c: Column | str) -> Column:
    """Integer race code: blank counts as 0, else the leading signed digits, 0 when none.

    A code too large for bigint is NULL, which decodes as unknown.
    """
    c = col_of(c)
    t = F.nullif(trim_spaces(c), F.lit(""))
    prefix = F.regexp_extract(F.coalesce(t, F.lit("0")), INTEGER_PREFIX, 1)
    return F.when(prefix == "", F.lit(0).cast("long")).otherwise(prefix.try_cast("long"))


def race_label(c: Column | str) -> Column:
    """Report label of a stored aggregate race and ethnicity code."""
    code = race_code(c)
    label = F.lit(UNKNOWN_RACE_LABEL)
    for value, name in reversed(RACE_LABELS):
        label = F.when(code == value, name).otherwise(label)
    return label

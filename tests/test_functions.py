"""Scalar vectors for the cleaners and the loader's typing rules."""

import pytest
from pyspark.sql import functions as F

from scoreloom.functions import (
    date_prefix,
    lenient_double,
    lenient_long,
    normalize_date,
    normalize_gender,
    normalize_grade,
    normalize_month,
    normalize_race_flag,
    race_label,
    three_state_flag,
)
from scoreloom.layout import CLEANED_COLUMNS
from scoreloom.operators.clean import clean_value_by_name, cleaning_rule

CASES = [
    (normalize_date, " 9/8/2004 ", "2004-09-08"),
    (normalize_date, "1/2/68", "2068-01-02"),
    (normalize_date, "1/2/69", "1969-01-02"),
    (normalize_date, "12-31-2004", "2004-12-31"),
    (normalize_date, "04-09-08", "2008-04-09"),
    (normalize_date, "2004-9-8", "2004-09-08"),
    (normalize_date, "2022-05", "2022-05"),
    (normalize_date, "2022-5", "2022-05-01"),
    (normalize_date, "2021-13-45", "2021-13-45"),
    (normalize_date, "2/30/2004", "2/30/2004"),
    (normalize_date, "2002-12-20T08:00:00", "2002-12-20T08:00:00"),
    (normalize_date, "--", ""),
    (normalize_date, None, ""),
    (normalize_date, " 2004-01-05 ", "2004-01-05"),
    (normalize_date, "\x1c1/5/2004\x1f", "2004-01-05"),
    (normalize_date, "1/5-2004", "1/5-2004"),
    (normalize_date, "0/5/2004", "0/5/2004"),
    (normalize_date, "TBD", "TBD"),
    (normalize_date, "1/ 5/2004", "1/ 5/2004"),
    (normalize_date, "2004-1- 5", "2004-1- 5"),
    (normalize_month, "5/31/22", "2022-05"),
    (normalize_month, "2022-5", "2022-05"),
    (normalize_month, "2021-13-45", "2021-13"),
    (normalize_month, "5/2022", "5/2022"),
    (normalize_month, "--", ""),
    (normalize_month, " 2025-06 ", "2025-06"),
    (normalize_gender, " Male", "M"),
    (normalize_gender, "f", "F"),
    (normalize_gender, "FEMALE", "F"),
    (normalize_gender, "X", ""),
    (normalize_gender, "fe male", ""),
    (normalize_gender, None, ""),
    (normalize_race_flag, "YES", "1"),
    (normalize_race_flag, "y ", "1"),
    (normalize_race_flag, "1", "0"),
    (normalize_race_flag, "", "0"),
    (normalize_race_flag, None, "0"),
    (normalize_grade, "06", "11"),
    (normalize_grade, "70", "12"),
    (normalize_grade, "8", "13"),
    (normalize_grade, "6.0", ""),
    (normalize_grade, "12", ""),
    (normalize_grade, "10", ""),
    (normalize_grade, "N/A", ""),
    (normalize_grade, "000", ""),
    (normalize_grade, None, ""),
]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_cleaners(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fn("v").alias("r")).first()["r"] == expected


TYPED = [
    (three_state_flag, " T ", 1),
    (three_state_flag, "no", 0),
    (three_state_flag, "2", None),
    (three_state_flag, None, None),
    (lenient_long, "1240.9", 1240),
    (lenient_long, "-3.9", -3),
    (lenient_long, "1e3", 1000),
    (lenient_long, "0x1p3", 0),
    (lenient_long, "12.7x", 12),
    (lenient_long, "9007199254740993", 9007199254740992),
    (lenient_long, "\x0112", 0),
    (lenient_double, "0012", 12.0),
    (lenient_double, "32.5", 32.5),
    (lenient_double, "7.", 7.0),
    (lenient_long, "12abc", 12),
    (lenient_long, "1240*", 1240),
    (lenient_long, " 1240 ", 1240),
    (lenient_long, "--", 0),
    (lenient_long, " ", None),
    (lenient_long, None, None),
    (lenient_long, "1e30", 9223372036854775807),
    (lenient_long, "-1e30", -9223372036854775808),
    (lenient_double, "32.5", 32.5),
    (lenient_double, "NaN", 0.0),
    (lenient_double, ".5", 0.5),
    (date_prefix, "2021-12-04T08:00", "2021-12-04"),
    (date_prefix, " 2021-12-04", " 2021-12-0"),
    (date_prefix, "   ", None),
    (race_label, "", "No Response"),
    (race_label, None, "No Response"),
    (race_label, "abc", "No Response"),
    (race_label, "09", "White"),
    (race_label, " 4", "Hispanic/Latino"),
    (race_label, "1e1", "American Indian/Alaska Native"),
    (race_label, "7", "Unknown"),
    (race_label, "99999999999999999999", "Unknown"),
]


@pytest.mark.parametrize("fn,value,expected", TYPED)
def test_typing(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fn("v").alias("r")).first()["r"] == expected


def test_every_date_layout_gives_the_date_it_was_made_from(spark):
    """Dates written in each vendor layout come back as themselves; text that is no date stays as it is."""
    from datetime import date, timedelta

    want = {}
    for i in range(0, 36000, 97):
        d = date(1969, 1, 1) + timedelta(days=i)
        month = f"{d:%Y-%m}-01"
        want |= {f"{d:%m/%d/%Y}": f"{d}", f"{d.month}-{d.day}-{d.year}": f"{d}", f"{d.year}-{d.month}-{d.day}": f"{d}"}
        want[f"{d.year}-{d.month}"] = month if d.month < 10 else f"{d:%Y-%m}"
        if d.year < 2069:  # two digits stand for 1969 to 2068
            want |= {f"{d.month}/{d.day}/{d.year % 100:02d}": f"{d}", f"{d:%m-%d-%y}": f"{d}"}
    want |= {v: v for v in ("2/29/2001", "13/1/2004", "1/32/2004", "0000-1-1")} | {"2/29/2004": "2004-02-29", "7/4/1776": "1776-07-04"}
    rows = spark.createDataFrame([(v,) for v in want], "v string").select("v", normalize_date("v").alias("r")).collect()
    assert {r["v"]: r["r"] for r in rows} == want


def test_a_value_is_cleaned_by_name_with_each_normalizer_once(spark):
    name, value = F.col("name"), F.col("value")
    rules = {cleaning_rule(column) for column in CLEANED_COLUMNS}
    assert len(str(clean_value_by_name(name, value))) < 1.1 * sum(len(str(rule(value))) for rule in rules)
    rows = [(column, text) for column in (*CLEANED_COLUMNS, "Birth_Date", "other", None) for text in (" 9/8/2004 ", "f", "Yes", "6", None)]
    got = spark.createDataFrame(rows, "name string, value string").select("name", "value", clean_value_by_name(name, value).alias("cleaned"))
    alone = [got.where(name.eqNullSafe(F.lit(column))).select("cleaned", (cleaning_rule(column or "") or (lambda c: c))(value)) for column, _ in rows[::5]]
    both = alone[0]
    for part in alone[1:]:
        both = both.union(part)
    assert all(a == b for a, b in both.collect())

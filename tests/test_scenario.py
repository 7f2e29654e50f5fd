"""A ten-row feed worked through by hand: load, reports and reload, in both matching modes.

The rows are made up for the test.  They cover an older attempt, a score on
a threshold, a tie on test date, a latest attempt without a total, a NULL
cohort and date, and a row that makes no attempt.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from scoreloom.layout import FEED_COLUMNS
from scoreloom.operators import reports
from scoreloom.plans import nightly
from scoreloom.sources.store import TableStore
from scoreloom.sources.tables import empty_core_tables

# line, ai_code, ai_name, cohort_year, gender, race code, cb_id, test date, total
ROWS = [
    (1, "100", "Alder", "2022", "F", "9", "a", "2021-10-02", "1100"),
    (2, "100", "Alder", "2022", "F", "9", "a", "2021-12-04", "1400"),
    (3, "100", "Alder", "2022", "M", "4", "b", "2021-12-04", "1000"),
    (4, "100", "Alder", "2022", "M", "4", "b", "2021-12-04", "1200"),
    (5, "100", "Alder", "2022", "M", "4", "c", "2021-12-05", "1010"),
    (6, "200", "Birch", "2023", "F", "2", "d", "2021-10-02", "1300"),
    (7, "200", "Birch", "2023", "F", "2", "d", "2021-12-04", ""),
    (8, "200", "Birch", "2023", "", "", "e", "2021-12-06", "1500"),
    (9, "200", "Birch", "", "M", "7", "f", "", "900"),
    (10, "200", "Birch", "2023", "F", "3", "g", "", ""),
]
GIVEN = ("ai_code", "ai_name", "cohort_year", "gender", "derived_aggregate_race_eth", "cb_id",
         "latest_sat_date", "latest_sat_total")


def feed(spark, rows, delivery=1):
    df = spark.createDataFrame(rows, "line_no long, " + ", ".join(f"{c} string" for c in GIVEN))
    cols = [F.col(c) if c in GIVEN else F.lit("").alias(c) for c in FEED_COLUMNS]
    return df.select(
        F.lit(delivery).cast("long").alias("delivery_id"), "line_no", *cols,
        F.struct(F.lit(None).cast("timestamp").alias("landed_at"), F.lit(delivery).cast("long").alias("delivery_id"),
                 F.col("line_no")).alias("feed_order"),
    )


def load(spark, matching, extra=None):
    store = TableStore(spark, tempfile.mkdtemp(prefix="scenario-"), base=empty_core_tables(spark))
    first = nightly.nightly_load(spark, store, feed(spark, ROWS), matching, already_clean=True)
    if extra is None:
        return first
    return nightly.nightly_load(spark, store, feed(spark, extra, 2), matching, already_clean=True)


def profile(result):
    t = result.tables
    return reports.student_profile(t["sat_student"], t["sat_demographics"], t["sat_schools"], t["sat_scores"])


def counts(result):
    return {r["label"]: r["row_count"] for r in result.summary().collect()}


@pytest.mark.parametrize("matching", ["vendor_id", "either_key"])
def test_first_load_counts(spark, matching):
    result = load(spark, matching)
    assert counts(result) == {"Students": 7, "Demographics": 7, "Scores": 9, "Schools": 2}
    t = result.tables
    assert reports.student_latest_score(t["sat_student"], t["sat_scores"]).count() == 6
    assert profile(result).count() == 7


SCHOOL_EXPECTED = {
    "vendor_id": [
        ("Birch", None, 1, 900.0, 0.0, 0.0, 0.0),
        ("Alder", 2022, 3, 1203.33, 66.67, 33.33, 0.0),
        ("Birch", 2023, 1, 1500.0, 100.0, 100.0, 100.0),
    ],
    "either_key": [
        ("Alder", 2022, 3, 1203.33, 66.67, 33.33, 0.0),
        ("Birch", 2023, 2, 1200.0, 50.0, 50.0, 50.0),
    ],
}


@pytest.mark.parametrize("matching", ["vendor_id", "either_key"])
def test_school_performance(spark, matching):
    rows = reports.school_performance(profile(load(spark, matching))).collect()
    got = [(r.school_name, r.cohort_year, r.students_assessed, r.avg_total_score, r.pct_1200_or_above,
            r.pct_1400_or_above, r.pct_1500_or_above) for r in rows]
    assert got == SCHOOL_EXPECTED[matching]


GAP_EXPECTED = {
    "vendor_id": [
        ("Birch", None, "Unknown", 900.0, None, None, 1),
        ("Alder", 2022, "Hispanic/Latino", 1105.0, 3610 / 3, -98.33, 2),
        ("Alder", 2022, "White", 1400.0, 3610 / 3, 196.67, 1),
        ("Birch", 2023, "No Response", 1500.0, 1500.0, 0.0, 1),
    ],
    "either_key": [
        ("Alder", 2022, "Hispanic/Latino", 3610 / 3, 3610 / 3, 0.0, 3),
        ("Birch", 2023, "No Response", 1200.0, 1200.0, 0.0, 2),
    ],
}


@pytest.mark.parametrize("matching", ["vendor_id", "either_key"])
def test_equity_gap(spark, matching):
    rows = reports.school_equity_gap(profile(load(spark, matching))).collect()
    got = [tuple(r) for r in rows]
    expected = GAP_EXPECTED[matching]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:3] == e[:3] and g[5:] == e[5:]
        assert g[3] == pytest.approx(e[3])
        assert (g[4] is None and e[4] is None) or g[4] == pytest.approx(e[4])


RELOAD = [(1, "100", "Alder", "2022", "F", "9", "a", "2022-03-12", "1450")]


def test_reload_vendor_id(spark):
    result = load(spark, "vendor_id", RELOAD)
    assert counts(result) == {"Students": 7, "Demographics": 7, "Scores": 8, "Schools": 2}
    t = result.tables
    latest = reports.student_latest_score(t["sat_student"], t["sat_scores"]).where("cb_id = 'a'").collect()
    assert [(r.assessment_date, r.total_score) for r in latest] == [("2022-03-12", 1450)]


def test_reload_either_key_replaces_whole_school(spark):
    result = load(spark, "either_key", RELOAD)
    assert counts(result) == {"Students": 5, "Demographics": 5, "Scores": 5, "Schools": 2}


def test_reload_is_idempotent(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="scenario-"), base=empty_core_tables(spark))
    first = nightly.nightly_load(spark, store, feed(spark, ROWS), "vendor_id", already_clean=True)
    second = nightly.nightly_load(spark, store, feed(spark, ROWS), "vendor_id", already_clean=True)
    rows = nightly.compare_versions(first.tables, second.tables).collect()
    assert [(r.label, r.same) for r in rows] == [
        ("Students", True), ("Demographics", True), ("Scores", True), ("Schools", True)]


def test_failed_load_leaves_previous_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="scenario-"), base=empty_core_tables(spark))
    first = nightly.nightly_load(spark, store, feed(spark, ROWS), "vendor_id", already_clean=True)
    with pytest.raises(nightly.EmptyFeedError):
        nightly.nightly_load(spark, store, feed(spark, ROWS).limit(0), "vendor_id", already_clean=True)
    assert store.latest_version() == first.version

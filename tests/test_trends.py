"""Score history and cohort trend on small hand-built tables with ties, NULL dates and gaps."""

from pyspark.sql import Row

from scoreloom.operators import reports


def _scores(spark, rows):
    schema = "sat_score_id long, student_id long, assessment_date string, total_score long"
    return spark.createDataFrame(rows, schema)


def _students(spark):
    return spark.createDataFrame(
        [(1, "c1", "s1"), (2, "c2", "s2")], "sat_student_id long, cb_id string, student_id string"
    )


def test_history_orders_attempts_and_marks_the_latest(spark):
    scores = _scores(spark, [
        (10, 1, "2023-05-01", 1100),
        (11, 1, None, 900),            # no date: first in order, never latest
        (12, 1, "2023-05-01", 1200),   # same date as 10, higher id: later
        (13, 1, "2024-03-09", None),   # latest attempt without a total
        (20, 2, "2022-10-01", 1000),
        (30, 3, "2022-10-01", 1300),   # no student row
    ])
    got = {r["sat_score_id"]: r for r in reports.score_history(_students(spark), scores).collect()}
    assert [got[i]["attempt_number"] for i in (11, 10, 12, 13)] == [1, 2, 3, 4]
    assert [got[i]["previous_total_score"] for i in (11, 10, 12, 13)] == [None, 900, 1100, 1200]
    assert [got[i]["total_change"] for i in (11, 10, 12, 13)] == [None, 200, 100, None]
    assert {sid for sid, r in got.items() if r["is_latest"]} == {13, 20, 30}
    assert got[30]["cb_id"] is None and got[30]["sat_student_id"] == 3
    latest = {r["sat_score_id"] for r in reports.latest_attempts(scores).collect()}
    assert latest == {13, 20, 30}


def test_cohort_trend_compares_with_the_previous_cohort_present(spark):
    profile = spark.createDataFrame([
        Row(school_name="A", cohort_year=2021, total_score=1000),
        Row(school_name="A", cohort_year=2021, total_score=1201),
        Row(school_name="A", cohort_year=2023, total_score=1300),  # 2022 has no assessed student
        Row(school_name="A", cohort_year=2024, total_score=None),  # not assessed
        Row(school_name="A", cohort_year=None, total_score=1500),
        Row(school_name="B", cohort_year=2022, total_score=999),
    ], "school_name string, cohort_year long, total_score long")
    got = {(r["school_name"], r["cohort_year"]): r for r in reports.cohort_trend(profile).collect()}
    assert set(got) == {("A", 2021), ("A", 2023), ("A", None), ("B", 2022)}
    a21, a23, anull, b22 = got[("A", 2021)], got[("A", 2023)], got[("A", None)], got[("B", 2022)]
    assert (a21["avg_total_score"], a21["pct_1200_or_above"], a21["previous_cohort_year"]) == (1100.5, 50.0, None)
    assert (a23["previous_cohort_year"], a23["previous_students_assessed"]) == (2021, 2)
    assert (a23["previous_avg_total_score"], a23["avg_total_change"]) == (1100.5, 199.5)
    assert anull["previous_cohort_year"] is None and anull["avg_total_change"] is None
    assert b22["previous_cohort_year"] is None


def test_history_of_one_student_spread_over_partitions(spark):
    # One student holds most attempts, with NULL dates and repeated dates; eight range slices.
    rows = [(i, 7, None if i % 11 == 0 else f"2023-01-{1 + i % 5:02d}", 900 + i) for i in range(1, 400)]
    rows += [(1000 + i, 8, "2023-02-01", None if i == 2 else 1000 + i) for i in range(3)]
    scores = _scores(spark, rows)
    got = reports.score_history(_students(spark), scores).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2] or "", r[0]))
    want = {}
    for position, r in enumerate(ordered):
        same = [x for x in ordered if x[1] == r[1]]
        k = same.index(r)
        prev = same[k - 1][3] if k else None
        want[r[0]] = (k + 1, prev, k == len(same) - 1)
    assert len(got) == len(rows)
    for r in got:
        assert (r["attempt_number"], r["previous_total_score"], r["is_latest"]) == want[r["sat_score_id"]]

"""Feed checks and attempt reports on small hand-worked tables; all rows are made up for the tests."""

from datetime import datetime

from scoreloom.layout import FEED_COLUMNS, SCORE_COLUMNS
from scoreloom.operators import attempts, feed_checks
from scoreloom.sources.tables import core_schemas

FEED = "delivery_id long, line_no long, " + ", ".join(f"{name} string" for name in FEED_COLUMNS)
DELIVERIES = "delivery_id long, landed_at timestamp"


def _feed(spark, rows):
    """Feed rows with line numbers from 1; each gives its delivery and the columns that are not NULL."""
    return spark.createDataFrame(
        [(d, i, *[values.get(name) for name in FEED_COLUMNS]) for i, (d, values) in enumerate(rows, 1)], FEED)


def _scores(spark, rows):
    return spark.createDataFrame([tuple(r.get(name) for name in SCORE_COLUMNS) for r in rows], core_schemas()["sat_scores"])


def _measures(total, ebrw, math, reading, writing, math_test):
    names = ("total", "ebrw", "math_section", "reading", "writ_lang", "math_test")
    return {f"latest_sat_{n}": v for n, v in zip(names, (total, ebrw, math, reading, writing, math_test))}


def test_scores_are_filled_from_components_and_contradictions_marked(spark):
    feed = _feed(spark, [(1, _measures(*m)) for m in [
        ("1200", "600", "600", "30", "30", "30"),
        (None, None, "610", "30", "31", "30.5"),     # section and total filled
        ("1200", "600", "600", "30", "31", "30"),    # tests give 610
        ("--", "600", None, None, None, "30.3"),     # no half point: math stays missing
        ("1700", "600", "600", None, None, None),    # off the scale, so filled
        ("1250", "600", "600", None, None, None),
    ]])
    got = [tuple(r)[2:] for r in feed_checks.reconciled_scores(feed).orderBy("line_no").collect()]
    assert got == [
        (1200, 600, 600, "complete"), (1220, 610, 610, "repaired"), (1200, 600, 600, "conflict"),
        (None, 600, None, "incomplete"), (1200, 600, 600, "repaired"), (1250, 600, 600, "conflict"),
    ]


def test_missing_ids_are_found_by_name_and_birth_date(spark):
    def row(cb, last, first, born):
        return 1, {"cb_id": cb, "name_last": last, "name_first": first, "birth_date": born}

    feed = _feed(spark, [
        row("7", "Oda", "Mia", "2004-05-01"), row("7", "Oda", "Mia", "5/1/2004"), row("8", "Paz", "Leo", "2004-05-01"),
        row(None, " ODA", "mia\t", "05/01/04"),       # one id
        row(" \t", "Paz", "Leo", "2004-05-01"),       # 8 in the feed, 9 stored
        row("", "Paz", "Leo", "2/30/2004"),           # no real date
        row(None, None, "Leo", "2004-05-01"),
        row(None, "Roy", "Leo", "2004-05-01"),
    ])
    students = spark.createDataFrame(
        [(1, " 9", "a", "paz", "Leo", None, "2004-05-01"), (2, None, "a", "Roy", "Leo", None, "2004-05-01")],
        core_schemas()["sat_student"])
    got = feed_checks.recovered_ids(feed_checks.people_of_rows(feed), students).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [
        (4, "matched", 1, "7"), (5, "ambiguous", 2, None), (6, "no_key", 0, None), (7, "no_key", 0, None), (8, "unknown", 0, None)]


def test_lost_values_are_counted_by_field(spark):
    first, later = datetime(2024, 1, 1), datetime(2024, 2, 1)
    feed = _feed(spark, [
        (1, {"gender": " X ", "race_eth_white": "TRUE", "latest_sat_grade": "N/A", "birth_date": "2004-05"}),
        (2, {"gender": "X", "race_eth_white": "No", "latest_sat_grade": "10", "birth_date": "2004-02-30"}),
        (2, {"gender": "--", "race_eth_white": "yes", "latest_sat_grade": "6", "birth_date": "5/1/2004", "grad_date": "2022-13"}),
        (2, {"gender": "X", "birth_date": "2004-05-01T08:00", "grad_date": "2022-06-15"}),
    ])
    deliveries = spark.createDataFrame([(1, first), (2, later)], DELIVERIES)
    got = {tuple(r) for r in feed_checks.cleaning_losses(feed, deliveries).collect()}
    assert got == {
        ("gender", "X", 3, 2, first, later), ("race_eth_white", "TRUE", 1, 1, first, first),
        ("latest_sat_grade", "10", 1, 1, later, later), ("birth_date", "2004-05", 1, 1, first, first),
        ("birth_date", "2004-02-30", 1, 1, later, later), ("grad_date", "2022-13", 1, 1, later, later)}


def test_layouts_are_compared_with_the_file_landed_before(spark):
    lines = spark.createDataFrame([
        (5, 1, "\ufeff" + "\t".join(FEED_COLUMNS).upper() + "\r"),
        (3, 1, "AI_NAME\tAi_Code\tBATCH"), (3, 2, "North\t\t1"), (3, 3, "South\t12"), (3, 4, "a\tb\tc\td"),
    ], "delivery_id long, line_no long, line string")
    deliveries = spark.createDataFrame([(5, datetime(2024, 1, 1)), (3, datetime(2024, 2, 1))], DELIVERIES)
    got = {(r[0], r[1]): tuple(r)[2:] for r in feed_checks.layout_drift(lines, deliveries).collect()}
    assert {got[5, name][2:] for name in FEED_COLUMNS} == {("same", 0)}
    at = {name: i for i, name in enumerate(FEED_COLUMNS, 1)}
    assert got[3, "ai_name"] == (1, at["ai_name"], "moved", 2)
    assert got[3, "ai_code"] == (2, at["ai_code"], "moved", 1)
    assert got[3, "batch"] == (3, None, "added", 1)
    assert got[3, "gender"] == (None, at["gender"], "dropped", 0)
    assert len(got) == 2 * len(FEED_COLUMNS) + 1


def test_no_attempt_is_lost_and_the_newest_form_wins(spark):
    students = spark.createDataFrame([(1, " c1", "a"), (2, None, "a")], "sat_student_id long, cb_id string, student_id string")
    stored = _scores(spark, [
        {"sat_score_id": 1, "student_id": 1, "assessment_date": "2023-01-01", "total_score": 900},
        {"sat_score_id": 2, "student_id": 1, "assessment_date": "2023-01-01", "total_score": 950},
        {"sat_score_id": 3, "student_id": 1, "assessment_date": "2023-05-01", "registration_number": "r", "total_score": 1000},
        {"sat_score_id": 4, "student_id": 1, "total_score": 1010}, {"sat_score_id": 5, "student_id": 1, "total_score": 1010},
        {"sat_score_id": 6, "student_id": 1, "total_score": 1020},
        {"sat_score_id": 7, "student_id": 2, "total_score": 1}, {"sat_score_id": 8, "student_id": 9, "total_score": 1},
    ])
    fed = _scores(spark, [
        {"sat_score_id": n, "assessment_date": "2023-05-01", "registration_number": "r", "total_score": t}
        for n, t in ((10, 1100), (20, 1200))
    ]).selectExpr("'c1' AS cb_id", "CASE sat_score_id WHEN 10 THEN TIMESTAMP'2024-02-01' ELSE TIMESTAMP'2024-01-01' END AS landed_at",
                  "sat_score_id AS delivery_id", "2L AS line_no", *attempts.ATTEMPT_COLUMNS)
    got = attempts.merged_attempts(fed, students, stored).select("cb_id", "total_score", "delivery_id").collect()
    assert sorted((r[1], r[2]) for r in got) == [(950, None), (1010, None), (1020, None), (1100, 10)]
    assert {r["cb_id"] for r in got} == {"c1"}


def test_superscores_take_sections_from_different_attempts(spark):
    students = spark.createDataFrame([(i,) for i in range(1, 6)], "sat_student_id long")
    cohorts = spark.createDataFrame([(1, 2024), (2, 2024), (3, 2024), (5, 2024)], "student_id long, cohort_year long")
    scores = spark.createDataFrame([
        (1, 1000, 600, 400), (1, 1000, 400, 600), (2, None, 500, 500), (3, 1000, 500, 500), (4, 800, 400, 400), (5, 700, 700, None),
    ], "student_id long, total_score long, ebrw_score long, math_section_score long")
    got = {tuple(r) for r in attempts.superscores(students, cohorts, scores).collect()}
    assert got == {(1, 2024, 2, 1000, 1200, 100 * 2 / 3), (2, 2024, 1, None, 1000, 0.0), (3, 2024, 1, 1000, 1000, 0.0),
                   (4, None, 1, 800, 800, 0.0)}


def test_growth_compares_with_the_line_through_all_pairs(spark):
    students = spark.createDataFrame([(i,) for i in range(1, 5)], "sat_student_id long")
    homes = spark.createDataFrame([(1, "N"), (2, "N"), (3, "S"), (4, "S")], "student_id long, school_id string")
    schools = spark.createDataFrame([("N", "North"), ("S", "South")], "sat_school_id string, school_name string")
    rows = [(1, 1, "2022-01-01", 400), (2, 1, "2023-01-01", 800), (3, 1, "2024-01-01", 900), (4, 1, "2024-01-01", 1000),
            (5, 2, "2023-01-01", 1000), (6, 2, "2024-01-01", 1000), (7, 3, "2023-01-01", 1200), (8, 3, "2024-01-01", 1300),
            (9, 4, "2023-01-01", 1200), (10, 4, "unknown", 1300), (11, 4, "2024-01-01", None), (12, 9, "2024-01-01", 900)]
    scores = spark.createDataFrame(rows, "sat_score_id long, student_id long, assessment_date string, total_score long")
    got = {r[0]: tuple(r)[1:] for r in attempts.school_growth(students, homes, schools, scores).collect()}
    # pairs (800, 1000), (1000, 1000), (1200, 1300): slope 0.75 through the means (1000, 1100)
    assert got == {"North": (2, 900.0, 1000.0, 1025.0), "South": (1, 1200.0, 1300.0, 1250.0)}
    assert attempts.school_growth(students, homes, schools, scores.where("sat_score_id = 1")).count() == 0

"""Dated student groups and the research extract on small tables made up for the tests."""

from collections import Counter, defaultdict
from datetime import datetime
from random import Random

from scoreloom.operators.groups import research_extract, student_group_history

CLEANED = ("delivery_id long, line_no long, cb_id string, ai_code string, cohort_year string, gender string, "
           "derived_aggregate_race_eth string, latest_sat_date string")


def test_group_history_keeps_changes_only(spark):
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4, 5)]
    deliveries = spark.createDataFrame(zip((9, 3, 5, 7, 8), days), "delivery_id long, landed_at timestamp")
    cleaned = spark.createDataFrame([
        (9, 2, " 1 ", "A", "2025", "F", "8", "2023-10-01"),
        (9, 3, "1", "B", "2025", "F", "8", None),             # no test date: the line above counts
        (3, 2, "1", " A", "0", "", " ", "2023-12-01"),        # blanks keep what is known
        (5, 2, "1", "B", "2025", "F", "8", "2023-12-01"),
        (5, 3, "1", "C", "2025", "F", "8", "2023-12-01"),     # same date: the later line counts
        (8, 2, "1", "A", "2025", "F", "8", "2024-12-01"),     # back to the first school
        (7, 2, "2", None, None, None, None, None),
        (8, 3, "2", None, None, None, None, None),
        (7, 3, "  ", "A", "2025", "F", "8", None), (7, 4, None, "A", "2025", "F", "8", None),
    ], CLEANED)
    got = [tuple(r) for r in student_group_history(cleaned, deliveries).orderBy("cb_id", "valid_from").collect()]
    race = got[0][-1]
    assert race
    assert got == [
        ("1", 9, days[0], days[2], "A", 2025, "F", race),
        ("1", 5, days[2], days[4], "C", 2025, "F", race),
        ("1", 8, days[4], None, "A", 2025, "F", race),
        ("2", 7, days[3], None, None, None, None, None),
    ]


def test_group_history_of_nothing(spark):
    deliveries = spark.createDataFrame([], "delivery_id long, landed_at timestamp")
    assert student_group_history(spark.createDataFrame([], CLEANED), deliveries).isEmpty()


def test_extract_releases_only_large_groups(spark):
    pick = Random(5)
    rows = [
        (i, pick.choice(["Oak", "Elm", None]), pick.choice([2024, 2024, 2024, 2025, None]), pick.choice("FFM"),
         pick.choice("881"), pick.choice([900, 1000, 1100, None]), 500, 400)
        for i in [*range(150), *range(20)]  # some students have two rows
    ] + [(200 + i, "Fir", 2030, "F", "8", 1600, 800, 800) for i in range(9)] + [(200, "Fir", 2030, "F", "8", 1600, 800, 800)]
    profile = spark.createDataFrame(
        rows, "sat_student_id long, school_name string, cohort_year long, gender string, aggregate_race_ethnicity string, "
              "total_score long, ebrw_score long, math_section_score long")
    got = research_extract(profile).collect()

    rest, expected = [r for r in rows if r[5] is not None], Counter()
    for withheld, columns in enumerate([(2, 1, 3, 4), (2, 1, 3), (2, 1), (2,)]):
        students = defaultdict(set)
        for r in rest:
            students[tuple(r[c] for c in columns)].add(r[0])
        large = {key for key, ids in students.items() if len(ids) >= 10}
        for r in rest:
            if tuple(r[c] for c in columns) in large:
                expected[withheld, *[r[c] if c in columns else "*" for c in (1, 2, 3)], *r[5:]] += 1
        rest = [r for r in rest if tuple(r[c] for c in columns) not in large]
    assert rest and len({key[0] for key in expected}) > 2
    assert Counter((*r[:4], *r[5:]) for r in got) == expected
    assert all((r.race_ethnicity == "*") == (r.fields_withheld > 0) for r in got)
    assert "Fir" not in {r.school_name for r in got}

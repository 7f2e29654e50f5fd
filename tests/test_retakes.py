"""Forecasts of retakes, over given tables and a few attempts made up for the tests."""

import numpy as np

from scoreloom import jobs
from scoreloom.operators.attempts import retake_forecast

SCORES = "sat_score_id long, student_id long, assessment_date string, total_score long"


def test_forecasts_beat_a_line_from_the_previous_total(spark, data_root):
    rows = jobs.retake_forecast(spark, f"{data_root}/sf0.01").collect()
    assert all(400 <= r.predicted_total <= 1600 for r in rows)
    told = np.array([(r.previous_total, r.actual_total, r.predicted_total) for r in rows if r.actual_total is not None], float)
    before, after, forecast = told.T
    line = np.polyval(np.polyfit(before, after, 1), before)
    assert len(told) >= 1000 and ((forecast - after) ** 2).mean() <= ((line - after) ** 2).mean()


def test_own_later_results_change_no_forecast(spark):
    students = spark.createDataFrame([(i,) for i in range(40)], "sat_student_id long")
    scores = [(10 * i + k, i, f"2024-0{k + 1}-01", 700 + 15 * i + 40 * k) for i in range(40) for k in range(3)]
    scores += [(9000, 3, "2024-01-01", 1600), (9001, 3, "2024-13-01", 900), (9002, 3, None, 900), (9003, 3, "2024-05-01", 200), (9004, 99, "2024-01-01", 900)]

    def forecasts(rows):
        return {(r.sat_student_id, r.attempt): tuple(r)[2:] for r in retake_forecast(students, spark.createDataFrame(rows, SCORES)).collect()}

    first = forecasts(scores)
    assert len(first) == 120 and first[3, 2][:2] == (1600, 785) and first[5, 4][:2] == (855, None)
    changed = forecasts([(n, s, d, 400 if (s, d) == (5, "2024-03-01") else t) for n, s, d, t in scores])
    assert [changed[5, k][2] for k in (2, 3)] == [first[5, k][2] for k in (2, 3)]


def test_forecasts_without_retakes_to_learn_from(spark):
    students = spark.createDataFrame([(1,)], "sat_student_id long")
    alone = spark.createDataFrame([(1, 1, "2024-01-01", 900)], SCORES)
    assert [tuple(r) for r in retake_forecast(students, alone).collect()] == [(1, 2, 900, None, 900.0)]
    assert retake_forecast(students, alone.limit(0)).count() == 0

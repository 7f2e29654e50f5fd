"""Physical plans: no pair-producing joins, no Python in the hot path, top-1 limited before the shuffle."""

import pytest

from scoreloom import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    "load_students_reference_keys", "load_demographics_reference_keys", "load_scores_reference_keys",
    "any_key_matches", "surviving_students", "replaced_score_rows", "student_profile", "school_equity_gap",
    "parse_feed_lines", "unreported_students", "dedupe_feed_students", "shared_vendor_ids",
    "score_history_per_student", "cohort_trend", "late_row_report", "resend_report",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_pair_joins_or_python(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_latest_attempt_is_limited_before_the_shuffle(spark, data_root):
    plan = plan_text(jobs.student_latest_score(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_report_scan_prunes_columns(spark, data_root):
    df = jobs.gender_performance(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "email" not in plan and "street_line1" not in plan


def test_score_history_is_whole_without_reused_exchanges(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = jobs.read_table(spark, folder, "sat_scores").where("student_id is not null").count()
    reused = jobs.score_history_per_student(spark, folder)
    rows = reused.collect()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        alone = jobs.score_history_per_student(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(rows) == want and sorted(map(repr, rows)) == sorted(map(repr, alone))
    assert "hashpartitioning(_part" in plan_text(reused)  # a long history spans several tasks


@pytest.mark.parametrize("name", ["any_key_matches", "surviving_students", "replaced_score_rows", "load_schools"])
def test_key_checks_read_only_the_columns_they_use(spark, data_root, name):
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "latest_sat_total" not in plan and "_staging" not in plan and "gender" not in plan


def test_late_row_report_reads_three_feed_columns(spark, data_root):
    plan = plan_text(jobs.late_row_report(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<delivery_id:bigint,cb_id:string,latest_sat_date:string>" in plan

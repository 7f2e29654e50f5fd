"""Reports over the core tables: latest attempt, wide profile, scorecards, equity gap.

Each report is a ``DataFrame -> DataFrame`` function.  The latest attempt is
a top-1 window per student; the profile joins students, demographics and
latest attempts on the student id (one shuffle key) before looking up school
names; scorecards are one partial/final aggregate per group.  Averages and
shares are rounded exactly from decimal sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exact_mean, exact_sum, race_label, round_ratio
from ..layout import DEMOGRAPHICS_COLUMNS, MEASURE_COLUMNS, SCORE_ATTRIBUTE_FIELDS
from .relational import top_one

STUDENT_REPORT_COLUMNS = (
    "sat_student_id", "cb_id", "student_code", "last_name", "first_name", "middle_initial", "birth_date",
)
ATTEMPT_COLUMNS = tuple(f[0] for f in SCORE_ATTRIBUTE_FIELDS) + MEASURE_COLUMNS


def _students(students: DataFrame) -> DataFrame:
    return students.select(
        "sat_student_id", "cb_id", F.col("student_id").alias("student_code"),
        "last_name", "first_name", "middle_initial", "birth_date",
    )


def latest_attempts(scores: DataFrame) -> DataFrame:
    """Each student's most recent attempt: date text descending (NULL last), then score id descending."""
    return top_one(
        scores.where(F.col("student_id").isNotNull()),
        ["student_id"],
        [F.col("assessment_date").desc_nulls_last(), F.col("sat_score_id").desc()],
    )


def student_latest_score(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Every student with an attempt and that attempt: latest, not best."""
    latest = latest_attempts(scores)
    st = _students(students)
    joined = st.join(latest.hint("merge"), st["sat_student_id"] == latest["student_id"], "inner")
    return joined.select(*STUDENT_REPORT_COLUMNS, "sat_score_id", *ATTEMPT_COLUMNS)


def student_profile(students: DataFrame, demographics: DataFrame, schools: DataFrame,
                    scores: DataFrame) -> DataFrame:
    """Every student with demographics, school name and latest attempt (left joins).

    Tables with a row per student are merged, never broadcast: their files are
    so well compressed that a few narrow columns look small enough to be sent
    whole to every executor, when in memory they are not.
    """
    st = _students(students)
    demo = demographics.select(*DEMOGRAPHICS_COLUMNS).withColumnRenamed("student_id", "_demo_sid")
    latest = latest_attempts(scores).select(F.col("student_id").alias("_latest_sid"), *ATTEMPT_COLUMNS)
    sch = schools.select(F.col("sat_school_id").alias("_school_id"), "school_name")
    joined = (
        st.join(demo.hint("merge"), st["sat_student_id"] == demo["_demo_sid"], "left")
        .join(latest.hint("merge"), st["sat_student_id"] == latest["_latest_sid"], "left")
        .join(sch, F.col("school_id") == sch["_school_id"], "left")
    )
    demo_cols = [c for c in DEMOGRAPHICS_COLUMNS if c not in ("student_id", "school_id")]
    return joined.select(*STUDENT_REPORT_COLUMNS, *demo_cols, "school_name", *ATTEMPT_COLUMNS)


def assessed(profile: DataFrame) -> DataFrame:
    """Profile rows whose latest attempt has a total: the population of every scorecard."""
    return profile.where(F.col("total_score").isNotNull())


def _mean(column: str) -> Column:
    real = column == "math_test_score"
    return round_ratio(exact_sum(F.col(column), real=real), F.count(column))


def _share(threshold: int) -> Column:
    return round_ratio(F.count_if(F.col("total_score") >= threshold) * F.lit(100), F.count(F.lit(1)))


MEAN_NAMES = {
    "total_score": "avg_total_score",
    "ebrw_score": "avg_ebrw_score",
    "math_section_score": "avg_math_score",
    "reading_test_score": "avg_reading_score",
    "writing_language_score": "avg_writing_language_score",
    "math_test_score": "avg_math_test_score",
}


def scorecard(profile: DataFrame, keys: Sequence[Column | str], means: Sequence[str],
              thresholds: Sequence[int], order: Sequence[Column | str]) -> DataFrame:
    """Count, rounded means and shares at or above thresholds of assessed students, by group."""
    aggs = [F.count(F.lit(1)).alias("students_assessed")]
    aggs += [_mean(m).alias(MEAN_NAMES[m]) for m in means]
    aggs += [_share(t).alias(f"pct_{t}_or_above") for t in thresholds]
    return assessed(profile).groupBy(*keys).agg(*aggs).orderBy(*order)


def school_performance(profile: DataFrame) -> DataFrame:
    """By school and cohort: count, six means and shares at or above 1200, 1400 and 1500."""
    return scorecard(
        profile, ["school_name", "cohort_year"],
        ["total_score", "ebrw_score", "math_section_score", "reading_test_score",
         "writing_language_score", "math_test_score"],
        [1200, 1400, 1500], ["cohort_year", "school_name"],
    )


def race_performance(profile: DataFrame) -> DataFrame:
    """By decoded race and ethnicity label and cohort; unmapped codes merge into 'Unknown'."""
    labelled = profile.withColumn("race_ethnicity", race_label("aggregate_race_ethnicity"))
    return scorecard(
        labelled, ["race_ethnicity", "cohort_year"], ["total_score", "ebrw_score", "math_section_score"],
        [1200, 1400], ["race_ethnicity", "cohort_year"],
    )


def gender_performance(profile: DataFrame) -> DataFrame:
    """By stored gender and cohort."""
    return scorecard(
        profile, ["gender", "cohort_year"], ["total_score", "ebrw_score", "math_section_score"],
        [1200, 1400], ["cohort_year", "gender"],
    )


def school_equity_gap(profile: DataFrame) -> DataFrame:
    """Each race group's mean total against its school-and-cohort mean.

    One aggregate per (school, cohort, race); the school mean is the windowed
    sum of sums over the sum of counts, so the profile is read once.  A NULL
    school or cohort has no school mean, and the gap is one exact division.
    """
    groups = (
        assessed(profile)
        .withColumn("race_ethnicity", race_label("aggregate_race_ethnicity"))
        .groupBy("school_name", "cohort_year", "race_ethnicity")
        .agg(exact_sum(F.col("total_score")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    parent = Window.partitionBy("school_name", "cohort_year")
    with_parent = groups.withColumn("_ps", F.sum("_s").over(parent)).withColumn("_pn", F.sum("_n").over(parent))
    valid = F.col("school_name").isNotNull() & F.col("cohort_year").isNotNull()
    gap = round_ratio(F.col("_s") * F.col("_pn") - F.col("_ps") * F.col("_n"), F.col("_n") * F.col("_pn"))
    return with_parent.select(
        "school_name", "cohort_year", "race_ethnicity",
        exact_mean(F.col("_s"), F.col("_n")).alias("race_avg_total_score"),
        F.when(valid, exact_mean(F.col("_ps"), F.col("_pn"))).alias("school_avg_total_score"),
        F.when(valid, gap).alias("score_gap_vs_school_average"),
        F.col("_n").alias("students_in_group"),
    ).orderBy("cohort_year", "school_name", "race_ethnicity")


def unreported_students(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Students the scorecards leave out, and why: no attempt, or a latest attempt without a total."""
    per_student = scores.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("_attempts"), F.count("total_score").alias("_with_total")
    )
    latest = latest_attempts(scores).select(F.col("student_id").alias("_lsid"), F.col("total_score").alias("_latest_total"))
    st = students.select("sat_student_id", "cb_id", F.col("student_id").alias("student_code"))
    joined = (
        st.join(per_student, st["sat_student_id"] == per_student["student_id"], "left")
        .join(latest, st["sat_student_id"] == latest["_lsid"], "left")
    )
    reason = F.when(F.col("_attempts").isNull(), "no_attempt").when(
        F.col("_latest_total").isNull(), "latest_without_total"
    )
    return joined.where(reason.isNotNull()).select(
        "sat_student_id", "cb_id", "student_code", reason.alias("reason"),
        (F.coalesce(F.col("_with_total"), F.lit(0)) > 0).alias("had_earlier_total"),
    )


def score_history(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Every attempt of every student in test-date order, with the change from the previous attempt.

    Attempts are numbered in the order that makes the last one the latest
    attempt (date text ascending, NULL first, then score id), so
    ``is_latest`` agrees with :func:`latest_attempts`.  The previous total is
    the total of the attempt just before, NULL for a first attempt.  Attempts
    whose student row is missing keep NULL keys.

    A long history is numbered without putting it in one task: its slices are
    the months of the test dates, whose order agrees with that of the dates.
    Each slice numbers its own attempts, and a window over one row per
    student and month adds the counts of earlier months and carries the last
    total across each boundary.
    """
    date_first = F.col("assessment_date").asc_nulls_first()
    ranged = (
        scores.where(F.col("student_id").isNotNull())
        .select("student_id", "sat_score_id", "assessment_date", "total_score")
        .withColumn("_part", F.substring(F.coalesce("assessment_date", F.lit("")), 1, 7))
    )
    in_slice = Window.partitionBy("_part", "student_id").orderBy(date_first, F.col("sat_score_id"))
    numbered = ranged.select(
        "*", F.row_number().over(in_slice).alias("_local"), F.lag("total_score").over(in_slice).alias("_lag"),
        F.lead("sat_score_id").over(in_slice).isNull().alias("_slice_last"),
    )
    slices = numbered.groupBy("student_id", "_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_slice_last"), F.col("total_score"))).alias("_last_total"),
    )
    earlier = Window.partitionBy("student_id").orderBy("_part")
    offsets = slices.select(
        F.col("student_id").alias("_sid"), F.col("_part").alias("_slice"),
        F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last_total").over(earlier).alias("_carry"),
        F.sum("_n").over(Window.partitionBy("student_id")).alias("_attempts"),
    )
    history = numbered.join(
        offsets, (F.col("student_id") == F.col("_sid")) & (F.col("_part") == F.col("_slice")), "inner"
    ).select(
        "student_id", "sat_score_id", "assessment_date", "total_score", "_attempts",
        (F.col("_offset") + F.col("_local")).alias("attempt_number"),
        F.when(F.col("_local") == 1, F.col("_carry")).otherwise(F.col("_lag")).alias("previous_total_score"),
    )
    keys = students.select(
        F.col("sat_student_id").alias("_sid"), "cb_id", F.col("student_id").alias("student_code")
    )
    joined = history.join(keys, history["student_id"] == keys["_sid"], "left")
    return joined.select(
        F.col("student_id").alias("sat_student_id"), "cb_id", "student_code", "sat_score_id",
        "assessment_date", "attempt_number", "total_score", "previous_total_score",
        (F.col("total_score") - F.col("previous_total_score")).alias("total_change"),
        (F.col("attempt_number") == F.col("_attempts")).alias("is_latest"),
    )


def cohort_trend(profile: DataFrame) -> DataFrame:
    """Each school's cohort scorecard beside the school's previous cohort, for year-over-year change.

    One partial/final aggregate per (school, cohort) over latest attempts;
    the previous cohort is the school's next lower cohort year with assessed
    students, found by a window over those aggregates (one row per school and
    cohort, never per student).  A NULL cohort has no previous cohort and is
    nobody's previous cohort.  The change of the mean total is one exact
    division of the two sums and counts.
    """
    groups = (
        assessed(profile)
        .groupBy("school_name", "cohort_year")
        .agg(
            exact_sum(F.col("total_score")).alias("_s"),
            F.count(F.lit(1)).alias("students_assessed"),
            F.count_if(F.col("total_score") >= 1200).alias("_at_1200"),
        )
    )
    has_year = F.col("cohort_year").isNotNull()
    earlier = Window.partitionBy("school_name", has_year).orderBy("cohort_year")

    def previous(c: str) -> Column:
        return F.when(has_year, F.lag(c).over(earlier))

    with_previous = groups.select(
        "*",
        previous("cohort_year").alias("previous_cohort_year"),
        previous("_s").alias("_ps"),
        previous("students_assessed").alias("previous_students_assessed"),
        previous("_at_1200").alias("_p_at_1200"),
    )
    n, pn = F.col("students_assessed"), F.col("previous_students_assessed")
    return with_previous.select(
        "school_name", "cohort_year", "students_assessed",
        round_ratio(F.col("_s"), n).alias("avg_total_score"),
        round_ratio(F.col("_at_1200") * F.lit(100), n).alias("pct_1200_or_above"),
        "previous_cohort_year", "previous_students_assessed",
        round_ratio(F.col("_ps"), pn).alias("previous_avg_total_score"),
        round_ratio(F.col("_p_at_1200") * F.lit(100), pn).alias("previous_pct_1200_or_above"),
        round_ratio(F.col("_s") * pn - F.col("_ps") * n, n * pn).alias("avg_total_change"),
    ).orderBy("school_name", "cohort_year")


SKILL_COLUMNS = (
    "words_context_subscore", "command_evidence_subscore", "expression_ideas_subscore", "english_conventions_subscore",
    "heart_algebra_subscore", "advanced_math_subscore", "problem_solving_data_subscore",
)


def school_skill_profile(profile: DataFrame) -> DataFrame:
    """Each school's mean subscores beside those of students everywhere with the same totals.

    Students are added up once, by school and total; what is expected at a
    total and a school's own means both come from those sums.  A student
    without a subscore doesn't count for that skill.
    """
    skills = F.array(*(
        F.struct(F.lit(s).alias("skill"), F.count(s).alias("students"), F.sum(s).alias("points")) for s in SKILL_COLUMNS))
    sums = assessed(profile).groupBy("school_name", "total_score").agg(skills.alias("skills"))
    own = sums.select("school_name", "total_score", F.inline("skills")).where("students > 0")
    everywhere = own.groupBy("skill", "total_score").agg((F.sum("points") / F.sum("students")).alias("expected"))
    students = F.sum("students")
    return own.join(everywhere, ["skill", "total_score"]).groupBy("school_name", "skill").agg(
        students.alias("students"), (F.sum("points") / students).alias("avg_subscore"),
        (F.sum(F.col("expected") * F.col("students")) / students).alias("avg_expected"))


REPORT_VIEWS = (
    "vw_sat_student_latest_score",
    "vw_sat_student_profile",
    "vw_sat_school_performance",
    "vw_sat_race_performance",
    "vw_sat_gender_performance",
    "vw_sat_school_equity_gap",
)


def register_report_views(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish the six report views under their SQL names, replacing older definitions."""
    st, demo, sch, sc = (tables[n] for n in ("sat_student", "sat_demographics", "sat_schools", "sat_scores"))
    profile = student_profile(st, demo, sch, sc)
    views = {
        "vw_sat_student_latest_score": student_latest_score(st, sc),
        "vw_sat_student_profile": profile,
        "vw_sat_school_performance": school_performance(profile),
        "vw_sat_race_performance": race_performance(profile),
        "vw_sat_gender_performance": gender_performance(profile),
        "vw_sat_school_equity_gap": school_equity_gap(profile),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_row_counts(spark: SparkSession, names: Sequence[str] = REPORT_VIEWS) -> DataFrame:
    """Rows each named view returns, counted through SQL."""
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}") for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_attempt_summary(latest: DataFrame, thresholds: Sequence[int] = (1200, 1400, 1500)) -> DataFrame:
    """One row over latest attempts: students, those with a total, and those at or above each threshold."""
    return latest.agg(
        F.count(F.lit(1)).alias("students"),
        F.count("total_score").alias("with_total"),
        *[F.count_if(F.col("total_score") >= t).alias(f"at_or_above_{t}") for t in thresholds],
    )

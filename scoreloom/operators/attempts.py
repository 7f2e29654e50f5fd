"""What a student's attempts say together: full history, superscore and growth between tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_to_null, is_real_date
from ..layout import SCORE_FIELDS
from .relational import top_one

ATTEMPT_COLUMNS = tuple(name for name, _, _ in SCORE_FIELDS)


def merged_attempts(feed_attempts: DataFrame, students: DataFrame, scores: DataFrame) -> DataFrame:
    """Every attempt known from the feed or the score table, once, in its newest form.

    ``feed_attempts`` holds cb_id, landed_at, delivery_id, line_no and the
    attempt columns.  Attempts of a vendor id are the same when test date and
    registration number agree; without both, when all columns agree.  Feed
    rows replace stored ones, later rows earlier ones.  ``delivery_id`` is
    NULL for an attempt that only the score table holds.
    """
    owners = students.select(F.col("sat_student_id").alias("_owner"), blank_to_null("cb_id").alias("cb_id"))
    stored = scores.join(owners, F.col("student_id") == F.col("_owner")).where("cb_id IS NOT NULL").select(
        "cb_id", *ATTEMPT_COLUMNS, F.lit(None).cast("long").alias("delivery_id"),
        F.struct(F.lit(False).alias("fed"), F.lit(None).cast("timestamp").alias("landed_at"),
                 F.lit(None).cast("long").alias("delivery"), F.col("sat_score_id").alias("number")).alias("_age"))
    fed = feed_attempts.select(
        "cb_id", *ATTEMPT_COLUMNS, "delivery_id",
        F.struct(F.lit(True).alias("fed"), "landed_at", F.col("delivery_id").alias("delivery"),
                 F.col("line_no").alias("number")).alias("_age"))
    unnamed = F.col("assessment_date").isNull() & F.col("registration_number").isNull()
    keys = ["cb_id", "assessment_date", "registration_number", F.when(unnamed, F.struct(*ATTEMPT_COLUMNS))]
    return top_one(fed.unionByName(stored), keys, [F.col("_age").desc()]).drop("_age")


def superscores(students: DataFrame, demographics: DataFrame, scores: DataFrame) -> DataFrame:
    """Best total, best sections added up, and the share of the cohort with a lower such sum.

    The share comes from counts per cohort and superscore, so no task holds a
    whole cohort.
    """
    best = scores.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("total_score").alias("best_total"),
        (F.max("ebrw_score") + F.max("math_section_score")).alias("superscore"),
    ).where("superscore IS NOT NULL")
    cohorts = demographics.select(F.col("student_id").alias("_demo"), "cohort_year")
    rated = (
        students.select("sat_student_id")
        .join(best, F.col("sat_student_id") == best["student_id"])
        .join(cohorts, F.col("sat_student_id") == F.col("_demo"), "left")
        .select("sat_student_id", "cohort_year", "attempts", "best_total", "superscore")
    )
    cohort = Window.partitionBy("cohort_year")
    up_to = cohort.orderBy("superscore").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = rated.groupBy("cohort_year", "superscore").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("cohort_year").alias("_cohort"), F.col("superscore").alias("_score"),
        (F.lit(100.0) * (F.sum("n").over(up_to) - F.col("n")) / F.sum("n").over(cohort)).alias("cohort_percentile"))
    same = F.col("cohort_year").eqNullSafe(F.col("_cohort")) & (F.col("superscore") == F.col("_score"))
    return rated.join(ranks, same).drop("_cohort", "_score")


def daily_totals(students: DataFrame, scores: DataFrame) -> DataFrame:
    """student_id, assessment_date and total of known students' attempts on real dates; the last attempt of a day counts."""
    dated = scores.where(F.col("total_score").isNotNull() & is_real_date(F.col("assessment_date")))
    known = dated.join(students, dated["student_id"] == students["sat_student_id"], "left_semi")
    return known.groupBy("student_id", "assessment_date").agg(F.max_by("total_score", "sat_score_id").alias("total"))


def retake_forecast(students: DataFrame, scores: DataFrame, folds: int = 10) -> DataFrame:
    """What each student's next total would be, for every retake so far and for the one to come.

    The forecast is a straight line from the mean of all the student's earlier
    totals, which says more than the last total alone.  Students are dealt to
    ``folds``, and the line for one fold comes from the others, so no result
    of a student shapes a forecast of their own.  The line is fitted to sums
    of whole numbers, which are the same in any order.  Without retakes to
    learn from, the mean is the forecast.
    """
    totals = daily_totals(students, scores.where("total_score between 400 and 1600"))
    by_date = Window.partitionBy("student_id").orderBy("assessment_date")
    mean = F.round(F.avg("total").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    retakes = totals.select(
        "student_id", (F.row_number().over(by_date) + 1).alias("attempt"), F.col("total").alias("previous_total"),
        F.lead("total").over(by_date).alias("actual_total"), mean.cast("long").alias("mean"), F.pmod(F.xxhash64("student_id"), F.lit(folds)).alias("fold"))

    x, y = F.col("mean").cast("decimal(38,0)"), F.col("actual_total").cast("decimal(38,0)")
    sums = {"n": F.lit(1).cast("decimal(38,0)"), "x": x, "y": y, "xx": x * x, "xy": x * y}
    own = retakes.where("actual_total is not null").groupBy("fold").agg(*(F.sum(v).alias(k) for k, v in sums.items()))
    own = retakes.sparkSession.range(folds).withColumnRenamed("id", "fold").join(own, "fold", "left")
    others = own.select("fold", *((F.sum(k).over(Window.partitionBy()) - F.coalesce(k, F.lit(0))).cast("double").alias(k) for k in sums))
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(spread > 0, (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread)
    lines = others.select("fold", slope.alias("slope"), ((F.col("y") - slope * F.col("x")) / F.nullif("n", F.lit(0.0))).alias("base"))

    forecast = F.coalesce(F.col("base") + F.col("slope") * F.col("mean"), F.col("mean").cast("double"))
    return retakes.join(F.broadcast(lines), "fold").select(
        F.col("student_id").alias("sat_student_id"), "attempt", "previous_total", "actual_total",
        F.least(F.greatest(forecast, F.lit(400.0)), F.lit(1600.0)).alias("predicted_total"))


def retest_pairs(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Each student's last two totals on different real dates: student_id, previous_total, latest_total."""
    daily = daily_totals(students, scores)
    latest_first = Window.partitionBy("student_id").orderBy(F.col("assessment_date").desc())
    last_two = daily.withColumn("_rank", F.row_number().over(latest_first)).where("_rank <= 2")
    return last_two.groupBy("student_id").agg(
        F.max(F.when(F.col("_rank") == 2, F.col("total"))).alias("previous_total"),
        F.max(F.when(F.col("_rank") == 1, F.col("total"))).alias("latest_total"),
    ).where("previous_total IS NOT NULL")


def school_growth(students: DataFrame, demographics: DataFrame, schools: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean previous, latest and expected totals of each school's retested students.

    The expected total is the least-squares line of latest on previous totals
    over all pairs; only its three numbers reach the driver.
    """
    pairs = retest_pairs(students, scores)
    line = pairs.agg(F.regr_slope("latest_total", "previous_total").alias("slope"),
                     F.avg("previous_total").alias("x"), F.avg("latest_total").alias("y")).first()
    homes = demographics.select(F.col("student_id").alias("_demo"), "school_id")
    names = schools.select("sat_school_id", "school_name")
    placed = pairs.join(homes, F.col("student_id") == F.col("_demo"), "left").join(
        names, F.col("school_id") == F.col("sat_school_id"), "left")
    means = placed.groupBy("school_name").agg(
        F.count(F.lit(1)).alias("students"), F.avg("previous_total").alias("avg_previous_total"),
        F.avg("latest_total").alias("avg_latest_total"))
    expected: Column = F.lit(line["y"]) + F.lit(line["slope"] or 0.0) * (F.col("avg_previous_total") - F.lit(line["x"]))
    return means.withColumn("avg_expected_total", expected.cast("double"))

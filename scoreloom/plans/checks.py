"""Checks that explain a load before or after it runs.

* which prior students a feed matches, and on which key;
* which prior attempts a feed would delete;
* child rows whose parent is missing;
* vendor ids held by more than one student;
* which landed deliveries have data rows at all;
* which deliveries carry rows that landed long after their test date;
* what a resent file (a file name landed again) changes against the earlier copy.

All are equi-joins on pre-aggregated keys, so a school code that matches a
large share of the feed costs one aggregate row, not one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..layout import FEED_COLUMNS
from ..operators.relational import distinct_keys
from ..sources.tsv import is_data_line


def any_key_matches(students: DataFrame, staged: DataFrame) -> DataFrame:
    """Per prior student: feed rows matching its vendor id or its school code (a row matching both counts once)."""
    by_c = staged.where(F.col("c").isNotNull()).groupBy(F.col("c").alias("_c")).agg(F.count(F.lit(1)).alias("_nc"))
    by_a = staged.where(F.col("a").isNotNull()).groupBy(F.col("a").alias("_a")).agg(F.count(F.lit(1)).alias("_na"))
    both = (
        staged.where(F.col("c").isNotNull() & F.col("a").isNotNull())
        .groupBy(F.col("c").alias("_bc"), F.col("a").alias("_ba"))
        .agg(F.count(F.lit(1)).alias("_nb"))
    )
    st = students.select("sat_student_id", "cb_id", "student_id")
    joined = (
        st.join(by_c, st["cb_id"] == by_c["_c"], "left")
        .join(by_a, st["student_id"] == by_a["_a"], "left")
        .join(both, (st["cb_id"] == both["_bc"]) & (st["student_id"] == both["_ba"]), "left")
    )
    cb = F.coalesce(F.col("_nc"), F.lit(0))
    code = F.coalesce(F.col("_na"), F.lit(0))
    matched = cb + code - F.coalesce(F.col("_nb"), F.lit(0))
    return joined.where(matched > 0).select(
        "sat_student_id", matched.alias("matched_rows"), cb.alias("cb_matches"), code.alias("code_matches")
    )


def replaced_students(students: DataFrame, staged: DataFrame) -> DataFrame:
    """sat_student_id of prior students the feed names by vendor id or by school code."""
    feed_c = distinct_keys(staged, "c", "_c")
    feed_a = distinct_keys(staged, "a", "_a")
    by_c = students.join(feed_c, students["cb_id"] == feed_c["_c"], "left_semi").select("sat_student_id")
    by_a = students.join(feed_a, students["student_id"] == feed_a["_a"], "left_semi").select("sat_student_id")
    return by_c.unionByName(by_a).distinct()


def replaced_score_rows(scores: DataFrame, students: DataFrame, staged: DataFrame) -> DataFrame:
    """Prior attempts whose student the feed names by either key."""
    ids = replaced_students(students, staged).withColumnRenamed("sat_student_id", "_sid")
    return scores.join(ids, scores["student_id"] == ids["_sid"], "left_semi").select("sat_score_id", "student_id")


def orphan_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows of the three report relationships whose parent row is missing; NULL keys never count."""
    students = tables["sat_student"].select(F.col("sat_student_id").alias("_sid"))
    schools = tables["sat_schools"].select(F.col("sat_school_id").alias("_school"))
    scores = tables["sat_scores"].where(F.col("student_id").isNotNull())
    demo = tables["sat_demographics"]
    scores_orphans = scores.join(students, scores["student_id"] == students["_sid"], "left_anti").select(
        F.lit("scores_student").alias("relationship"), F.col("sat_score_id").alias("child_id"),
        F.col("student_id").cast("string").alias("parent_key"),
    )
    demo_with_student = demo.where(F.col("student_id").isNotNull())
    demo_orphans = demo_with_student.join(
        students, demo_with_student["student_id"] == students["_sid"], "left_anti"
    ).select(
        F.lit("demographics_student").alias("relationship"), F.col("student_id").alias("child_id"),
        F.col("student_id").cast("string").alias("parent_key"),
    )
    demo_with_school = demo.where(F.col("school_id").isNotNull())
    school_orphans = demo_with_school.join(
        schools, demo_with_school["school_id"] == schools["_school"], "left_anti"
    ).select(
        F.lit("demographics_school").alias("relationship"), F.col("student_id").alias("child_id"),
        F.col("school_id").alias("parent_key"),
    )
    return scores_orphans.unionByName(demo_orphans).unionByName(school_orphans)


def shared_vendor_ids(students: DataFrame) -> DataFrame:
    """Vendor ids held by two or more student rows, with the school codes that hold them.

    Rows are first reduced to distinct (vendor id, school code) pairs, so the
    per-id list is bounded by the number of schools, not of rows.
    """
    pairs = (
        students.where(F.col("cb_id").isNotNull())
        .groupBy("cb_id", "student_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = pairs.groupBy("cb_id").agg(
        F.sum("_n").alias("students"),
        F.sort_array(F.collect_list("student_id")).alias("school_codes"),
    )
    return per_id.where(F.col("students") >= 2).select("cb_id", "students", "school_codes")


def delivery_guard(deliveries: DataFrame, sat_feed: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Data rows per landed delivery; a delivery is accepted only when it has any."""
    csv_rows = sat_feed.groupBy(F.col("delivery_id").alias("_d")).agg(F.count(F.lit(1)).alias("_csv"))
    tsv_rows = (
        feed_lines.where((F.col("line_no") > 1) & is_data_line(F.col("line")))
        .groupBy(F.col("delivery_id").alias("_t"))
        .agg(F.count(F.lit(1)).alias("_tsv"))
    )
    joined = (
        deliveries.join(csv_rows, deliveries["delivery_id"] == csv_rows["_d"], "left")
        .join(tsv_rows, deliveries["delivery_id"] == tsv_rows["_t"], "left")
    )
    rows = (
        F.when(F.col("file_format") == "csv", F.coalesce(F.col("_csv"), F.lit(0)))
        .when(F.col("file_format") == "tsv", F.coalesce(F.col("_tsv"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return joined.select(
        "delivery_id", "file_name", "landed_at", "file_format", rows.alias("data_rows"), (rows > 0).alias("accepted")
    )


def late_rows_by_delivery(staged: DataFrame, deliveries: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Per delivery: rows whose test date is more than ``late_after_days`` before the file landed.

    A late row *replaces a latest attempt* when its vendor id had a dated row
    in an earlier delivery and the late row's test date is newer than all of
    them; it is a *first attempt* when no earlier delivery had a dated row for
    that vendor id.  Deliveries are ordered as the feed is (landing time,
    missing first, then delivery id); rows of the same delivery never count as
    earlier.  Test dates are the stored date text read as a calendar date;
    text that is not a date counts as undated.

    Rows are first counted per (delivery, vendor id, test date), and the
    earlier-delivery maximum is a window over one row per (vendor id,
    delivery), so a vendor id holding a large share of the feed costs one row
    per delivery, not one row per attempt.
    """
    rows = staged.select(
        "delivery_id", "c",
        F.try_to_date(F.col("latest_key.date"), "yyyy-MM-dd").alias("_d"),
    )
    counts = rows.groupBy("delivery_id", "c", "_d").agg(F.count(F.lit(1)).alias("_n"))
    landed = deliveries.select(F.col("delivery_id").alias("_did"), "file_name", "landed_at")
    per_student = (
        counts.where(F.col("c").isNotNull())
        .groupBy("c", "delivery_id").agg(F.max("_d").alias("_dmax"))
        .join(landed, F.col("delivery_id") == F.col("_did"), "left")
    )
    earlier = Window.partitionBy("c").orderBy(F.col("landed_at").asc_nulls_first(), "delivery_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_student.select(
        F.col("c").alias("_pc"), F.col("delivery_id").alias("_pd"), F.max("_dmax").over(earlier).alias("_prior")
    )
    joined = (
        counts.join(prior, (F.col("c") == F.col("_pc")) & (F.col("delivery_id") == F.col("_pd")), "left")
        .join(landed, F.col("delivery_id") == F.col("_did"), "left")
    )
    lag_days = F.datediff(F.to_date("landed_at"), F.col("_d"))
    late = lag_days > late_after_days
    n = F.col("_n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).alias

    return (
        joined.groupBy("delivery_id", "file_name", "landed_at")
        .agg(
            F.sum(n).alias("feed_rows"),
            rows_where(F.col("_d").isNotNull())("dated_rows"),
            rows_where(late)("late_rows"),
            F.max(F.when(late, lag_days)).alias("max_late_days"),
            rows_where(late & F.col("c").isNotNull() & (F.col("_d") > F.col("_prior")))("late_rows_replacing_latest"),
            rows_where(late & F.col("c").isNotNull() & F.col("_prior").isNull())("late_rows_first_attempt"),
        )
        .orderBy(F.col("landed_at").asc_nulls_first(), "delivery_id")
    )


def resent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose file name landed before, each with the previous delivery of that name."""
    same_name = Window.partitionBy("file_name").orderBy(F.col("landed_at").asc_nulls_first(), "delivery_id")
    return (
        deliveries.select(
            "delivery_id", "file_name", "landed_at",
            F.lag("delivery_id").over(same_name).alias("previous_delivery_id"),
            F.lag("landed_at").over(same_name).alias("previous_landed_at"),
        )
        .where(F.col("previous_delivery_id").isNotNull())
    )


def resend_report(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Per resent delivery: its rows against the previous delivery of the same file name.

    Rows are compared as whole feed records (every feed column, line numbers
    ignored, NULLs equal) and as multisets: ``rows_same`` are records in both
    copies, ``rows_added`` only in the resend, ``rows_removed`` only in the
    earlier copy.  Only deliveries of repeated file names are read, and each
    record is reduced to a digest of 32 bytes before any shuffle; each digest
    is counted per side with a partial aggregate, so a record repeated many
    times costs one row per task.
    """
    resends = resent_deliveries(deliveries)
    roles = resends.select(
        F.col("delivery_id").alias("_pair"),
        F.explode(F.array(
            F.struct(F.col("delivery_id").alias("_did"), F.lit(1).alias("_new")),
            F.struct(F.col("previous_delivery_id").alias("_did"), F.lit(0).alias("_new")),
        )).alias("_role"),
    ).select("_pair", "_role._did", "_role._new")
    # Lengths keep a value apart from the next one, and NULL from an empty text.
    values = [F.coalesce(F.concat(F.octet_length(name), F.lit(":"), F.col(name)), F.lit("-")) for name in FEED_COLUMNS]
    record = F.unhex(F.sha2(F.concat(*values).cast("binary"), 256))
    repeated = roles.select(F.col("_did").alias("delivery_id")).distinct()
    rows = feed.join(F.broadcast(repeated), "delivery_id", "left_semi").select("delivery_id", record.alias("_record")).join(
        roles, F.col("delivery_id") == F.col("_did"), "inner"
    )
    per_record = rows.groupBy("_pair", "_record").agg(
        F.sum("_new").alias("_n_new"), F.sum(1 - F.col("_new")).alias("_n_old")
    )
    per_pair = per_record.groupBy("_pair").agg(
        F.sum("_n_new").alias("rows"),
        F.sum("_n_old").alias("previous_rows"),
        F.sum(F.least("_n_new", "_n_old")).alias("rows_same"),
        F.sum(F.greatest(F.col("_n_new") - F.col("_n_old"), F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(F.col("_n_old") - F.col("_n_new"), F.lit(0))).alias("rows_removed"),
    )
    joined = resends.join(per_pair, resends["delivery_id"] == per_pair["_pair"], "left")
    counts = ["rows", "previous_rows", "rows_same", "rows_added", "rows_removed"]
    return joined.select(
        "delivery_id", "file_name", "landed_at", "previous_delivery_id", "previous_landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    ).orderBy(F.col("landed_at").asc_nulls_first(), "delivery_id")

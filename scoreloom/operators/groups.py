"""The groups students belong to: their dated history, and scores released by group without names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_to_null, date_prefix, lenient_long, race_label
from ..session import scratch_root
from .relational import top_one
from .reports import assessed
from .typed import school_code, vendor_id

#: What a released row may tell about a student; later traits are withheld first.
TRAITS = ("cohort_year", "school_name", "gender", "race_ethnicity")
RELEASED_SCORES = ("total_score", "ebrw_score", "math_section_score")


def student_group_history(cleaned: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each student's school, cohort, gender and race over time, one row for each change.

    A delivery counts with the student's newest test date, the later line on
    ties; what it leaves blank stays as last known.  ``valid_to`` is NULL for
    the values that hold now.  A window holds one row per delivery that names
    the student, however many rows the delivery has.
    """
    race = blank_to_null("derived_aggregate_race_eth")
    groups = {
        "school_code": school_code(),
        "cohort_year": F.nullif(lenient_long("cohort_year"), F.lit(0).cast("long")),
        "gender": blank_to_null("gender"),
        "race_ethnicity": F.when(race.isNotNull(), race_label(race)),
    }
    rows = cleaned.where(vendor_id().isNotNull()).select(
        "delivery_id", "line_no", vendor_id().alias("cb_id"), date_prefix("latest_sat_date").alias("_date"),
        *[value.alias(name) for name, value in groups.items()])
    newest = top_one(rows, ["cb_id", "delivery_id"], [F.col("_date").desc_nulls_last(), F.col("line_no").desc()])
    landed = deliveries.select("delivery_id", F.col("landed_at").alias("valid_from"))
    order = Window.partitionBy("cb_id").orderBy("valid_from", "delivery_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = newest.join(landed, "delivery_id", "left").select(
        "cb_id", "delivery_id", "valid_from", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in groups])
    values = F.struct(*groups)
    changes = known.withColumn("_same", values.eqNullSafe(F.lag(values).over(order))).where("NOT _same")
    return changes.select("cb_id", "delivery_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *groups)


def research_extract(profile: DataFrame, least: int = 10) -> DataFrame:
    """Latest scores without names, each beside traits that at least ``least`` students share.

    Rows whose group is too small are grouped again with one trait less, '*'
    in its place; those too few even within their cohort are never released.
    """
    scratch_root(profile.sparkSession)
    rest = assessed(profile).withColumn("race_ethnicity", race_label("aggregate_race_ethnicity")).select(
        "sat_student_id", *TRAITS, *RELEASED_SCORES).checkpoint()
    released = []
    for withheld in range(len(TRAITS)):
        shown = TRAITS[: len(TRAITS) - withheld]
        large = rest.groupBy(*[F.col(t).alias(f"_{t}") for t in shown]).agg(
            F.count_distinct("sat_student_id").alias("_students")).where(F.col("_students") >= least)
        same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in shown]
        marked = rest.join(large, same, "left").select(*rest.columns, F.col("_students").isNotNull().alias("_large")).checkpoint()
        traits = {t: F.col(t) if t in shown else F.lit("*") for t in TRAITS}
        released.append(marked.where("_large").select(
            F.lit(withheld).alias("fields_withheld"),
            *[traits[t].alias(t) for t in ("school_name", "cohort_year", "gender", "race_ethnicity")], *RELEASED_SCORES))
        rest = marked.where("NOT _large").drop("_large")
    out = released[0]
    for part in released[1:]:
        out = out.unionByName(part)
    return out

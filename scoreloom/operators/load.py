"""Replace-upserting a staged feed into the four core tables.

The loader deletes the prior students that a feed names and inserts one row
per (vendor id, school code) pair of the feed; their demographics come from
each student's newest feed row and their whole attempt history from the
feed.  Two matching rules are offered:

* ``"vendor_id"`` (default) matches prior students on the vendor student id.
* ``"either_key"`` also matches on the school code, as the original loader
  did; every prior student of a school named in the feed is replaced, and a
  new student takes the newest row of its vendor id or of its school.

Tables are immutable DataFrames: each load returns new DataFrames built from
anti joins and unions, which a plan then writes as a new table version.
Every join is an equi-join on pre-aggregated keys, so the either-key match
never pairs a student with every row of its school.  Where prior tables carry
further columns, such as the slice a row is stored in, ``carried`` names them:
prior rows keep theirs, and children take those of their new student.
``per`` names columns that part the staged feed into feeds of their own: each
gets its own students and rows, all in one pass, as if it were loaded alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..layout import (
    DEMOGRAPHICS_COLUMNS,
    DEMOGRAPHICS_FIELDS,
    SCHOOL_COLUMNS,
    SCORE_COLUMNS,
    SCORE_FIELDS,
    STUDENT_COLUMNS,
)
from .relational import assign_ids, distinct_keys, top_one

MATCHING_RULES = ("vendor_id", "either_key")


def _check_matching(matching: str) -> None:
    if matching not in MATCHING_RULES:
        raise ValueError(f"matching must be one of {MATCHING_RULES}, not {matching!r}")


@dataclass
class StudentLoad:
    """Result of a student load: the new table and what changed."""

    students: DataFrame      # the resulting sat_student table
    new_students: DataFrame  # rows inserted by this load
    removed_ids: DataFrame   # sat_student_id of prior rows deleted or replaced


def load_schools(prior: DataFrame, staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add each distinct trimmed, non-blank school name not already a school id."""
    names = staged.where("school_name is not null").select(F.col("school_name").alias("sat_school_id"), *per).distinct()
    existing = prior.select(F.col("sat_school_id").alias("_existing"))
    added = names.join(existing, names["sat_school_id"] == existing["_existing"], "left_anti").select(
        "sat_school_id", F.col("sat_school_id").alias("school_name"), *per
    )
    return prior.select(*SCHOOL_COLUMNS, *per).unionByName(added)


def feed_students(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One student record per (vendor id, school code) pair; the pair's first feed row wins."""
    first = top_one(staged, [*per, "c", "a"], [F.col("feed_order").asc()])
    return first.select(
        F.col("c").alias("cb_id"), F.col("a").alias("student_id"),
        "last_name", "first_name", "middle_initial", "birth_date", *per,
    )


def surviving_students(prior: DataFrame, staged: DataFrame, matching: str = "vendor_id") -> DataFrame:
    """Prior students the feed does not name (a NULL key never matches)."""
    _check_matching(matching)
    feed_c = distinct_keys(staged, "c", "_c")
    survivors = prior.join(feed_c, prior["cb_id"] == feed_c["_c"], "left_anti")
    if matching == "either_key":
        feed_a = distinct_keys(staged, "a", "_a")
        survivors = survivors.join(feed_a, survivors["student_id"] == feed_a["_a"], "left_anti")
    return survivors


def load_students(prior: DataFrame, staged: DataFrame, next_student_id: int,
                  matching: str = "vendor_id", carried: Mapping[str, Column] | None = None,
                  per: Sequence[str] = ()) -> StudentLoad:
    """Delete the prior students the feed names, then insert the feed's students.

    A surviving prior row with the same (cb_id, student_id) as a new row,
    NULLs equal, is replaced as well.  Survivors keep their ids; new rows get
    fresh ids from ``next_student_id`` upward.  ``carried`` gives new students'
    values of any further columns.
    """
    carried = carried or {}
    prior = prior.select(*STUDENT_COLUMNS, *carried)
    pairs = feed_students(staged, per)
    survivors = surviving_students(prior, staged, matching)
    pair_keys = pairs.select(F.col("cb_id").alias("_c"), F.col("student_id").alias("_a"))
    survivors = survivors.join(
        pair_keys,
        survivors["cb_id"].eqNullSafe(pair_keys["_c"]) & survivors["student_id"].eqNullSafe(pair_keys["_a"]),
        "left_anti",
    )
    new_students = assign_ids(pairs, [*per, "cb_id", "student_id"], next_student_id, "sat_student_id").select(
        *STUDENT_COLUMNS, *(value.alias(name) for name, value in carried.items())
    )
    removed = prior.select("sat_student_id").join(survivors.select("sat_student_id"), "sat_student_id", "left_anti")
    return StudentLoad(survivors.unionByName(new_students), new_students, removed)


def drop_children(children: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Child rows except those of removed students; rows pointing at no student stay."""
    removed = removed_ids.select(F.col("sat_student_id").alias("_removed"))
    return children.join(removed, children["student_id"] == removed["_removed"], "left_anti")


def newest_rows(staged: DataFrame, key: str, per: Sequence[str] = ()) -> DataFrame:
    """Each non-NULL key's newest feed row: greatest test date text (NULL last), then later feed order."""
    rows = staged.where(F.col(key).isNotNull())
    return top_one(rows, [*per, key], [F.col("latest_key").desc()]).select(
        F.col(key).alias(f"_{key}"), F.struct("latest_key", "demo").alias(f"_pick_{key}"), *_renamed(per, key)
    )


def _renamed(per: Sequence[str], key: str) -> list[Column]:
    return [F.col(name).alias(f"_{key}_{name}") for name in per]


def _same_feed(per: Sequence[str], key: str) -> Column:
    """Whether a student's own ``per`` columns equal those renamed for ``key``."""
    return reduce(Column.__and__, [F.col(name) == F.col(f"_{key}_{name}") for name in per], F.lit(True))


def load_demographics(prior: DataFrame, staged: DataFrame, students: StudentLoad,
                      matching: str = "vendor_id", carried: Sequence[str] = (), per: Sequence[str] = ()) -> DataFrame:
    """Replace the demographics of removed students with each new student's newest feed row."""
    _check_matching(matching)
    kept = drop_children(prior.select(*DEMOGRAPHICS_COLUMNS, *carried), students.removed_ids)
    new = students.new_students.select("sat_student_id", "cb_id", "student_id", *carried)
    by_c = newest_rows(staged, "c", per)
    picked = new.join(by_c, (new["cb_id"] == by_c["_c"]) & _same_feed(per, "c"), "left")
    pick = F.col("_pick_c")
    if matching == "either_key":
        by_a = newest_rows(staged, "a", per)
        picked = picked.join(by_a, (picked["student_id"] == by_a["_a"]) & _same_feed(per, "a"), "left")
        pick = F.greatest(F.col("_pick_c"), F.col("_pick_a"))
    fields = [F.col(f"_pick.demo.{name}").alias(name) for name, _, _ in DEMOGRAPHICS_FIELDS]
    added = (
        picked.select(F.col("sat_student_id").alias("student_id"), pick.alias("_pick"), *carried)
        .where(F.col("_pick").isNotNull())
        .select("student_id", *fields, *carried)
    )
    return kept.unionByName(added)


def line_positions(staged: DataFrame) -> DataFrame:
    """Each delivery's offset in feed order, so offset + line_no numbers every feed line in order.

    The window runs over one row per delivery in the feed, never over rows.
    """
    per_delivery = staged.groupBy("delivery_id").agg(
        F.max("line_no").alias("_last_line"), F.max("feed_order.landed_at").alias("_landed")
    )
    earlier = Window.orderBy(F.col("_landed").asc_nulls_first(), "delivery_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_delivery.select(
        "delivery_id", F.coalesce(F.sum(F.col("_last_line") + 1).over(earlier), F.lit(0)).alias("_offset")
    )


def load_scores(prior: DataFrame, staged: DataFrame, students: StudentLoad, next_score_id: int,
                carried: Sequence[str] = (), per: Sequence[str] = ()) -> DataFrame:
    """Replace removed students' attempts with the feed's attempts of each new student.

    Attempts join new students on the vendor id under both matching rules; a
    vendor id held by two new students gives each of them the attempt.  New
    ids grow with feed order (``base + position * width + copy``), so a later
    feed row wins a tie on test date, as with ids assigned in insert order.
    """
    kept = drop_children(prior.select(*SCORE_COLUMNS, *carried), students.removed_ids)
    new = students.new_students.where(F.col("cb_id").isNotNull()).select(
        F.col("sat_student_id").alias("student_id"), F.col("cb_id").alias("_cb"), *carried
    )
    attempts = staged.where("is_attempt").select("c", "delivery_id", "line_no", "score", *_renamed(per, "c"))
    joined = attempts.join(new, (attempts["c"] == new["_cb"]) & _same_feed(per, "c"), "inner").join(line_positions(staged), "delivery_id")
    per_line = Window.partitionBy("delivery_id", "line_no").orderBy("student_id")
    numbered = joined.withColumn("_copy", F.row_number().over(per_line) - 1).withColumn(
        "_position", F.col("_offset") + F.col("line_no")
    )
    holders = new.groupBy("_cb", *per).count().agg(F.max("count")).first()[0] or 1
    copies = attempts.groupBy("delivery_id", "line_no").count().agg(F.max("count")).first()[0] or 1
    width = holders * copies  # no line gives more attempts than this
    added = numbered.select(
        (F.lit(next_score_id) + F.col("_position") * F.lit(width) + F.col("_copy")).alias("sat_score_id"),
        "student_id",
        *[F.col(f"score.{name}").alias(name) for name, _, _ in SCORE_FIELDS], *carried,
    )
    return kept.unionByName(added)


def with_student_keys(child: DataFrame, students: DataFrame) -> DataFrame:
    """Prefix a child table with its owning student's cb_id and student_code (NULL when none)."""
    keys = students.select(
        F.col("sat_student_id").alias("_sid"), F.col("cb_id"), F.col("student_id").alias("student_code")
    )
    joined = child.join(keys, child["student_id"] == keys["_sid"], "left")
    return joined.select("cb_id", "student_code", *child.columns)

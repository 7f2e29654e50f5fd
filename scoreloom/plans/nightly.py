"""The nightly load: clean once, stage, load four tables, publish, summarize.

The staged feed (cleaned and typed once) is written next to the new version
and read back by all four loads, which cuts the lineage and lets a lost
executor recompute from files instead of from the raw feed.  Students are
written before demographics and scores read them, so the ids the child
tables point at are the ids stored.  A load reads and writes only the slices
of the tables that hold students it names.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import clean_feed
from ..operators.load import (
    StudentLoad,
    load_demographics,
    load_schools,
    load_scores,
    load_students,
)
from ..operators.relational import distinct_keys
from ..operators.typed import STAGED_PARTS, stage_feed
from ..sources.deliveries import FOLDER
from ..sources.store import SLICE, Contents, TableStore, slice_of
from ..sources.tables import core_schemas

SUMMARY_LABELS = (
    ("Students", "sat_student"),
    ("Demographics", "sat_demographics"),
    ("Scores", "sat_scores"),
    ("Schools", "sat_schools"),
)


class EmptyFeedError(ValueError):
    """A delivery or feed with no data rows; nothing is written for it."""


@dataclass
class LoadResult:
    version: str
    tables: dict[str, DataFrame]
    contents: Contents

    def summary(self) -> DataFrame:
        """:func:`load_summary` from the rows counted while the tables were written; nothing is scanned."""
        spark = self.tables["sat_student"].sparkSession
        counts = [(label, self.contents.rows(name)) for label, name in SUMMARY_LABELS]
        return _with_line(spark.createDataFrame(counts, "label string, row_count bigint").coalesce(1))


def _with_line(counts: DataFrame) -> DataFrame:
    return counts.select("label", "row_count", F.concat("label", F.lit(": "), F.col("row_count").cast("string")).alias("line"))


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the four core tables as 'Label: count' lines, in the loader's order."""
    parts = []
    for position, (label, name) in enumerate(SUMMARY_LABELS):
        parts.append(
            tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(position).alias("_pos"), F.lit(label).alias("label"), "row_count"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return _with_line(out.orderBy("_pos"))


def touched_slices(staged: DataFrame, students: DataFrame, slices: int, matching: str) -> set[int]:
    """The slices that hold a student named by the feed; there are never more than ``slices``.

    By vendor id the feed alone tells.  The either-key rule also replaces all
    students of a school, so the ids and codes of prior students are read.
    """
    found = staged.select(slice_of(F.col("c"), F.col("a"), slices).alias(SLICE)).distinct()
    if matching == "either_key":
        codes = distinct_keys(staged, "a", "_a")
        found = found.union(students.join(codes, students["student_id"] == codes["_a"], "left_semi").select(SLICE).distinct())
    return {row[0] for row in found.distinct().collect()}


def apply_feed(spark: SparkSession, store: TableStore, feed: DataFrame, version: str,
               matching: str = "vendor_id", already_clean: bool = False) -> LoadResult:
    """Load one feed (raw 61 columns plus delivery_id, line_no, feed_order) as ``version``.

    The version is published only after all four tables are written; the
    prior version stays current if anything fails.  A feed without rows raises
    :class:`EmptyFeedError`; the staged copy tells, so the raw feed is read
    once.  The staged copy goes when the load ends, however it ends.
    """
    staging = store.version_path(version, "_staging")
    try:
        staged = write_staged_feed(spark, feed if already_clean else clean_feed(feed), staging)
        if staged.isEmpty():
            raise EmptyFeedError("the feed has no data rows")
        return _load_staged(store, staged, version, matching)
    finally:
        store.remove_own_folder(staging)


def _load_staged(store: TableStore, staged: DataFrame, version: str, matching: str) -> LoadResult:
    before = store.contents()
    touched = None
    if before is not None:
        touched = touched_slices(staged, store.read_slices(before, names=["sat_student"])["sat_student"], before.slices, matching)
    prior, free = store.read_slices(before, touched), store.next_ids(before)
    contents = Contents(store.slices) if before is None else before
    own_slice = {SLICE: slice_of(F.col("cb_id"), F.col("student_id"), contents.slices)}

    store.write_slices(version, "sat_schools", load_schools(prior["sat_schools"], staged).withColumn(SLICE, F.lit(0)), contents)
    load = load_students(prior["sat_student"], staged, free["sat_student"], matching, own_slice)
    store.write_slices(version, "sat_student", load.students, contents, touched)
    students = store.read_slices(contents, touched, ["sat_student"])["sat_student"]
    stored = StudentLoad(
        students=students,
        new_students=students.where(F.col("sat_student_id") >= free["sat_student"]),
        removed_ids=prior["sat_student"].select("sat_student_id").join(
            students.select("sat_student_id"), "sat_student_id", "left_anti"
        ),
    )
    demographics = load_demographics(prior["sat_demographics"], staged, stored, matching, [SLICE])
    store.write_slices(version, "sat_demographics", demographics, contents, touched)
    scores = load_scores(prior["sat_scores"], staged, stored, free["sat_scores"], [SLICE])
    store.write_slices(version, "sat_scores", scores, contents, touched)
    store.publish(version, contents)
    return LoadResult(version, store.tables(version), contents)


def write_staged_feed(spark: SparkSession, cleaned: DataFrame, path: str, parts: Sequence[str] = tuple(STAGED_PARTS)) -> DataFrame:
    """Write the cleaned feed once to ``path`` and return it typed for the loads.

    The cleaned rows are the staging table; typing is a projection over the
    written rows, so each load computes only the typed columns it reads and
    the cleaner's regular expressions run once per row.
    """
    cleaned.write.mode("errorifexists").parquet(path)
    return stage_feed(spark.read.parquet(path), parts)


def prepare_deliveries(store: TableStore, feed: DataFrame, matching: str = "vendor_id",
                       already_clean: bool = False) -> dict[int, str]:
    """Work out what each delivery of ``feed`` adds to the four tables, all in one pass.

    Returns the batch that holds the rows of each delivery, for
    ``TableStore.publish_delivery``; one without data rows is not among them.
    What a delivery replaces shows when it is published and needs no rows here.
    """
    batch, per = f"b{uuid.uuid4().hex[:12]}", ["load"]
    staging = store.version_path(batch, "_staging")
    try:
        staged = write_staged_feed(store.spark, feed if already_clean else clean_feed(feed), staging).withColumn("load", F.col("delivery_id"))
        free = store.next_ids(store.contents())
        # Nothing is there before: every delivery is loaded as if it were alone.
        prior = {name: store.spark.createDataFrame([], f"{schema}, load bigint") for name, schema in core_schemas().items()}

        def written(name: str, rows: DataFrame) -> DataFrame:
            path = f"{store.root}/{FOLDER}/{name}/batch={batch}"
            rows.withColumnRenamed("load", "delivery_id").write.mode("errorifexists").parquet(path)
            return store.spark.read.parquet(path).withColumnRenamed("delivery_id", "load")

        written("sat_schools", load_schools(prior["sat_schools"], staged, per))
        load = load_students(prior["sat_student"], staged, free["sat_student"], matching, {"load": F.col("load")}, per)
        students = written("sat_student", load.students)
        new = StudentLoad(students, students, prior["sat_student"].select("sat_student_id"))
        written("sat_demographics", load_demographics(prior["sat_demographics"], staged, new, matching, per, per))
        written("sat_scores", load_scores(prior["sat_scores"], staged, new, free["sat_scores"], per, per))
        return {row[0]: batch for row in students.select("load").distinct().collect()}
    finally:
        store.remove_own_folder(staging)


def nightly_load(spark: SparkSession, store: TableStore, feed: DataFrame, matching: str = "vendor_id",
                 already_clean: bool = False, tag: str = "nightly") -> LoadResult:
    """One nightly run over ``feed`` as one staged feed; returns the published version."""
    return apply_feed(spark, store, feed, store.new_version(tag), matching, already_clean)


def natural_key_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four tables with every generated id replaced by the owning student's (cb_id, student_id)."""
    owners = tables["sat_student"].select(
        F.col("sat_student_id").alias("_owner"), F.col("cb_id").alias("owner_cb_id"),
        F.col("student_id").alias("owner_student_id"),
    )

    def owned(child: DataFrame, drop: tuple[str, ...]) -> DataFrame:
        joined = child.join(owners, child["student_id"] == owners["_owner"], "left")
        return joined.drop("_owner", "student_id", *drop)

    return {
        "sat_student": tables["sat_student"].drop("sat_student_id"),
        "sat_demographics": owned(tables["sat_demographics"], ()),
        "sat_scores": owned(tables["sat_scores"], ("sat_score_id",)),
        "sat_schools": tables["sat_schools"],
    }


def compare_versions(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Per table: row counts of two versions and whether they agree up to generated ids.

    Rows of both versions are grouped by all their columns once; a table is
    the same when every group has as many rows in either version.
    """
    k1, k2 = natural_key_tables(first), natural_key_tables(second)
    parts = []
    for position, (label, name) in enumerate(SUMMARY_LABELS):
        tagged = k1[name].withColumn("_second", F.lit(0)).unionByName(k2[name].withColumn("_second", F.lit(1)))
        groups = tagged.groupBy(*k1[name].columns).agg(
            F.count(F.lit(1)).alias("_rows"), F.sum("_second").alias("_in_second"))
        in_first = F.col("_rows") - F.col("_in_second")
        parts.append(
            groups.agg(
                F.coalesce(F.sum(in_first), F.lit(0)).alias("rows_after_first"),
                F.coalesce(F.sum("_in_second"), F.lit(0)).alias("rows_after_second"),
                (F.count_if(in_first != F.col("_in_second")) == 0).alias("same"),
            ).select(F.lit(position).alias("_pos"), F.lit(label).alias("label"),
                     "rows_after_first", "rows_after_second", "same")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_pos").drop("_pos")

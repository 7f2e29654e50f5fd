"""Prepare reports for publication, so that no small group's figures can be read or worked out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_root

#: Groups of fewer students than this are hidden.
LEAST_STUDENTS = 10

SCHOOL_TOTAL = ("school_name", "cohort_year")
RACE_TOTAL = ("race_ethnicity", "cohort_year")


def _unsafe(keys: tuple[str, ...], least: int) -> Column:
    """Whether a hidden cell can be worked out from a public total and the cells shown under it."""
    total, hidden = Window.partitionBy(*keys), F.col("hidden_in_round").isNotNull()
    students = F.coalesce(F.sum(F.when(hidden, F.col("students_in_group"))).over(total), F.lit(0))
    return (F.count_if(hidden).over(total) == 1) | students.between(1, least - 1)


def _next_to_hide(keys: tuple[str, ...], least: int) -> Column:
    """Whether a cell is the smallest one still shown under an unsafe total; ties go to the least race, then school."""
    shown = F.when(F.col("hidden_in_round").isNull(), F.struct("students_in_group", "race_ethnicity", "school_name", "cell"))
    smallest = F.min(shown).over(Window.partitionBy(*keys))
    return _unsafe(keys, least) & F.coalesce(smallest["cell"] == F.col("cell"), F.lit(False))


def publishable_equity_gap(gap: DataFrame, least: int = LEAST_STUDENTS) -> DataFrame:
    """The equity gap report with its small groups hidden, and as many others as it takes to keep them so.

    Totals by school and by race are public for each cohort.  A single hidden
    group, or hidden groups with fewer than ``least`` students together, could
    be worked out from such a total, so each round hides the smallest group
    still shown under every such total, until none has one.  Where a total
    stays unsafe, it must be withheld too.  A missing school, cohort or race
    is a group like any other.  Each round is written, so lost executors
    repeat one round at most.
    """
    scratch_root(gap.sparkSession)
    small = F.when(F.col("students_in_group") < least, F.lit(0))
    cells = gap.select(*SCHOOL_TOTAL, "race_ethnicity", "students_in_group", "race_avg_total_score", "score_gap_vs_school_average",
                       F.monotonically_increasing_id().alias("cell"), small.alias("hidden_in_round")).checkpoint()
    done = 0
    while not cells.where(F.col("hidden_in_round") == done).isEmpty():
        done += 1
        chosen = F.col("hidden_in_round").isNull() & (_next_to_hide(SCHOOL_TOTAL, least) | _next_to_hide(RACE_TOTAL, least))
        cells = cells.withColumn("chosen", chosen).withColumn(
            "hidden_in_round", F.when(F.col("chosen"), F.lit(done)).otherwise(F.col("hidden_in_round"))).drop("chosen").checkpoint()

    def if_shown(column: str) -> Column:
        return F.when(F.col("hidden_in_round").isNull(), F.col(column)).alias(column)

    return cells.select(
        *SCHOOL_TOTAL, "race_ethnicity", "hidden_in_round",
        *map(if_shown, ("students_in_group", "race_avg_total_score", "score_gap_vs_school_average")),
        (~_unsafe(SCHOOL_TOTAL, least)).alias("school_total_safe"), (~_unsafe(RACE_TOTAL, least)).alias("race_total_safe"))

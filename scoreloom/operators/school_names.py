"""One name for each school, however many spellings and renamings its rows carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import blank_to_null


def _most_frequent(rows: Column, value: str) -> Column:
    """The non-null ``value`` with the most rows; ties go to the least."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-rows).alias("fewer"), F.col(value).alias("value"))))["value"]


def unified_schools(feed: DataFrame, schools: DataFrame) -> DataFrame:
    """``school_name``, ``feed_rows``, ``school_code`` and ``unified_name`` of every name in the feed and the schools table.

    Names that differ only in case are spellings of one another and take the
    code that most of their feed rows bear, so a few wrong codes merge
    nothing.  Names under one code are one school, called what most of its
    feed rows call it.  The feed is added up by name and code first; all else
    works on those few rows.
    """
    feed = feed.select(blank_to_null("ai_name").alias("school_name"), blank_to_null("ai_code").alias("code"))
    fed = feed.groupBy("school_name", "code").agg(F.count(F.lit(1)).alias("n"))
    known = schools.select(blank_to_null("sat_school_id").alias("school_name"), F.lit(None).cast("string").alias("code"), F.lit(0).cast("long").alias("n"))
    counted = fed.unionByName(known).where("school_name is not null").withColumn("spelling", F.lower("school_name"))

    by_code = counted.groupBy("spelling", "code").agg(F.sum("n").alias("n"))
    codes = by_code.groupBy("spelling").agg(_most_frequent(F.col("n"), "code").alias("school_code"))
    names = counted.groupBy("spelling", "school_name").agg(F.sum("n").alias("feed_rows")).join(codes, "spelling")
    school = [F.col("school_code").isNull().alias("uncoded"), F.coalesce("school_code", "spelling").alias("school")]
    names = names.select("school_name", "feed_rows", "school_code", *school)
    chosen = names.groupBy("uncoded", "school").agg(_most_frequent(F.col("feed_rows"), "school_name").alias("unified_name"))
    return names.join(chosen, ["uncoded", "school"]).select("school_name", "feed_rows", "school_code", "unified_name")


def with_unified_names(names: DataFrame, demographics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The schools table with one row per unified name, and the demographics that refer to it; a missing school stays missing."""
    schools = names.select(F.col("unified_name").alias("sat_school_id"), F.col("unified_name").alias("school_name")).distinct()
    unified = names.select(F.col("school_name").alias("_name"), "unified_name")
    placed = demographics.join(unified, blank_to_null("school_id") == F.col("_name"), "left")
    return schools, placed.withColumn("school_id", F.coalesce("unified_name", "school_id")).select(*demographics.columns)

"""Checks of what a vendor sent: contradicting scores, missing ids, unreadable values, changed layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_prefix, is_real_date, lenient_double, lenient_long, strip_unicode
from ..layout import DATE_COLUMNS, FEED_COLUMNS, GENDER_COLUMN, GRADE_COLUMN, MONTH_COLUMNS, RACE_FLAG_COLUMNS
from ..sources import tsv
from .clean import clean_feed, cleaning_rule

REAL_MONTH = "\\A[0-9]{4}-(0[1-9]|1[0-2])\\z"
PLAIN_NO = ("0", "false", "f", "n", "no")


def _within(value: Column, low: int, high: int) -> Column:
    return F.when(value.between(low, high), value)


def reconciled_scores(feed: DataFrame) -> DataFrame:
    """Total and section scores of each feed row, filled from their components where missing.

    Values off their scale count as missing.  ``status`` is conflict,
    incomplete, repaired or complete.
    """
    typed = feed.select(
        "delivery_id", "line_no",
        lenient_long("latest_sat_total").alias("total"), lenient_long("latest_sat_ebrw").alias("ebrw"),
        lenient_long("latest_sat_math_section").alias("math"), lenient_long("latest_sat_reading").alias("reading"),
        lenient_long("latest_sat_writ_lang").alias("writing"), (lenient_double("latest_sat_math_test") * 2).alias("half_points"),
    )
    half_points = F.when(F.col("half_points") == F.floor("half_points"), F.col("half_points").cast("long"))
    given = typed.select(
        "delivery_id", "line_no",
        _within(F.col("total"), 400, 1600).alias("total"),
        _within(F.col("ebrw"), 200, 800).alias("ebrw"),
        _within(F.col("math"), 200, 800).alias("math"),
        (10 * (_within(F.col("reading"), 10, 40) + _within(F.col("writing"), 10, 40))).alias("tests_ebrw"),
        (10 * _within(half_points, 20, 80)).alias("tests_math"),
    )
    filled = given.withColumns({
        "ebrw_score": F.coalesce("ebrw", "tests_ebrw"), "math_section_score": F.coalesce("math", "tests_math"),
    }).withColumn("total_score", F.coalesce(F.col("total"), F.col("ebrw_score") + F.col("math_section_score")))
    broken = [F.col("ebrw_score") != F.col("tests_ebrw"), F.col("math_section_score") != F.col("tests_math"),
              F.col("total_score") != F.col("ebrw_score") + F.col("math_section_score")]
    conflict = F.coalesce(broken[0], F.lit(False)) | F.coalesce(broken[1], F.lit(False)) | F.coalesce(broken[2], F.lit(False))
    missing = F.col("total_score").isNull() | F.col("ebrw_score").isNull() | F.col("math_section_score").isNull()
    was_missing = F.col("total").isNull() | F.col("ebrw").isNull() | F.col("math").isNull()
    status = F.when(conflict, "conflict").when(missing, "incomplete").when(was_missing, "repaired").otherwise("complete")
    return filled.select("delivery_id", "line_no", "total_score", "ebrw_score", "math_section_score", status.alias("status"))


def _person(last: str, first: str, birth: Column) -> list[Column]:
    """Who a row is about: both names as compared, and the birth date, NULL unless it is a real one."""
    return [F.lower(strip_unicode(last)).alias("last"), F.lower(strip_unicode(first)).alias("first"),
            F.when(is_real_date(birth), F.try_to_date(birth, "yyyy-MM-dd")).alias("born")]


def people_of_rows(feed: DataFrame) -> DataFrame:
    """The vendor id (empty if missing), names and birth date of each feed row."""
    cleaned = clean_feed(feed.select("delivery_id", "line_no", "cb_id", "name_last", "name_first", "birth_date"))
    return cleaned.select("delivery_id", "line_no", strip_unicode("cb_id").alias("id"),
                          *_person("name_last", "name_first", date_prefix("birth_date")))


def recovered_ids(people: DataFrame, students: DataFrame) -> DataFrame:
    """For each row without vendor id, the ids known for a person of that name and birth date.

    ``people`` comes from :func:`people_of_rows`; it is read twice, so write it first.
    """
    complete = (F.col("last") != "") & (F.col("first") != "") & F.col("born").isNotNull()
    prior = students.select(strip_unicode("cb_id").alias("id"), *_person("last_name", "first_name", F.col("birth_date")))
    named = people.select("id", "last", "first", "born").unionByName(prior).where((F.col("id") != "") & complete).distinct()
    known = named.groupBy("last", "first", "born").agg(F.count("id").alias("_ids"), F.min("id").alias("_id"))
    found = people.where("id = ''").join(known, ["last", "first", "born"], "left")
    ids = F.coalesce("_ids", F.lit(0).cast("long"))
    status = F.when(~complete, "no_key").when(ids == 0, "unknown").when(ids == 1, "matched").otherwise("ambiguous")
    return found.select("delivery_id", "line_no", status.alias("status"), ids.alias("candidates"),
                        F.when(ids == 1, F.col("_id")).alias("cb_id"))


def _is_lost(column: str) -> Column:
    """Whether cleaning discards or cannot read the stripped text of a column."""
    text = F.col(column)
    cleaned = cleaning_rule(column)(text, stripped=True)
    if column in RACE_FLAG_COLUMNS:
        lost = (cleaned == "0") & ~F.lower(text).isin(*PLAIN_NO)
    elif column in DATE_COLUMNS:
        lost = ~is_real_date(date_prefix(cleaned))
    elif column in MONTH_COLUMNS:
        lost = ~date_prefix(cleaned).rlike(REAL_MONTH)
    else:
        lost = cleaned == ""
    blank = ("", "--", "NA", "N/A") if column == GRADE_COLUMN else ("", "--")
    return ~text.isin(*blank) & lost


def cleaning_losses(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Values that cleaning loses, by field: how many rows and deliveries have them, and since when."""
    columns = [GENDER_COLUMN, GRADE_COLUMN, *RACE_FLAG_COLUMNS, *DATE_COLUMNS, *MONTH_COLUMNS]
    stripped = feed.select("delivery_id", *[strip_unicode(c).alias(c) for c in columns])
    lost = [F.when(_is_lost(c), F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value"))) for c in columns]
    per_delivery = (
        stripped.select("delivery_id", F.inline(F.array_compact(F.array(*lost))))
        .groupBy("field", "raw_value", "delivery_id").agg(F.count(F.lit(1)).alias("n"))
    )
    landed = per_delivery.join(deliveries.select("delivery_id", "landed_at"), "delivery_id", "left")
    return landed.groupBy("field", "raw_value").agg(
        F.sum("n").alias("row_count"), F.count("delivery_id").alias("delivery_count"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def _last_position(header: str, name: Column) -> Column:
    """The position, from 1, at which a header names a column last; NULL where it does not."""
    from_end = F.array_position(F.reverse(header), name)
    return F.when(from_end > 0, F.size(header) + 1 - from_end).cast("int")


def layout_drift(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each raw file's columns against those of the file that landed before it.

    The first file is compared with the standard feed columns.  The window
    that finds the previous file runs over one header per file.
    """
    landing = Window.orderBy(F.col("landed_at").asc_nulls_first(), "delivery_id")
    files = tsv.headers(lines).select("delivery_id", F.transform("header", F.lower).alias("now"))
    standard = F.array(*[F.lit(name) for name in FEED_COLUMNS])
    compared = files.join(deliveries.select("delivery_id", "landed_at"), "delivery_id", "left").select(
        "delivery_id", "now", F.coalesce(F.lag("now").over(landing), standard).alias("before"))
    columns = compared.select(
        "*", F.explode(F.array_distinct(F.concat("now", "before"))).alias("column_name")
    ).select("delivery_id", "column_name", _last_position("now", F.col("column_name")).alias("position"),
             _last_position("before", F.col("column_name")).alias("previous_position"))
    parsed = tsv.split_lines(lines).where("field_count <= header_count")
    filled = (
        parsed.select("delivery_id", F.posexplode("fields").alias("at", "value")).where(strip_unicode("value") != "")
        .groupBy("delivery_id", (F.col("at") + 1).alias("position")).agg(F.count(F.lit(1)).alias("filled"))
    )
    change = (
        F.when(F.col("previous_position").isNull(), "added").when(F.col("position").isNull(), "dropped")
        .when(F.col("position") != F.col("previous_position"), "moved").otherwise("same")
    )
    return columns.join(filled, ["delivery_id", "position"], "left").select(
        "delivery_id", "column_name", "position", "previous_position", change.alias("change"),
        F.coalesce("filled", F.lit(0).cast("long")).alias("filled_rows"))

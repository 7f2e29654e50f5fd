"""Jobs over a folder of tables: one function per report, check or load.

Each job takes a Spark session and the folder holding the feed and core
tables as ``<name>.parquet`` and returns a DataFrame.  Jobs that write (a
nightly load, a file export) put their output in a new folder under the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import blank_to_null, date_prefix, race_label
from .layout import CLEANED_COLUMNS, FEED_COLUMNS, RACE_FLAG_COLUMNS, SCORE_FIELDS
from .operators import attempts, feed_checks, groups, publication
from .operators import clean as cleaning
from .operators import load as loading
from .operators import reports, school_names, typed
from .operators.relational import next_id, spread, top_one
from .plans import files, nightly
from .plans.checks import any_key_matches as _any_key_matches
from .plans.checks import delivery_guard as _delivery_guard
from .plans.checks import late_rows_by_delivery as _late_rows_by_delivery
from .plans.checks import orphan_check as _orphan_check
from .plans.checks import replaced_score_rows as _replaced_score_rows
from .plans.checks import resend_report as _resend_report
from .plans.checks import shared_vendor_ids as _shared_vendor_ids
from .session import new_scratch_dir
from .sources import tsv
from .sources.store import TableStore
from .sources.tables import read_core_tables, read_table, staged_feed, stored

IDS = ("delivery_id", "line_no")


def _written(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to a new scratch folder and read back."""
    return stored(rows, new_scratch_dir(spark, purpose))


# -- cleaning ---------------------------------------------------------------
def _raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sat_feed")


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_feed(spread(_raw_feed(spark, folder).select(*IDS, *FEED_COLUMNS)))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """birth_date and latest_sat_date of every feed row, normalized to YYYY-MM-DD."""
    return cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, "birth_date", "latest_sat_date"))


def normalize_months(spark: SparkSession, folder: str) -> DataFrame:
    """grad_date of every feed row, normalized to YYYY-MM."""
    return cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, "grad_date"))


def normalize_genders(spark: SparkSession, folder: str) -> DataFrame:
    """gender of every feed row as M, F or ''."""
    return cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, "gender"))


def normalize_race_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven race flags of every feed row as '1' or '0'."""
    return cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, *RACE_FLAG_COLUMNS))


def normalize_grades(spark: SparkSession, folder: str) -> DataFrame:
    """latest_sat_grade of every feed row recoded to 11, 12, 13 or ''."""
    return cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, "latest_sat_grade"))


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the staged feed, write it, and return it in long form (one row per field)."""
    out = new_scratch_dir(spark, "clean-feed")
    _cleaned(spark, folder).write.parquet(out)
    return cleaning.to_long(spark.read.parquet(out), IDS)


def reclean_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned values a second pass would change (the reason a feed is cleaned only once)."""
    once = cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, *CLEANED_COLUMNS))
    return cleaning.reclean_changes(_written(spark, once, "clean-once"))


# -- typing -----------------------------------------------------------------
def coerce_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    return typed.text_fields(_cleaned(spark, folder))


def coerce_flags(spark: SparkSession, folder: str) -> DataFrame:
    return typed.flag_fields(_cleaned(spark, folder))


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return typed.number_fields(_cleaned(spark, folder))


def date_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return typed.date_fields(_cleaned(spark, folder))


def decode_race(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored demographics row's race code and its report label."""
    demo = read_table(spark, folder, "sat_demographics")
    return demo.select("student_id", "aggregate_race_ethnicity", race_label("aggregate_race_ethnicity").alias("race_ethnicity"))


def attempt_rows(spark: SparkSession, folder: str) -> DataFrame:
    return typed.attempt_rows(_cleaned(spark, folder))


# -- the staged feed and matching ---------------------------------------------
def _staged(spark: SparkSession, folder: str, *parts: str) -> DataFrame:
    """Every row of sat_feed cleaned once, written as staging, and typed as one staged feed in landing order.

    ``parts`` names the structs of typed values that the job reads; feed
    columns behind neither these nor the keys are not cleaned and written.
    """
    feed = staged_feed(spark, folder).select(*IDS, "feed_order", *typed.staged_columns(parts))
    return nightly.write_staged_feed(spark, cleaning.clean_feed(feed), new_scratch_dir(spark, "staging"), parts)


def _feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The typed vendor id, school code and school name of each feed row; cleaning leaves these three as they are."""
    return _raw_feed(spark, folder).select(
        typed.vendor_id().alias("c"), typed.school_code().alias("a"), blank_to_null("ai_name").alias("school_name"))


def dedupe_feed_students(spark: SparkSession, folder: str) -> DataFrame:
    return loading.feed_students(_staged(spark, folder)).withColumnRenamed("student_id", "student_code")


def latest_feed_row_per_student(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged(spark, folder).where(F.col("c").isNotNull())
    latest = top_one(staged, ["c"], [F.col("latest_key").desc()])
    return latest.select(F.col("c").alias("cb_id"), "delivery_id", "line_no", F.col("latest_key.date").alias("assessment_date"))


def any_key_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _any_key_matches(read_table(spark, folder, "sat_student"), _feed_keys(spark, folder))


def surviving_students(spark: SparkSession, folder: str) -> DataFrame:
    return loading.surviving_students(read_table(spark, folder, "sat_student"), _feed_keys(spark, folder), "either_key")


def replaced_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced_score_rows(
        read_table(spark, folder, "sat_scores"), read_table(spark, folder, "sat_student"), _feed_keys(spark, folder)
    )


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows that landed over 90 days after their test date, and which became a latest attempt.

    Only the vendor id and test date are cleaned and typed, with the same rules
    as the staged feed, so the scan reads three columns.
    """
    cleaned = cleaning.clean_feed(_raw_feed(spark, folder).select("delivery_id", "cb_id", "latest_sat_date"))
    keyed = cleaned.select(
        "delivery_id", typed.vendor_id().alias("c"),
        F.struct(date_prefix("latest_sat_date").alias("date")).alias("latest_key"),
    )
    return _late_rows_by_delivery(keyed, read_table(spark, folder, "feed_deliveries"))


def resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per resent file: rows kept, added and removed against the previous delivery of the same name."""
    return _resend_report(read_table(spark, folder, "feed_deliveries"), _raw_feed(spark, folder))


def reconcile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed row's total and section scores, filled where possible; contradictions also go to their own table."""
    checked = _written(spark, feed_checks.reconciled_scores(_raw_feed(spark, folder)), "reconciled-scores")
    _written(spark, checked.where("status = 'conflict'"), "score-conflicts")
    return checked


def recover_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids for feed rows that lack one, found by name and birth date."""
    people = _written(spark, feed_checks.people_of_rows(_raw_feed(spark, folder)), "people")
    return feed_checks.recovered_ids(people, read_table(spark, folder, "sat_student"))


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor codes and dates that cleaning discards or cannot read."""
    return feed_checks.cleaning_losses(_raw_feed(spark, folder), read_table(spark, folder, "feed_deliveries"))


def unify_schools(spark: SparkSession, folder: str) -> DataFrame:
    """One name for each school; the schools and demographics tables are written anew under these names."""
    names = _written(spark, school_names.unified_schools(_raw_feed(spark, folder), read_table(spark, folder, "sat_schools")), "school-names")
    schools, demographics = school_names.with_unified_names(names, read_table(spark, folder, "sat_demographics"))
    out = new_scratch_dir(spark, "unified-schools")
    schools.write.parquet(f"{out}/sat_schools.parquet")
    demographics.write.parquet(f"{out}/sat_demographics.parquet")
    return names


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each raw vendor file that are new, gone or moved since the previous file."""
    return feed_checks.layout_drift(read_table(spark, folder, "feed_lines"), read_table(spark, folder, "feed_deliveries"))


def merge_attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    """All attempts ever delivered or stored, each once, so that no delivery erases earlier ones."""
    sources = [source for _, source, _ in SCORE_FIELDS]
    cleaned = _written(spark, cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, "cb_id", *sources)), "attempt-rows")
    values = [typed.typed_value(rule, source).alias(name) for name, source, rule in SCORE_FIELDS]
    landed = read_table(spark, folder, "feed_deliveries").select("delivery_id", "landed_at")
    fed = cleaned.where(typed.is_attempt()).select(*IDS, typed.vendor_id().alias("cb_id"), *values).join(landed, "delivery_id", "left")
    return attempts.merged_attempts(fed, read_table(spark, folder, "sat_student"), read_table(spark, folder, "sat_scores"))


def student_group_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every student's school, cohort, gender and race as dated versions."""
    columns = ("cb_id", "ai_code", "cohort_year", "gender", "derived_aggregate_race_eth", "latest_sat_date")
    cleaned = cleaning.clean_feed(_raw_feed(spark, folder).select(*IDS, *columns))
    return groups.student_group_history(cleaned, read_table(spark, folder, "feed_deliveries"))


# -- table loads (not written) ----------------------------------------------------
def _student_load(spark: SparkSession, folder: str, matching: str, *parts: str):
    prior = read_core_tables(spark, folder)
    staged = _staged(spark, folder, *parts)
    load = loading.load_students(prior["sat_student"], staged, next_id(prior["sat_student"], "sat_student_id"), matching)
    return prior, staged, load


def load_schools(spark: SparkSession, folder: str) -> DataFrame:
    return loading.load_schools(read_table(spark, folder, "sat_schools"), _feed_keys(spark, folder))


def load_students(spark: SparkSession, folder: str) -> DataFrame:
    return _student_load(spark, folder, "vendor_id")[2].students


def load_students_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _student_load(spark, folder, "either_key")[2].students


def _demographics(spark: SparkSession, folder: str, matching: str) -> DataFrame:
    prior, staged, load = _student_load(spark, folder, matching, "demo")
    demo = loading.load_demographics(prior["sat_demographics"], staged, load, matching)
    return loading.with_student_keys(demo, load.students)


def load_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return _demographics(spark, folder, "vendor_id")


def load_demographics_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _demographics(spark, folder, "either_key")


def _scores(spark: SparkSession, folder: str, matching: str) -> DataFrame:
    prior, staged, load = _student_load(spark, folder, matching, "score")
    scores = loading.load_scores(prior["sat_scores"], staged, load, next_id(prior["sat_scores"], "sat_score_id"))
    return loading.with_student_keys(scores, load.students)


def load_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder, "vendor_id")


def load_scores_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder, "either_key")


# -- table checks -------------------------------------------------------------
def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return nightly.load_summary(read_core_tables(spark, folder))


def orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    return _orphan_check(read_core_tables(spark, folder))


def shared_vendor_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _shared_vendor_ids(read_table(spark, folder, "sat_student"))


def unreported_students(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unreported_students(read_table(spark, folder, "sat_student"), read_table(spark, folder, "sat_scores"))


def delivery_guard(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery_guard(
        read_table(spark, folder, "feed_deliveries"), read_table(spark, folder, "sat_feed"),
        read_table(spark, folder, "feed_lines"),
    )


# -- reports --------------------------------------------------------------------
def _profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reports.student_profile(
        tables["sat_student"], tables["sat_demographics"], tables["sat_schools"], tables["sat_scores"]
    )


def student_latest_score(spark: SparkSession, folder: str) -> DataFrame:
    t = read_core_tables(spark, folder)
    return reports.student_latest_score(t["sat_student"], t["sat_scores"])


def student_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(read_core_tables(spark, folder))


def school_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.school_performance(_profile(read_core_tables(spark, folder)))


def race_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.race_performance(_profile(read_core_tables(spark, folder)))


def gender_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gender_performance(_profile(read_core_tables(spark, folder)))


def school_equity_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.school_equity_gap(_profile(read_core_tables(spark, folder)))


def score_history_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt of every student in order, with the change from the previous attempt."""
    return reports.score_history(read_table(spark, folder, "sat_student"), read_table(spark, folder, "sat_scores"))


def cohort_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's cohort scorecard beside its previous cohort's."""
    return reports.cohort_trend(_profile(read_core_tables(spark, folder)))


def school_skill_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's mean subscores against those of students everywhere with the same totals."""
    return reports.school_skill_profile(_profile(read_core_tables(spark, folder)))


def publishable_equity_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The equity gap report without groups that are too small to publish, or that would reveal them."""
    return publication.publishable_equity_gap(school_equity_gap(spark, folder))


def research_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Student-level scores for researchers, with no trait combination shared by fewer than ten students."""
    return groups.research_extract(_profile(read_core_tables(spark, folder)))


def superscores(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's best total, superscore and its percentile in the cohort."""
    t = read_core_tables(spark, folder)
    return attempts.superscores(t["sat_student"], t["sat_demographics"], t["sat_scores"])


def retake_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's next total as forecast before every retake, the one to come included."""
    return attempts.retake_forecast(read_table(spark, folder, "sat_student"), read_table(spark, folder, "sat_scores"))


def school_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's retest totals against those expected from the same students' previous totals."""
    t = read_core_tables(spark, folder)
    return attempts.school_growth(t["sat_student"], t["sat_demographics"], t["sat_schools"], t["sat_scores"])


def refresh_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the six SQL report views and count their rows.

    They read the newest version that loads have published in the folder, or its own tables before the first load.
    """
    reports.register_report_views(spark, TableStore(spark, folder, base=folder).tables())
    return reports.view_row_counts(spark)


# -- nightly loads (written) ----------------------------------------------------
def run_nightly(spark: SparkSession, folder: str, matching: str) -> nightly.LoadResult:
    """Load all of sat_feed onto the folder's core tables as one new published version."""
    store = TableStore(spark, new_scratch_dir(spark, "store"), base=folder)
    return nightly.nightly_load(spark, store, staged_feed(spark, folder), matching)


def nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    return run_nightly(spark, folder, "vendor_id").summary()


def nightly_load_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    return run_nightly(spark, folder, "either_key").summary()


def post_load_school_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.school_performance(_profile(run_nightly(spark, folder, "vendor_id").tables))


def post_load_equity_gap_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.school_equity_gap(_profile(run_nightly(spark, folder, "either_key").tables))


def reload_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same feed twice; the second load should change nothing but generated ids."""
    store = TableStore(spark, new_scratch_dir(spark, "store"), base=folder)
    feed = staged_feed(spark, folder)
    first = nightly.nightly_load(spark, store, feed, "vendor_id")
    second = nightly.nightly_load(spark, store, feed, "vendor_id")
    return nightly.compare_versions(first.tables, second.tables)


# -- raw files --------------------------------------------------------------------
def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tab-separated deliveries parsed by header name, one row per line and feed column."""
    return files.parsed_long(read_table(spark, folder, "feed_lines"))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose field count differs from their header's, written to their own table."""
    return files.write_quarantine(tsv.split_lines(read_table(spark, folder, "feed_lines")), new_scratch_dir(spark, "quarantine"))


def clean_feed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each raw delivery file and write one cleaned file per accepted delivery."""
    return files.clean_delivery_files(read_table(spark, folder, "feed_lines"), new_scratch_dir(spark, "cleaned-files"))


def feed_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned staged feed as tab-separated files and read them back."""
    return files.tsv_roundtrip(spark, _cleaned(spark, folder), new_scratch_dir(spark, "tsv-roundtrip"))

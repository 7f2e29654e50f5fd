"""Reference SQL by query name, for DuckDB over the same tables.

Each statement is written independently of the DataFrame code it checks;
tests run both and compare.  Queries whose result SQL cannot state (loads
with generated ids, streams, file round trips) have no entry.
"""

from __future__ import annotations
from .plans import check_sql


def reference_sql() -> dict[str, str]:
    return {
        "load_summary": check_sql.LOAD_SUMMARY_SQL,
        "orphan_check": check_sql.ORPHAN_CHECK_SQL,
        "shared_vendor_ids": check_sql.SHARED_VENDOR_IDS_SQL,
        "surviving_students": check_sql.SURVIVING_STUDENTS_SQL,
        "any_key_matches": check_sql.ANY_KEY_MATCHES_SQL,
        "replaced_score_rows": check_sql.REPLACED_SCORE_ROWS_SQL,
        "load_schools": check_sql.LOAD_SCHOOLS_SQL,
        "delivery_guard": check_sql.DELIVERY_GUARD_SQL,
        "resend_report": check_sql.RESEND_REPORT_SQL,
        "unify_schools": check_sql.UNIFY_SCHOOLS_SQL,
        "normalize_genders": check_sql.NORMALIZE_GENDERS_SQL,
    }

"""Column layout of the vendor feed and the four core tables.

The vendor delivers 61 columns per test attempt.  Feed column names are kept
in lower case inside DataFrames; raw files carry them in upper case.  The
mappings below say which feed column fills which core-table column and with
which typing rule, so loaders and cleaners are driven by data, not by code.
"""

from __future__ import annotations

# The 61 vendor feed columns, in the vendor's standard order.
FEED_COLUMNS: tuple[str, ...] = (
    "ai_code", "ai_name", "cohort_year", "district_name", "name_last", "name_first",
    "name_mi", "gender", "race_eth_cuban", "race_eth_mexican", "race_eth_puertorican",
    "race_eth_hisp_lat", "race_eth_non_hisp_lat", "race_eth_indian_alaskan",
    "race_eth_asian", "race_eth_africanamerican", "race_eth_hawaiian_pi",
    "race_eth_white", "race_eth_other", "derived_aggregate_race_eth", "birth_date",
    "cb_id", "secondary_id", "address_line1", "address_line2", "address_city",
    "address_state", "address_zip", "address_county", "address_country",
    "address_province", "foreign_address", "phone", "email", "homeschool",
    "student_search_service", "grad_date", "saa", "latest_registration_num",
    "latest_make_up", "latest_sat_date", "latest_sat_grade", "latest_sat_revised",
    "latest_sat_total", "latest_sat_ebrw", "latest_sat_math_section",
    "latest_sat_reading", "latest_sat_writ_lang", "latest_sat_math_test",
    "latest_sat_sci_cross", "latest_sat_hist_socst_cross", "latest_sat_words_context",
    "latest_sat_comm_evidence", "latest_sat_expr_ideas", "latest_sat_eng_convent",
    "latest_sat_heart_algebra", "latest_sat_adv_math", "latest_sat_probslv_data",
    "latest_sat_essay_reading", "latest_sat_essay_analysis", "latest_sat_essay_writing",
)

# The eleven yes/no race and ethnicity flags of the feed, in feed order.
RACE_FLAG_COLUMNS: tuple[str, ...] = (
    "race_eth_cuban", "race_eth_mexican", "race_eth_puertorican", "race_eth_hisp_lat",
    "race_eth_non_hisp_lat", "race_eth_indian_alaskan", "race_eth_asian",
    "race_eth_africanamerican", "race_eth_hawaiian_pi", "race_eth_white", "race_eth_other",
)

# Which normalizer the cleaner applies to which feed column.
DATE_COLUMNS: tuple[str, ...] = ("birth_date", "latest_sat_date")
MONTH_COLUMNS: tuple[str, ...] = ("grad_date",)
GENDER_COLUMN = "gender"
GRADE_COLUMN = "latest_sat_grade"
CLEANED_COLUMNS: tuple[str, ...] = (
    ("birth_date", "latest_sat_date", "grad_date", "gender")
    + RACE_FLAG_COLUMNS
    + ("latest_sat_grade",)
)

# Typing rules used by the loader:
#   text  - spaces trimmed, blank to NULL          (string)
#   flag  - three-state yes/no                     (int)
#   int   - lenient numeric prefix, truncated      (bigint)
#   real  - lenient numeric prefix                 (double)
#   date  - first ten characters, unchecked        (string)
#   school - trimmed name, 'Unknown' when blank    (string)

# sat_demographics columns after student_id, in table order: (column, feed column, rule).
DEMOGRAPHICS_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("gender", "gender", "text"),
    ("school_id", "ai_name", "school"),
    ("cohort_year", "cohort_year", "int"),
    ("homeschooled", "homeschool", "flag"),
    ("student_search_service", "student_search_service", "flag"),
    ("saa", "saa", "flag"),
    ("graduation_date", "grad_date", "date"),
    ("phone", "phone", "text"),
    ("email", "email", "text"),
    ("cuban", "race_eth_cuban", "flag"),
    ("mexican", "race_eth_mexican", "flag"),
    ("puerto_rican", "race_eth_puertorican", "flag"),
    ("hispanic_latino", "race_eth_hisp_lat", "flag"),
    ("non_hispanic_latino", "race_eth_non_hisp_lat", "flag"),
    ("american_indian_alaskan", "race_eth_indian_alaskan", "flag"),
    ("asian", "race_eth_asian", "flag"),
    ("african_american", "race_eth_africanamerican", "flag"),
    ("hawaiian_pacific_islander", "race_eth_hawaiian_pi", "flag"),
    ("white", "race_eth_white", "flag"),
    ("other", "race_eth_other", "flag"),
    ("aggregate_race_ethnicity", "derived_aggregate_race_eth", "text"),
    ("street_line1", "address_line1", "text"),
    ("street_line2", "address_line2", "text"),
    ("city", "address_city", "text"),
    ("state", "address_state", "text"),
    ("zip", "address_zip", "text"),
    ("county_fips", "address_county", "text"),
    ("country_code", "address_country", "text"),
    ("province", "address_province", "text"),
    ("is_foreign", "foreign_address", "flag"),
)

# sat_scores columns after sat_score_id and student_id, in table order.
SCORE_ATTRIBUTE_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("registration_number", "latest_registration_num", "text"),
    ("assessment_date", "latest_sat_date", "date"),
    ("is_makeup", "latest_make_up", "flag"),
    ("grade_level", "latest_sat_grade", "text"),
    ("is_revised", "latest_sat_revised", "flag"),
)
SCORE_MEASURE_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("total_score", "latest_sat_total", "int"),
    ("ebrw_score", "latest_sat_ebrw", "int"),
    ("math_section_score", "latest_sat_math_section", "int"),
    ("reading_test_score", "latest_sat_reading", "int"),
    ("writing_language_score", "latest_sat_writ_lang", "int"),
    ("math_test_score", "latest_sat_math_test", "real"),
    ("science_cross_score", "latest_sat_sci_cross", "int"),
    ("history_socstudies_cross_score", "latest_sat_hist_socst_cross", "int"),
    ("words_context_subscore", "latest_sat_words_context", "int"),
    ("command_evidence_subscore", "latest_sat_comm_evidence", "int"),
    ("expression_ideas_subscore", "latest_sat_expr_ideas", "int"),
    ("english_conventions_subscore", "latest_sat_eng_convent", "int"),
    ("heart_algebra_subscore", "latest_sat_heart_algebra", "int"),
    ("advanced_math_subscore", "latest_sat_adv_math", "int"),
    ("problem_solving_data_subscore", "latest_sat_probslv_data", "int"),
    ("essay_reading_subscore", "latest_sat_essay_reading", "int"),
    ("essay_analysis_subscore", "latest_sat_essay_analysis", "int"),
    ("essay_writing_subscore", "latest_sat_essay_writing", "int"),
)
SCORE_FIELDS = SCORE_ATTRIBUTE_FIELDS + SCORE_MEASURE_FIELDS

# Feed flag columns typed as three-state integers, with their typed names.
FLAG_FIELDS: tuple[tuple[str, str], ...] = tuple(
    (name, src) for name, src, rule in DEMOGRAPHICS_FIELDS + SCORE_ATTRIBUTE_FIELDS if rule == "flag"
)

STUDENT_COLUMNS: tuple[str, ...] = (
    "sat_student_id", "cb_id", "student_id", "last_name", "first_name", "middle_initial", "birth_date",
)
DEMOGRAPHICS_COLUMNS: tuple[str, ...] = ("student_id",) + tuple(f[0] for f in DEMOGRAPHICS_FIELDS)
SCORE_COLUMNS: tuple[str, ...] = ("sat_score_id", "student_id") + tuple(f[0] for f in SCORE_FIELDS)
SCHOOL_COLUMNS: tuple[str, ...] = ("sat_school_id", "school_name")
MEASURE_COLUMNS: tuple[str, ...] = tuple(f[0] for f in SCORE_MEASURE_FIELDS)

CORE_TABLES: tuple[str, ...] = ("sat_student", "sat_demographics", "sat_scores", "sat_schools")

# Report labels of the aggregate race and ethnicity codes; other codes are 'Unknown'.
RACE_LABELS: tuple[tuple[int, str], ...] = (
    (0, "No Response"),
    (1, "American Indian/Alaska Native"),
    (2, "Asian"),
    (3, "Black/African American"),
    (4, "Hispanic/Latino"),
    (8, "Native Hawaiian/Other Pacific Islander"),
    (9, "White"),
    (10, "Other"),
    (12, "Two or more races"),
)
UNKNOWN_RACE_LABEL = "Unknown"
UNKNOWN_SCHOOL = "Unknown"

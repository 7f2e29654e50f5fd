"""Comparing table versions and cleaning passes; all rows are made up for the tests."""

from scoreloom.layout import CLEANED_COLUMNS
from scoreloom.operators.clean import reclean_changes
from scoreloom.plans.nightly import compare_versions
from scoreloom.sources.tables import core_schemas


def _tables(spark, first_id, totals):
    """One student with an attempt per total."""
    schemas = core_schemas()
    n_scores = len(schemas["sat_scores"].split(","))
    n_demo = len(schemas["sat_demographics"].split(","))
    scores = [(first_id + i, first_id, *[None] * 5, t, *[None] * (n_scores - 8)) for i, t in enumerate(totals)]
    return {
        "sat_student": spark.createDataFrame([(first_id, "c", "a", "Oda", "Mia", None, None)], schemas["sat_student"]),
        "sat_demographics": spark.createDataFrame([(first_id, *[None] * (n_demo - 1))], schemas["sat_demographics"]),
        "sat_scores": spark.createDataFrame(scores, schemas["sat_scores"]),
        "sat_schools": spark.createDataFrame([], schemas["sat_schools"]),
    }


def test_versions_agree_up_to_ids_and_count_repeated_rows(spark):
    before = _tables(spark, 1, [900, 900, 1000])
    same = {r["label"]: tuple(r)[1:] for r in compare_versions(before, _tables(spark, 50, [1000, 900, 900])).collect()}
    assert same == {"Students": (1, 1, True), "Demographics": (1, 1, True), "Scores": (3, 3, True), "Schools": (0, 0, True)}
    other = {r["label"]: tuple(r)[1:] for r in compare_versions(before, _tables(spark, 50, [1000, 1000, 900])).collect()}
    assert other["Scores"] == (3, 3, False)


def test_second_cleaning_pass_changes_flags_and_grades(spark):
    schema = "delivery_id long, line_no long, " + ", ".join(f"{c} string" for c in CLEANED_COLUMNS)
    clean = {"gender": "F", "latest_sat_grade": "11", "race_eth_white": "1", "race_eth_asian": "0", "birth_date": "2004-05-01"}
    row = (1, 2, *[clean.get(c, "0" if c.startswith("race") else "") for c in CLEANED_COLUMNS])
    got = {tuple(r) for r in reclean_changes(spark.createDataFrame([row], schema)).collect()}
    assert got == {(1, 2, "latest_sat_grade", "11", ""), (1, 2, "race_eth_white", "1", "0")}

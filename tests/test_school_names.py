"""Unifying school names; all schools are made up for the tests."""

from scoreloom.operators.school_names import unified_schools, with_unified_names


def test_spellings_and_renamings_are_one_school(spark):
    fed = [("Ash High", "1")] * 3 + [("ASH HIGH", "1"), (" Ash Academy ", "1"), ("Elm", "2"), ("Elm", "2"), ("Elm", "1")]
    fed += [("Oak", None), ("oak", " "), ("Fir", ""), (None, "1"), (" ", "2")]
    schools = spark.createDataFrame([("Closed", "Closed"), ("Ash Academy", "Ash Academy"), ("OAK", "OAK")], "sat_school_id string, school_name string")
    names = unified_schools(spark.createDataFrame(fed, "ai_name string, ai_code string"), schools).cache()
    assert {tuple(r) for r in names.collect()} == {
        ("Ash High", 3, "1", "Ash High"), ("ASH HIGH", 1, "1", "Ash High"), ("Ash Academy", 1, "1", "Ash High"), ("Elm", 3, "2", "Elm"),
        ("Oak", 1, None, "Oak"), ("oak", 1, None, "Oak"), ("OAK", 0, None, "Oak"), ("Fir", 1, None, "Fir"), ("Closed", 0, None, "Closed")}
    demographics = spark.createDataFrame([(1, "Ash Academy"), (2, None), (3, "OAK"), (4, "Elsewhere")], "student_id long, school_id string")
    kept, placed = with_unified_names(names, demographics)
    assert sorted(r.sat_school_id for r in kept.collect()) == ["Ash High", "Closed", "Elm", "Fir", "Oak"]
    assert {tuple(r) for r in placed.collect()} == {(1, "Ash High"), (2, None), (3, "Oak"), (4, "Elsewhere")}

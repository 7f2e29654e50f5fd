"""Generated ids stay unique when the feed repeats lines and vendor ids are shared."""

import pytest
from pyspark.sql import functions as F

from scoreloom import jobs


@pytest.mark.parametrize("matching", ["vendor_id", "either_key"])
def test_generated_ids_are_unique_after_a_load(spark, data_root, matching):
    # The odd tables repeat feed lines and give one vendor id to several students.
    tables = jobs.run_nightly(spark, f"{data_root}/odd", matching).tables
    for name, key in (("sat_scores", "sat_score_id"), ("sat_student", "sat_student_id")):
        row = tables[name].agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d")).first()
        assert row["n"] == row["d"], f"{name}.{key} repeats"

"""A load of one table stages every row, but only the feed columns behind it.  The rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from scoreloom import jobs
from scoreloom.sources.tables import empty_core_tables

from .test_scenario import ROWS, feed


@pytest.mark.parametrize("name, rows, needed, unused", [
    ("load_students_reference_keys", 7, "name_last", {"email", "race_eth_white", "latest_sat_ebrw"}),
    ("load_demographics", 7, "race_eth_white", {"latest_sat_ebrw"}),
    ("load_scores", 9, "latest_sat_ebrw", {"email", "race_eth_white"}),
])
def test_only_the_columns_of_the_loaded_table_are_staged(spark, tmp_path, name, rows, needed, unused):
    tables = empty_core_tables(spark) | {
        "sat_feed": feed(spark, ROWS).drop("feed_order"),
        "feed_deliveries": spark.range(1, 2).select(F.col("id").alias("delivery_id"), F.current_timestamp().alias("landed_at"))}
    for table, df in tables.items():
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    loaded = getattr(jobs, name)(spark, str(tmp_path))
    assert loaded.count() == rows
    staged = spark.read.parquet(*[file for file in loaded.inputFiles() if "/staging-" in file])
    assert staged.count() == len(ROWS)
    assert needed in staged.columns and not unused & set(staged.columns)

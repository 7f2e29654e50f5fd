"""The report views follow the loads published in a folder."""

from datetime import datetime

from scoreloom import jobs
from scoreloom.layout import FEED_COLUMNS
from scoreloom.operators import reports
from scoreloom.plans.nightly import nightly_load
from scoreloom.sources.store import TableStore
from scoreloom.sources.tables import empty_core_tables, with_feed_order


def test_views_read_the_newest_version(spark, tmp_path):
    folder = str(tmp_path)
    for name, table in empty_core_tables(spark).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    before = {r.view_name: r.row_count for r in jobs.refresh_report_views(spark, folder).collect()}
    assert set(before.values()) == {0}

    row = {"cb_id": "1", "ai_code": "00123", "ai_name": "Oak", "latest_sat_total": "1200"}  # made up for the test
    feed = spark.createDataFrame([(1, 2, *map(row.get, FEED_COLUMNS))],
                                 "delivery_id long, line_no long, " + ", ".join(f"{name} string" for name in FEED_COLUMNS))
    landed = spark.createDataFrame([(1, datetime(2024, 6, 1))], "delivery_id long, landed_at timestamp")
    nightly_load(spark, TableStore(spark, folder, base=folder), with_feed_order(feed, landed))
    after = {r.view_name: r.row_count for r in jobs.refresh_report_views(spark, folder).collect()}
    assert set(after) == set(before) and set(after.values()) == {1}


def test_tables_by_student_are_never_sent_whole(spark):
    tables = empty_core_tables(spark)
    profile = reports.student_profile(*(tables[name] for name in ("sat_student", "sat_demographics", "sat_schools", "sat_scores")))
    latest = reports.student_latest_score(tables["sat_student"], tables["sat_scores"])
    for report, joins in ((profile, 2), (latest, 1)):
        assert report._jdf.queryExecution().optimizedPlan().toString().count("strategy=merge") == joins

"""Resent files compared with the earlier copy as multisets of records, on hand-built rows."""

import datetime as dt

from scoreloom.layout import FEED_COLUMNS
from scoreloom.plans.checks import resend_report

T = dt.datetime


def _feed(spark, rows):
    # rows: (delivery_id, line_no, cb_id, total); every other feed column is NULL
    full = []
    for delivery_id, line_no, cb_id, total in rows:
        values = {name: None for name in FEED_COLUMNS}
        values["cb_id"], values["latest_sat_total"] = cb_id, total
        full.append((delivery_id, line_no, *[values[name] for name in FEED_COLUMNS]))
    schema = "delivery_id long, line_no long, " + ", ".join(f"{name} string" for name in FEED_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_resend_counts_records_as_multisets(spark):
    deliveries = spark.createDataFrame([
        (1, "x.csv", T(2023, 1, 1)),
        (2, "y.csv", T(2023, 1, 2)),
        (3, "x.csv", T(2023, 1, 3)),   # resend of 1
        (4, "x.csv", T(2023, 1, 4)),   # resend of 3, with no rows
    ], "delivery_id long, file_name string, landed_at timestamp")
    feed = _feed(spark, [
        (1, 2, "a", "1000"), (1, 3, "a", "1000"), (1, 4, "b", None), (1, 5, "c", "1100"),
        (2, 2, "a", "1000"),
        (3, 2, "a", "1000"), (3, 3, "b", None), (3, 4, "c", "1150"), (3, 5, "d", "900"),
    ])
    got = {r["delivery_id"]: r.asDict() for r in resend_report(deliveries, feed).collect()}
    assert set(got) == {3, 4}
    three = got[3]
    assert three["previous_delivery_id"] == 1
    assert (three["rows"], three["previous_rows"], three["rows_same"]) == (4, 4, 2)
    assert (three["rows_added"], three["rows_removed"]) == (2, 2)
    four = got[4]
    assert four["previous_delivery_id"] == 3
    assert (four["rows"], four["previous_rows"], four["rows_same"], four["rows_added"], four["rows_removed"]) == (
        0, 4, 0, 0, 4)


def test_whole_records_are_not_shuffled(spark):
    deliveries = spark.createDataFrame([(1, "x.csv", T(2023, 1, 1)), (2, "x.csv", T(2023, 1, 2))],
                                       "delivery_id long, file_name string, landed_at timestamp")
    feed = _feed(spark, [(d, line, str(line), str(d * line % 3) * 500) for d in (1, 2) for line in range(2, 2002)])
    report = resend_report(deliveries, feed)
    assert report.collect()[0]["rows_same"] == 667
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("latest_sat_total" in line for line in grouped)


def test_null_and_empty_values_are_different_records(spark):
    deliveries = spark.createDataFrame([(1, "x.csv", T(2023, 1, 1)), (2, "x.csv", T(2023, 1, 2))],
                                       "delivery_id long, file_name string, landed_at timestamp")
    feed = _feed(spark, [(1, 2, "a", None), (1, 3, "b", "1"), (2, 2, "a", ""), (2, 3, "b", "1")])
    assert resend_report(deliveries, feed).collect()[0]["rows_same"] == 1

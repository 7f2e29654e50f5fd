"""Deliveries prepared together and published one by one give what nightly loads in turn give.

The rows are made up for the test: students that come back, change schools,
lack a vendor id or a school code, and a school that a later delivery names.
"""

import pytest
from scoreloom.plans import nightly
from scoreloom.sources.deliveries import stretches
from scoreloom.sources.store import TableStore
from scoreloom.sources.tables import empty_core_tables

from .test_scenario import RELOAD, ROWS, feed

TURNS = [
    ROWS + [(11, "100", "Alder", "2022", "F", "9", None, "2021-10-02", "900"), (12, None, "", "2022", "M", "9", None, "", "")],
    RELOAD + [(2, None, "", "2023", "M", "1", "h", "2022-03-12", "1000"), (3, None, "", "2022", "M", "9", None, "", "")],
    [(1, "200", "Unknown School", "2023", "F", "2", "d", "2022-05-07", "1310"), (2, "100", "Alder", "2022", "F", "9", None, "", ""),
     (3, "300", "Cedar", "2023", "F", "2", "b", "2022-05-07", "1250"), (3, "300", "Cedar", "2023", "F", "2", "b", "2022-05-07", "1250")],
]


def test_a_nightly_load_continues_after_deliveries(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), base=empty_core_tables(spark))
    batch = nightly.prepare_deliveries(store, feed(spark, ROWS), already_clean=True)[1]
    store.publish_delivery(store.new_version("delivery1"), 1, batch, "vendor_id")
    result = nightly.nightly_load(spark, store, feed(spark, RELOAD, 2), already_clean=True)
    assert [row.row_count for row in result.summary().collect()] == [7, 7, 8, 2]

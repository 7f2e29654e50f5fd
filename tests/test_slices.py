"""Tables stored in slices: a load rewrites only those of the students it names."""

import pytest

from scoreloom.operators.load import MATCHING_RULES
from scoreloom.plans import nightly
from scoreloom.sources.store import TableStore
from scoreloom.sources.tables import empty_core_tables, read_table, with_feed_order

from .test_scenario import RELOAD, ROWS, feed

BY_STUDENT = ("sat_student", "sat_demographics", "sat_scores")


def folders(path):
    return [str(p.relative_to(path)) for p in sorted(path.glob("versions/*/*"))]


def test_one_student_touches_one_slice(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), base=empty_core_tables(spark))
    first = nightly.nightly_load(spark, store, feed(spark, ROWS), already_clean=True)
    second = nightly.nightly_load(spark, store, feed(spark, RELOAD, 2), already_clean=True)
    for name in BY_STUDENT:
        old, new = (result.contents.tables[name] for result in (first, second))
        assert len([k for k in new if new[k] != old.get(k)]) == 1 and set(old) <= set(new)
        assert len(list(tmp_path.glob(f"versions/{second.version}/{name}/slice=*"))) == 1
    assert store.tables(first.version)["sat_scores"].count() == 9


@pytest.mark.parametrize("matching", MATCHING_RULES)
def test_slices_do_not_change_a_load(spark, data_root, tmp_path, matching):
    """Two deliveries in turn, over prior tables from elsewhere, give the same tables in one slice as in many."""
    folder = f"{data_root}/odd"
    rows = with_feed_order(read_table(spark, folder, "sat_feed"), read_table(spark, folder, "feed_deliveries"))
    ids = [r[0] for r in rows.select("delivery_id").distinct().orderBy("delivery_id").limit(2).collect()]
    results = []
    for slices in (1, 8):
        store = TableStore(spark, str(tmp_path / str(slices)), base=folder, slices=slices)
        for delivery in ids:
            result = nightly.nightly_load(spark, store, rows.where(f"delivery_id = {delivery}"), matching)
        assert [r.row_count for r in result.summary().collect()] == [r.row_count for r in nightly.load_summary(result.tables).collect()]
        results.append(result.tables)
    assert all(r.same for r in nightly.compare_versions(*results).collect())


def test_nothing_is_left_of_the_staged_feed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), base=empty_core_tables(spark))
    nightly.nightly_load(spark, store, feed(spark, ROWS), already_clean=True)
    with pytest.raises(nightly.EmptyFeedError):
        nightly.nightly_load(spark, store, feed(spark, ROWS).limit(0), already_clean=True)
    with pytest.raises(ValueError):
        nightly.nightly_load(spark, store, feed(spark, ROWS), "no such rule", already_clean=True)
    assert not [f for f in folders(tmp_path) if "_staging" in f] and len(store.published_versions()) == 1

"""Late feed rows per delivery, checked against a brute-force count over small hand-built rows."""

import datetime as dt

from scoreloom.plans.checks import late_rows_by_delivery

T = dt.datetime
DELIVERIES = [
    (1, "a.csv", T(2023, 1, 10, 3)),
    (2, "b.csv", T(2023, 6, 1, 3)),
    (3, "c.csv", T(2023, 6, 1, 3)),   # same landing time as 2: ordered by delivery id
    (4, "d.csv", None),               # no landing time: orders first, never late
]
# (delivery_id, vendor id, stored test date text)
FEED = [
    (1, "v1", "2022-12-01"),
    (1, "v2", "2022-01-05"),          # late, first attempt
    (1, None, "2021-01-01"),          # late, no vendor id
    (2, "v1", "2023-01-05"),          # late, newer than v1's earlier row: replaces
    (2, "v1", "2022-06-01"),          # late, older
    (2, "v2", "2023-05-20"),          # not late
    (2, "v3", "unknown"),             # undated
    (3, "v1", "2023-01-20"),          # late, newer than delivery 2's max: replaces
    (3, "v3", "2022-02-02"),          # late, v3 had only an undated row: first attempt
    (3, "v3", "2022-02-02"),          # copy
    (4, "v1", "2020-01-01"),
    (5, "v9", "2020-01-01"),          # delivery missing from the list
]


def _order(d):
    landed = {i: t for i, _, t in DELIVERIES}.get(d)
    return (landed is not None, landed or T.min, d)


def brute_force(late_after_days):
    out = {}
    for d in sorted({row[0] for row in FEED}, key=_order):
        landed = {i: t for i, _, t in DELIVERIES}.get(d)
        stats = dict(feed_rows=0, dated_rows=0, late_rows=0, max_late_days=None,
                     late_rows_replacing_latest=0, late_rows_first_attempt=0)
        for dd, c, text in FEED:
            if dd != d:
                continue
            stats["feed_rows"] += 1
            try:
                date = dt.date.fromisoformat(text)
            except ValueError:
                continue
            stats["dated_rows"] += 1
            lag = (landed.date() - date).days if landed else None
            if lag is None or lag <= late_after_days:
                continue
            stats["late_rows"] += 1
            stats["max_late_days"] = max(lag, stats["max_late_days"] or lag)
            if c is None:
                continue
            earlier = []
            for ed, ec, etext in FEED:
                if ec == c and _order(ed) < _order(d):
                    try:
                        earlier.append(dt.date.fromisoformat(etext))
                    except ValueError:
                        pass
            if not earlier:
                stats["late_rows_first_attempt"] += 1
            elif date > max(earlier):
                stats["late_rows_replacing_latest"] += 1
        out[d] = stats
    return out


def test_late_rows_match_brute_force(spark):
    staged = spark.createDataFrame(
        [(d, c, (t,)) for d, c, t in FEED], "delivery_id long, c string, latest_key struct<date: string>"
    )
    deliveries = spark.createDataFrame(DELIVERIES, "delivery_id long, file_name string, landed_at timestamp")
    for days in (0, 30, 90):
        rows = late_rows_by_delivery(staged, deliveries, days).collect()
        want = brute_force(days)
        assert [r["delivery_id"] for r in rows] == sorted(want, key=_order) == [4, 5, 1, 2, 3]
        for r in rows:
            got = {k: r[k] for k in want[r["delivery_id"]]}
            assert got == want[r["delivery_id"]], (days, r["delivery_id"])

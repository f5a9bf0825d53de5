"""Sessions, handovers, quota crossings and subtotals on made-up events worked out by hand."""

import re

from fixtures import archive_df, as_set, at, users_df

from meterline.operators import activity as A
from meterline.operators import metrics as M
from meterline.operators.events import enrich_archive

H = 3600
MOST = 2**63 - 1


def test_sessions_end_with_a_pause_and_cross_hours(spark):
    rows = [
        *[(s, "u1", "A", "X", 1) for s in (0, 1800, 1800, 3500, 3700, 5500)],  # exactly 30 minutes is no pause
        (5500 + 1801, "u1", "A", "X", None),
        *[(s, "u2", "A", "X", MOST) for s in (10, 20)],
        (30, "u2", "A", "X", -MOST),  # the sum fits again
        *[(5 * H + s, "u2", "A", "X", MOST) for s in (10, 20)],
        (0, None, "A", "X", 1),
        (0, "u1 ", "A", "X", 1),
    ]
    got = as_set(A.usage_sessions(archive_df(spark, rows)), ["id", "first_event", "last_event", "events", "bytes"])
    assert got == {
        ("u1", at(0), at(5500), 6, 6),
        ("u1", at(7301), at(7301), 1, None),
        ("u2", at(10), at(30), 3, MOST),
        ("u2", at(5 * H + 10), at(5 * H + 20), 2, None),
        ("u1 ", at(0), at(0), 1, 1),
    }


def test_handovers_within_and_between_hours(spark):
    rows = [
        *[(s, "u1", a, "X", 1) for s, a in ((0, "A"), (5, "B"), (5, "B"), (H, "B"), (2 * H, "A"), (9 * H, "B"))],
        *[(7, "u2", a, "X", 1) for a in ("B", "A")],  # one moment: A comes first
        (8, "u2", None, "X", 1),
        (9, None, "C", "X", 1),
    ]
    got = as_set(A.antenna_handovers(archive_df(spark, rows)), ["from_antenna", "to_antenna", "moves", "users"])
    assert got == {("A", "B", 3, 2), ("B", "A", 1, 1)}


def test_quota_is_crossed_by_all_rows_of_a_moment(spark):
    users = [("u1", "One", "one@example.com", 100), ("u2", "Two", "one@example.com", 50), ("u3", None, None, None), ("u4", None, "two@example.com", 10)]
    rows = [
        (0, "u1", "A", "X", 60), (5, "u2", "A", "X", 41), (5, "u1", "A", "X", -1), (6, "u2", "A", "X", 1), (7, "u1", "A", "X", -90),
        (H, "u2", "A", "X", 51), (H + 1, "u2", "A", "X", None),
        (0, "u3", "A", "X", MOST), (0, "u4", "A", "X", 10),
    ]
    crossed = M.quota_crossings(enrich_archive(archive_df(spark, rows), users_df(spark, users)))
    assert as_set(crossed, ["email", "timestamp", "quota", "crossed_at"]) == {
        ("one@example.com", at(0), 100, at(6)),
        ("one@example.com", at(H), 50, at(H)),
    }


def test_subtotals_differ_from_null_values(spark):
    rows = [(0, "u1", "A", None, 1), (1, "u1", "A", None, 2), (2, "u1", None, "X", None)]
    out = M.usage_subtotals(archive_df(spark, rows))
    day = at(0).date()
    got = [tuple(r) for r in out.collect()]
    assert len(got) == 14 and len(set(got)) == 14
    assert {r for r in got if r[4]} == {
        (day, None, None, False, True, False, 2, 3),
        (day, None, "X", False, True, False, 1, None),
        (None, None, None, True, True, False, 2, 3),
        (None, None, "X", True, True, False, 1, None),
        (day, None, None, False, True, True, 3, 3),
        (None, None, None, True, True, True, 3, 3),
    }


def test_empty_tables(spark):
    events, users = archive_df(spark).limit(0), users_df(spark)
    for out in (A.usage_sessions(events), A.antenna_handovers(events), M.quota_crossings(enrich_archive(events, users))):
        assert out.collect() == []


def test_handovers_exchange_events_once(spark):
    moves = A.antenna_handovers(archive_df(spark, [(0, "u1", "A", "X", 1), (9, "u1", "B", "X", 1)]))
    plan = moves._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)", plan)
    assert keys and not any("timestamp#" in k for k in keys)
    # The one exchange of events is planned for both of its uses and made once.
    assert plan.count("REPARTITION_BY_COL") == 2 and sum("hour#" in k for k in keys) == 2
    assert as_set(moves, ["from_antenna", "to_antenna", "moves", "users"]) == {("A", "B", 1, 1)}

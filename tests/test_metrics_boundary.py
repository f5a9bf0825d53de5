"""Window edges, quota equality, unknown users and hourly resets on a hand-worked case."""

from meterline import schemas as S
from meterline.operators import events as E
from meterline.operators import metrics as M
from fixtures import archive_df, as_set, at, users_df

COLS = ["timestamp", "id", "value", "type"]


def test_hourly_totals_over_joined_rows(spark):
    joined = E.enrich_archive(archive_df(spark), users_df(spark))
    got = as_set(M.hourly_totals(joined), COLS)
    h19, h20 = at(0), at(3600)
    assert got == {
        (h19, "A", 111, S.ANTENNA_TOTAL), (h19, "B", 40, S.ANTENNA_TOTAL),
        (h19, "CHAT", 90, S.APP_TOTAL), (h19, "MAIL", 61, S.APP_TOTAL),
        (h19, "one@example.com", 100, S.MAIL_TOTAL), (h19, "two@example.com", 51, S.MAIL_TOTAL),
        (h20, "B", 7, S.ANTENNA_TOTAL), (h20, "CHAT", 7, S.APP_TOTAL), (h20, "two@example.com", 7, S.MAIL_TOTAL),
    }


def test_five_minute_totals_include_unknown_users_and_exclude_window_end(spark):
    got = as_set(M.five_minute_totals(archive_df(spark)), COLS)
    w0, w5, w55, w60 = at(0), at(300), at(3300), at(3600)
    assert got == {
        (w0, "A", 560, S.ANTENNA_TOTAL), (w0, "B", 40, S.ANTENNA_TOTAL),
        (w0, "CHAT", 560, S.APP_TOTAL), (w0, "MAIL", 40, S.APP_TOTAL),
        (w0, "u1", 100, S.USER_TOTAL), (w0, "u9", 500, S.USER_TOTAL),
        (w5, "A", 30, S.ANTENNA_TOTAL), (w5, "CHAT", 30, S.APP_TOTAL), (w5, "u2", 30, S.USER_TOTAL),
        (w55, "A", 21, S.ANTENNA_TOTAL), (w55, "MAIL", 21, S.APP_TOTAL), (w55, "u2", 21, S.USER_TOTAL),
        (w60, "B", 7, S.ANTENNA_TOTAL), (w60, "CHAT", 7, S.APP_TOTAL), (w60, "u2", 7, S.USER_TOTAL),
    }


def test_only_strictly_over_quota_is_a_violation(spark):
    joined = E.enrich_archive(archive_df(spark), users_df(spark))
    got = as_set(M.quota_violations(joined), ["email", "usage", "quota", "timestamp"])
    assert got == {("two@example.com", 51, 50, at(0))}


def test_users_sharing_an_email_merge_and_repeated_ids_multiply(spark):
    users = users_df(spark, [("u1", "a", "x@example.com", 100), ("u2", "b", "x@example.com", 200), ("u2", "b", "x@example.com", 200)])
    joined = E.enrich_archive(archive_df(spark), users)
    got = as_set(M.quota_usage(joined), ["email", "usage", "quota", "timestamp"])
    # u1: 60 + 40; u2 loaded twice: (30 + 21) * 2 in hour 19, 7 * 2 in hour 20.
    assert got == {("x@example.com", 100 + 102, 200, at(0)), ("x@example.com", 14, 200, at(3600))}


def test_null_bytes_and_null_keys(spark):
    rows = [(0, "u1", None, "CHAT", None), (1, "u1", None, "CHAT", None), (2, "u1", "A", None, 5)]
    got = as_set(M.hourly_totals(E.enrich_archive(archive_df(spark, rows), users_df(spark))), COLS)
    h = at(0)
    assert got == {
        (h, None, None, S.ANTENNA_TOTAL), (h, "A", 5, S.ANTENNA_TOTAL),
        (h, "CHAT", None, S.APP_TOTAL), (h, None, 5, S.APP_TOTAL),
        (h, "one@example.com", 5, S.MAIL_TOTAL),
    }


def test_top_emails_rank_by_usage_then_email(spark):
    users = users_df(spark, [(f"u{i}", "n", f"e{i:02d}@x", 1) for i in range(12)])
    rows = [(i, f"u{i}", "A", "CHAT", 100 if i < 3 else 10 + i) for i in range(12)]
    got = M.top_emails_by_hour(E.enrich_archive(archive_df(spark, rows), users), 10).orderBy("rank").collect()
    assert [r.email for r in got[:3]] == ["e00@x", "e01@x", "e02@x"]
    assert len(got) == 10 and [r.rank for r in got] == list(range(1, 11))


def test_load_anomaly_needs_three_days_and_three_times_the_median(spark):
    day = 86400
    rows = [(d * day + 36000, "u1", "A", "CHAT", b) for d, b in enumerate([100, 100, 100, 500])]
    rows += [(d * day + 36000, "u1", "B", "CHAT", b) for d, b in enumerate([10, 900])]  # two days only
    rows += [(d * day + 39600, "u1", "C", "CHAT", b) for d, b in enumerate([0, 0, 0, 5])]  # usual level 0
    got = M.antenna_load_anomalies(archive_df(spark, rows)).collect()
    assert [(r.antenna_id, r.timestamp, r.bytes, r.typical_bytes, r.ratio) for r in got] == [
        ("A", at(3 * day + 36000), 500, 100, 5.0)
    ]

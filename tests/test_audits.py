"""Usage over time, on small made-up tables with results worked out by hand."""

from fixtures import archive_df, as_set, at, users_df

from meterline import schemas as S
from meterline.operators import audits as A
from meterline.operators.events import enrich_archive

H = 3600


def joined(spark, rows):
    return enrich_archive(archive_df(spark, rows), users_df(spark))


def test_episode_ends_where_an_hour_is_within_quota(spark):
    rows = [(0, "u1", "A", "X", 150), (H, "u1", "A", "X", 60), (H + 9, "u1", "A", "X", 60), (2 * H, "u1", "A", "X", 100), (3 * H, "u1", "A", "X", 101)]
    got = as_set(A.overage_episodes(joined(spark, rows)), ["email", "first_hour", "last_hour", "hours", "usage", "excess"])
    one = "one@example.com"
    assert got == {(one, at(0), at(H), 2, 270, 70), (one, at(3 * H), at(3 * H), 1, 101, 1)}


def test_silences_within_and_between_hours(spark):
    rows = [
        *[(s, "u1", "A", "X", 1) for s in (0, 600, 1200, 1200, 1800)],  # the first of equal silences
        *[(s, "u1", "B", "X", 1) for s in (10, H + 20, 5 * H, 5 * H + 5)],  # across hours without traffic
        (7, "u1", "C", "X", None),
        *[(7, "u1", "D", "X", 1)] * 2,
    ]
    got = as_set(A.antenna_silence(archive_df(spark, rows)), ["antenna_id", "events", "last_seen", "silent_from", "silent_seconds"])
    assert got == {
        ("A", 5, at(1800), at(0), 600),
        ("B", 4, at(5 * H + 5), at(H + 20), 4 * H - 20),
        ("C", 1, at(7), None, None),
        ("D", 2, at(7), at(7), 0),
    }


def test_each_fault_of_published_metrics(spark):
    fresh = joined(spark, [(0, "u1", "A", "X", 5), (1, "u1", None, "Y", None)])
    antenna, mail, app = S.HOURLY_FAMILIES.values()
    published = [
        (at(0), "A", 5, antenna),  # right
        (at(0), None, None, antenna),  # right: null id, null total
        (at(0), "one@example.com", 5, mail),
        (at(0), "one@example.com", None, mail),  # one of two copies is outdated
        (at(0), "X", 5, app),
        (at(0), "X", 5, app),
        (at(H), "X", 5, app),
    ]
    got = as_set(
        A.published_metrics_audit(spark.createDataFrame(published, S.METRIC_SCHEMA), fresh),
        ["timestamp", "type", "id", "status", "copies", "fresh_value"],
    )
    assert got == {
        (at(0), mail, "one@example.com", "stale", 2, 5),
        (at(0), app, "X", "repeated", 2, 5),
        (at(0), app, "Y", "missing", 0, None),
        (at(H), app, "X", "orphan", 1, None),
    }


def test_day_comes_from_the_event_time(spark):
    rows = [(0, "u1", "A", "X", 5), (H, "u1", "A", "X", 6), (24 * H, "u1", "A", "X", None)]
    got = as_set(A.user_daily_usage(joined(spark, rows)), ["email", "day", "usage", "daily_quota"])
    assert got == {("one@example.com", at(0).date(), 11, 2400), ("one@example.com", at(24 * H).date(), None, 2400)}

"""Messages are joined to the user table as it stood when they arrived."""

from datetime import timezone

from meterline.sinks import user_versions as UV
from fixtures import at, users_df


def _utc(seconds):
    return at(seconds).replace(tzinfo=timezone.utc)


def _arrivals(spark, rows):
    return spark.createDataFrame([(i, at(s), u) for i, (s, u) in enumerate(rows)], "msg_offset long, arrival_ts timestamp, id string")


def test_each_message_meets_the_version_of_its_arrival(spark, scratch_dir):
    # Made-up users: u1 changes quota, u2 comes later and twice, then everyone goes.
    UV.publish_users(users_df(spark, [("u1", "a", "a@x", 1)]), scratch_dir, _utc(10))
    UV.publish_users(users_df(spark, [("u1", "a", "a@x", 2), ("u2", "b", "b@x", 3), ("u2", "b", "b@x", None), (None, "c", "c@x", 4)]), scratch_dir, _utc(20))
    UV.publish_users(users_df(spark, []), scratch_dir, _utc(30))
    rows = [(9, "u1"), (10, "u1"), (19, "u2"), (19, "u1"), (20, "u1"), (21, "u2"), (21, None), (21, "U1"), (30, "u1"), (99, "u2")]
    expected = {(1, 1), (3, 1), (4, 2), (5, 3), (5, None)}
    whole = _arrivals(spark, rows)
    assert {(r.msg_offset, r.quota) for r in UV.enrich_as_of_arrival(whole, scratch_dir).collect()} == expected
    apart = [UV.enrich_as_of_arrival(whole.where(f"msg_offset % 3 = {k}"), scratch_dir).collect() for k in range(3)]
    assert sorted((r.msg_offset, r.quota or 0) for part in apart for r in part) == sorted((m, q or 0) for m, q in expected)


def test_without_versions_or_messages_nothing_is_joined(spark, scratch_dir):
    some = _arrivals(spark, [(1, "u1")])
    assert UV.enrich_as_of_arrival(some, f"{scratch_dir}/absent").count() == 0
    UV.publish_users(users_df(spark), scratch_dir, _utc(0))
    assert UV.enrich_as_of_arrival(some.limit(0), scratch_dir).count() == 0

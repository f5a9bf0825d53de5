"""Batch jobs: reruns change nothing, other hours stay intact, backfills resume."""

from collections import Counter
from datetime import datetime, timezone
from meterline.operators.events import enrich_archive
from meterline.plans import backfill as B
from meterline.plans.hourly import HourlyTargets
from meterline.sinks import dimension as DIM
from meterline.sinks import files
from meterline.sources import tables as T
from fixtures import users_df

H = datetime(2026, 3, 4, 20, 37, tzinfo=timezone.utc)  # minutes are ignored


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _tables(spark, d):
    return T.archive_scan(spark, T.table_path(d, "usage_archive")), T.user_table(spark, T.table_path(d, "user_metadata"))


def _targets(root):
    return HourlyTargets(f"{root}/bytes_hourly", f"{root}/user_quota_limit", f"{root}/historical")


def test_backfill_resumes_without_repeating_chunks(spark, sf001, scratch_dir):
    archive, users = _tables(spark, sf001)
    t, progress = _targets(scratch_dir), f"{scratch_dir}/progress"
    first = B.run_backfill(spark, archive, users, t, progress, max_chunks=2)
    rest = B.run_backfill(spark, archive, users, t, progress)
    assert len(first) == 2 and not set(first) & set(rest)
    assert B.run_backfill(spark, archive, users, t, progress) == []
    assert _rows(files.read_history(spark, t.history)) == _rows(archive)
    whole = B.complete_hourly_metrics(spark, t)
    dup = whole.groupBy("timestamp", "id", "type").count().where("count > 1").count()
    assert dup == 0


def test_backfill_sends_only_small_user_tables_to_all_tasks(spark, sf001, scratch_dir, monkeypatch):
    archive, users = _tables(spark, sf001)
    plans = []
    monkeypatch.setattr(B, "run_chunks", lambda _, side, *rest: plans.append(side._jdf.queryExecution().logical().toString()))
    monkeypatch.setattr(B, "publish_violations", lambda *_: None)
    for run, most in enumerate((1 << 20, 1)):
        monkeypatch.setattr(B, "_SENT_USERS_BYTES", most, raising=False)
        B.run_backfill(spark, archive, users, _targets(scratch_dir), f"{scratch_dir}/progress-{run}", max_chunks=1)
    assert ["broadcast" in plan for plan in plans] == [True, False]


def test_dimension_load_accepts_unique_ids_once_and_reports_rejects(spark, scratch_dir):
    # Made-up users: u1 repeated exactly, u2 repeated with another quota, a null id.
    users = users_df(spark, [("u1", "a", "a@x", 1), ("u1", "a", "a@x", 1), ("u2", "b", "b@x", 1),
                             ("u2", "b", "b@x", 2), (None, "n", "n@x", 1), ("u3", None, None, None), ("U3", "c", "c@x", 3)])
    target, rejects = f"{scratch_dir}/users", f"{scratch_dir}/rejects"
    DIM.load_users(spark, users, target, rejects)
    DIM.load_users(spark, users, target, rejects)
    got = sorted((r.id, r.quota) for r in DIM.read_dimension(spark, target).collect())
    assert got == [("U3", 3), ("u3", None)]
    rej = Counter((r.id, r.reason) for r in spark.read.parquet(rejects).collect())
    assert rej == Counter({("u1", "repeated_id"): 2, ("u2", "repeated_id"): 2, (None, "null_id"): 1})

"""Physical plans: pruning, pushdown, size-checked broadcast, no Python in the hot path."""

import os

from meterline import reports as R
from meterline.operators import events as E
from meterline.operators.joins import broadcast_if_small, measured_bytes
from meterline.sources import tables as T
from meterline.sinks import files
from meterline import schemas as S
from fixtures import users_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_slice_prunes_partitions_of_a_partitioned_archive(spark, sf001, scratch_dir):
    archive = T.archive_scan(spark, T.table_path(sf001, "usage_archive"))
    path = os.path.join(scratch_dir, "archive")
    files.append_partitioned(archive, path, S.PARTITION_COLUMNS)
    sliced = E.hour_slice(T.archive_scan(spark, path), R.DEFAULT_HOUR)
    plan = sliced._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(hour#" in plan
    assert sliced.count() == R.archive_hour_slice(spark, sf001).count()


def test_hour_slice_pushes_filters_into_a_flat_file(spark, sf001):
    plan = _plan(R.archive_hour_slice(spark, sf001))
    assert "PushedFilters: [IsNotNull(year)" in plan and "EqualTo(hour,20)" in plan


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(R.hourly_bytes_by_app(spark, sf001))
    scan = [line for line in plan.splitlines() if "usage_archive" in line][0]
    assert "ReadSchema: struct<bytes:bigint,timestamp:timestamp,app:string,id:string>" in scan


def test_user_side_is_broadcast_after_measuring_it(spark, sf001):
    plan = _plan(R.quota_violations(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_user_side_is_not_broadcast(spark):
    users = users_df(spark)
    assert measured_bytes(users) > 0
    assert "ResolvedHint" not in broadcast_if_small(users, max_bytes=1)._jdf.queryExecution().analyzed().toString()


def test_no_python_evaluation_in_any_report(spark, sf001):
    for fn in (R.combined_hourly_metrics, R.decode_topic_messages, R.top_users_by_hour, R.series_rescale,
               R.approx_users_by_antenna_hour, R.late_message_drops):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf001):
    df = R.top_users_by_hour(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_three_families_need_one_scan_and_one_aggregation(spark, sf001):
    plan = _plan(R.combined_hourly_metrics(spark, sf001))
    assert plan.count("Scan parquet") == 2  # archive and users, once each
    assert plan.count("HashAggregate(keys=[window") == 2  # partial and final of one aggregation

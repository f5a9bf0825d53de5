"""Approximate reports against brute-force exact answers on the same tables."""

import os

import pytest
from fixtures import archive_df
from oracle import duckdb_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterline import reports as R
from meterline.functions.calendar import utc_date, utc_hour_start
from meterline.plans import daily_users as DU
from meterline.sources import tables as T


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_users_within_error_bounds(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    archive = T.archive_scan(spark, T.table_path(d, "usage_archive")).where(F.col("timestamp").isNotNull())
    exact = archive.groupBy(utc_hour_start(F.col("timestamp")).alias("timestamp"), "antenna_id").agg(
        F.countDistinct("id").alias("exact")
    )
    approx = R.approx_users_by_antenna_hour(spark, d)
    on = [exact[c].eqNullSafe(approx[c]) for c in ("timestamp", "antenna_id")]  # null antenna is a group
    both = exact.join(approx, on, "full_outer").select("exact", "users").collect()
    assert all(r.exact is not None and r.users is not None for r in both)  # same set of rows
    errs = [abs(r.users - r.exact) / r.exact if r.exact else float(r.users) for r in both]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_byte_quantiles_are_group_values_within_one_percent_of_rank(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    rows = (
        T.archive_scan(spark, T.table_path(d, "usage_archive"))
        .where(F.col("timestamp").isNotNull() & F.col("bytes").isNotNull())
        .select(utc_date(F.col("timestamp")).alias("day"), "app", "bytes")
    )
    # Brute force: the rank range each value occupies in its sorted group.
    w = Window.partitionBy("day", "app").orderBy("bytes")
    ranked = rows.select(
        "day", "app", "bytes", F.rank().over(w).alias("lo"), F.count(F.lit(1)).over(Window.partitionBy("day", "app")).alias("n")
    )
    spans = ranked.groupBy("day", "app", "bytes", "n").agg(
        F.min("lo").alias("lo"), (F.min("lo") + F.count(F.lit(1)) - 1).alias("hi")
    )
    approx = R.approx_bytes_quantiles_by_app(spark, d)
    assert approx.count() == rows.select("day", "app").distinct().count()
    for q in ("p50", "p99"):
        frac = 0.5 if q == "p50" else 0.99
        sp = spans.withColumnRenamed("bytes", q)
        on = [approx[c].eqNullSafe(sp[c]) for c in ("day", "app")] + [approx[q] == sp[q]]
        joined = approx.join(sp, on, "left").select(approx["day"], approx["app"], "lo", "hi", "n").collect()
        for r in joined:
            assert r.lo is not None, (r.day, r.app, q)  # a value present in the group
            target = frac * r.n
            assert r.lo - 1 - 0.01 * r.n <= target <= r.hi + 0.01 * r.n, (r.day, r.app, q)
    exact_counts = {(r.day, r.app): r.n for r in rows.groupBy("day", "app").agg(F.count(F.lit(1)).alias("n")).collect()}
    # (null app is its own group and compares as a dictionary key here)
    assert all(exact_counts[(r.day, r.app)] == r.events for r in approx.collect())


def _within(pairs, usual, worst):
    errors = sorted(abs(got - want) / size for got, want, size in pairs)
    assert errors[int(0.95 * (len(errors) - 1))] <= usual and errors[-1] <= worst


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_users_missing_the_next_day(spark, data_dir, folder):
    exact = """
    WITH e AS (SELECT DISTINCT antenna_id, id, CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS d FROM usage_archive
               WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND id IS NOT NULL)
    SELECT a.antenna_id, DATE '1970-01-01' + a.d AS day, count(*) AS users, count(*) FILTER (b.id IS NULL) AS lost
    FROM e a LEFT JOIN e b ON a.antenna_id = b.antenna_id AND a.id = b.id AND b.d = a.d + 1
    WHERE a.d < (SELECT max(d) FROM e) GROUP BY a.antenna_id, a.d
    """
    want = {(a, str(d)[:10]): (n, lost) for a, d, n, lost in duckdb_rows(os.path.join(data_dir, folder), exact)[1]}
    got = {(r.antenna_id, str(r.day)): (r.users, r.lost) for r in R.antenna_user_churn(spark, os.path.join(data_dir, folder)).collect()}
    assert got.keys() == want.keys()
    for i in range(2):
        _within([(got[k][i], want[k][i], want[k][0]) for k in want], 0.05, 0.1)


def test_summaries_are_replaced_by_day_and_serve_any_span(spark, scratch_dir):
    day = 86_400
    archive = archive_df(spark, [(0, "u1", "A", "X", 1), (day, "u1", "A", "X", 1), (day, "u2", "A", "X", 1), (2 * day, None, "A", "X", 1), (9 * day, "u3", "A", "X", 1)])
    path = f"{scratch_dir}/daily"
    DU.store_daily_users(archive, path)
    DU.store_daily_users(archive.where("day = 20"), path)
    assert [r.users for r in DU.distinct_users_by_span(spark, path).orderBy("day").collect()] == [1, 2, 2, 1]
    assert [r.users for r in DU.distinct_users_by_span(spark, path, days=1).orderBy("day").collect()] == [1, 2, 0, 1]
    assert [tuple(r) for r in DU.users_between(spark, path, "2020-09-19", "2020-09-20").collect()] == [("A", 2)]

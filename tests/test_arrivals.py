"""Incremental runs and refiling, on small made-up tables with results worked out by hand."""

import json

from fixtures import T0, archive_df, as_set, at, users_df
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.plans.incremental import IncrementalTargets, run_incremental
from meterline.plans.refile import refile_archive
from meterline.sinks import files

H = 3600


def messages(spark, rows):
    """Made-up topic messages: (offset, arrival, event time, bytes) of user u1."""
    data = [
        (n, 0, at(arrival), json.dumps({"bytes": b, "timestamp": T0 + when, "app": "X", "id": "u1", "antenna_id": "A"}))
        for n, arrival, when, b in rows
    ]
    return spark.createDataFrame(data, S.TOPIC_SCHEMA)


def test_run_publishes_through_a_hook(spark, tmp_path):
    targets = IncrementalTargets(*(str(tmp_path / n) for n in ("archive", "metrics", "overages")))
    got = {}
    run_incremental(
        spark, messages(spark, [(1, 10, 0, 60)]), users_df(spark), "1", targets,
        publish=lambda table, rows, hours: got.update({table: (rows.count(), len(hours))}),
    )
    assert got == {"metrics": (3, 1), "overages": (0, 1)}
    assert not files.path_exists(spark, targets.metrics)


def test_refiling_moves_events_and_leaves_other_hours_alone(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = archive_df(spark, [(0, "u1", "A", "X", 1), (H, "u1", "A", "X", 2), (2 * H, "u1", "A", "X", 3), (5 * H, "u1", "A", "X", 4)])
    # Bytes 2 and 3 are filed wrongly on purpose: one alone in its hour, one without an hour.
    wrong = F.when(F.col("bytes") == 2, F.col("hour") - 1).when(F.col("bytes") == 3, None).otherwise(F.col("hour"))
    timeless = rows.where("bytes = 1").withColumns({"bytes": F.lit(5).cast("long"), "timestamp": F.lit(None).cast("timestamp")})
    files.append_partitioned(rows.withColumn("hour", wrong).unionByName(timeless), path, S.PARTITION_COLUMNS)
    before = set(files.read_history(spark, path).where("bytes = 4").inputFiles())
    expected = {(r.bytes, r.hour) for r in rows.unionByName(timeless).collect()}
    last = None
    for run in ("1", "2"):
        refile_archive(spark, path, str(tmp_path / run))
        now = files.read_history(spark, path)
        assert now.count() == 5
        assert as_set(now, ["bytes", "hour"]) == expected
        assert {f for f in before if "hour=" in f} & set(now.inputFiles())
        assert last in (None, set(now.inputFiles()))
        last = set(now.inputFiles())
    refile_archive(spark, path, str(tmp_path / "1"))  # a finished run isn't applied again
    assert set(files.read_history(spark, path).inputFiles()) == last

"""Work folders come from the session's shared checkpoint folder; scans are spread only when small."""

import os

from meterline.runtime import materialize, new_work_dir, shared_root
from meterline.sources.tables import spread


def test_work_folders_live_under_the_shared_checkpoint_folder(spark):
    root = shared_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = materialize(df.where("id % 3 = 0"))
    assert cut.count() == 34
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_spread_only_touches_scans_with_fewer_partitions_than_cores(spark, scratch_dir):
    cores = spark.sparkContext.defaultParallelism
    small = spark.range(10).coalesce(1)
    assert spread(small).rdd.getNumPartitions() == cores
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
    path = os.path.join(scratch_dir, "x")
    wide.write.parquet(path)
    assert sorted(r.id for r in spread(spark.read.parquet(path)).collect()) == list(range(1000))

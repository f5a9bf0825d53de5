"""The command line lists every report and runs one to Parquet."""

import os

from meterline.__main__ import main


def test_run_writes_the_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "violations")
    main(["run", "quota_violations", "--tables", sf001, "--out", out])
    assert spark.read.parquet(out).columns == ["email", "usage", "quota", "timestamp"]

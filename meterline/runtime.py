"""Where jobs keep intermediate and output data.

On a cluster every executor must reach these folders and they must outlive any one
executor, so they live under the shared folder the cluster names in `spark.checkpoint.dir`.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    Reads `spark.checkpoint.dir` (or the context's checkpoint folder). A local session
    without one gets a new temporary folder; any other session must set it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="meterline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of job `name` (not created yet)."""
    return f"{shared_root(spark)}/meterline-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and return it with its lineage cut.

    Used where a small intermediate result is measured and then reused, so it is
    computed once and survives the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

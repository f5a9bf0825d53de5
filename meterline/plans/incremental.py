"""The incremental job: archive newly arrived messages, then republish only the hours they touch.

Each run's events lie in their own folders, `year/month/day/hour/run`. Repeating a run
therefore replaces what it archived before, and all tables stay as they were.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schemas as S
from meterline.functions.calendar import utc_parts
from meterline.functions.decode import decode_messages
from meterline.operators import events as E
from meterline.operators import metrics as M
from meterline.operators.joins import broadcast_if_small
from meterline.runtime import materialize
from meterline.sinks import files
from meterline.sinks import metric_tables as MT

RUN_COL = "run"
_SCHEMA = T.StructType(S.ARCHIVE_SCHEMA.fields + [T.StructField(RUN_COL, T.StringType())])

#: Writes one of the tables "metrics" and "overages": (table, rows with their `batch_hour`,
#: all hours to replace). An hour without rows must end up empty.
PublishHours = Callable[[str, DataFrame, set[str]], None]


@dataclass(frozen=True)
class IncrementalTargets:
    """The archive folder, and where metrics and violations go unless a hook writes them."""

    archive: str
    metrics: str
    overages: str


def timely_events(messages: DataFrame) -> DataFrame:
    """Archive rows of the messages whose event time is known and not after their arrival."""
    decoded = decode_messages(messages, keep=("arrival_ts",)).where(F.col("timestamp") <= F.col("arrival_ts"))
    return decoded.select(*S.EVENT_SCHEMA.fieldNames()).withColumns(utc_parts(F.col("timestamp")))


def run_incremental(
    spark: SparkSession,
    messages: DataFrame,
    users: DataFrame,
    run: str,
    targets: IncrementalTargets,
    publish: PublishHours | None = None,
) -> None:
    """Archive `messages` as the run named `run` and republish the hours that they touch.

    `publish` writes metrics and violations elsewhere than the target folders, for example
    to a database. A run that failed is repeated under the same name with the same messages.
    """
    arrived = timely_events(messages).withColumn(RUN_COL, F.lit(run))
    folders = [*S.PARTITION_COLUMNS, RUN_COL]
    files.overwrite_partitions(files.by_partition(arrived, folders), targets.archive, folders)
    if not files.path_exists(spark, targets.archive):
        return
    archive = files.read_partitioned(spark, targets.archive, _SCHEMA)
    # One row per clock hour; joined on the partition columns, it also prunes the archive's folders.
    hours = materialize(archive.where(F.col(RUN_COL) == run).select(*S.PARTITION_COLUMNS).distinct())
    touched = {"{:04d}-{:02d}-{:02d}T{:02d}".format(*row) for row in hours.collect()}
    if not touched:
        return
    paths = {"metrics": targets.metrics, "overages": targets.overages}
    write = publish or (lambda table, rows, of: MT.replace_batches(rows, paths[table], of))
    events = archive.join(broadcast_if_small(hours), S.PARTITION_COLUMNS, "left_semi")
    joined = E.enrich_archive(events, users).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table, rows in (("metrics", M.hourly_totals(joined)), ("overages", M.quota_violations(joined))):
            write(table, rows.withColumn(MT.BATCH_COL, MT.batch_key_col(F.col("timestamp"))), touched)
    finally:
        joined.unpersist()

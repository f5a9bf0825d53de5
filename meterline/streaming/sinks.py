"""Streaming sinks: the hour-partitioned archive, quarantine, and replay-safe metric publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline import schemas as S
from meterline.sinks.metric_tables import batch_key_col
from meterline.sinks import files

# The published table is partitioned by the UTC hour of each window, so a micro-batch's
# duplicate check reads only the hours its windows fall in.
METRIC_HOUR_COL = "window_hour"
METRIC_KEY = ("timestamp", "id", "type")
OVERAGE_KEY = ("timestamp", "email")


def _with_hour(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(METRIC_HOUR_COL, T.StringType())])


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(writer, spark, state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query, optionally with its own number of state partitions.

    A stateful query fixes its shuffle (and state store) partition count when it first
    starts and keeps it across restarts from the checkpoint. Size it to the state it
    will hold: the session default suits neither a small backlog (too many tiny state
    stores) nor a cluster-wide stream (too few). The query takes a copy of the session's
    settings when it starts, so the setting is restored right after; start such queries
    from one thread, since the session's setting changes for that moment.
    """
    if not state_partitions:
        return writer.start()
    before = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, before)


def start_archive(
    archive_rows: DataFrame,
    archive_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every decoded message to Parquet partitioned by UTC year/month/day/hour.

    No watermark: late, repeated and undecodable messages are all archived. The file
    sink's commit log and the checkpoint make it exactly-once across restarts.
    """
    writer = (
        archive_rows.writeStream.format("parquet")
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*S.PARTITION_COLUMNS)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return start(_trigger(writer, available_now, processing_time), archive_rows.sparkSession, state_partitions)


def start_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    partition_by: tuple[str, ...] = (),
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream (append output mode) to a Parquet folder, checkpointed."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(_trigger(writer.outputMode("append"), available_now, processing_time), df.sparkSession, state_partitions)


def publish_new_windows(batch: DataFrame, target_path: str, key: tuple[str, ...] = METRIC_KEY) -> None:
    """Append the rows of one micro-batch's closed windows that the target does not hold yet.

    Closed windows never change, so a row whose `key` is already in the
    target comes from a replayed batch or a restart and is skipped. The comparison is
    null-safe (a null id matches a null id) and reads only the target partitions (UTC
    hours) the batch touches; the list of those hours is small, bounded by the batch's
    event-time span.
    """
    schema = _with_hour(batch.schema)
    batch = batch.withColumn(METRIC_HOUR_COL, batch_key_col(F.col("timestamp"))).persist()
    try:
        hours = [r[METRIC_HOUR_COL] for r in batch.select(METRIC_HOUR_COL).distinct().collect()]
        if not hours:
            return
        new_rows = batch
        if files.path_exists(batch.sparkSession, target_path):
            existing = (
                batch.sparkSession.read.schema(schema)
                .option("basePath", target_path)
                .parquet(target_path)
                .where(F.col(METRIC_HOUR_COL).isin(hours))
                .select(*key)
            )
            cond = [batch[c].eqNullSafe(existing[c]) for c in key]
            new_rows = batch.join(existing, cond, "left_anti")
        # Streaming micro-batches run without adaptive execution, so the rows are spread
        # by hand: the hours share the tasks, so few hours still use all of them.
        tasks = int(batch.sparkSession.conf.get(_SHUFFLE_PARTITIONS))
        per_hour = max(1, tasks // len(hours))
        spread = new_rows.repartition(tasks, METRIC_HOUR_COL, F.pmod(F.xxhash64(*key), F.lit(per_hour)))
        spread.write.mode("append").partitionBy(METRIC_HOUR_COL).parquet(target_path)
    finally:
        batch.unpersist()


def start_metric_publisher(
    totals: DataFrame,
    target_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    publish=None,
) -> StreamingQuery:
    """Publish closed-window metric rows to a table, so replays never duplicate a window.

    The table is a Parquet folder at `target_path`, or whatever `publish(batch)` writes
    to, for example `lambda b: sinks.jdbc.append_new_windows(b, url, table, props)`.
    """
    write = publish or (lambda df: publish_new_windows(df, target_path))
    return start_batches(totals, lambda df, _: write(df), checkpoint, available_now, processing_time, state_partitions)


def start_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Hand every micro-batch and its number to `write`, which may see a batch again."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(_trigger(writer, available_now, processing_time), stream.sparkSession, state_partitions)


def write_batch(batch: DataFrame, number: int, path: str) -> None:
    """Write one micro-batch into a folder of its own; a replay replaces it."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH_FOLDER}={number}")


BATCH_FOLDER = "micro_batch"


def read_batches(spark, path: str, schema: T.StructType) -> DataFrame:
    """What `write_batch` wrote, all batches together."""
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/*")


def read_metric_table(spark, target_path: str, schema: T.StructType = S.METRIC_SCHEMA) -> DataFrame:
    """Read a published table back (its hour partition column dropped)."""
    if not files.path_exists(spark, target_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(_with_hour(schema)).option("basePath", target_path).parquet(target_path).select(*schema.fieldNames())

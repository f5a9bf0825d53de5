"""Backfill: the hourly job over every archived hour, resumable after a stop.

The history of all unfinished hours is written first, in one pass over the archive. It is
partitioned by hour, so what follows reads only its own hours, however the archive is stored.
Hours are then processed a chunk (a UTC day) at a time. Within a chunk all hours run as one set
of Spark jobs: metrics and each email's usage are computed per filed hour (the batch that
publishes them) and written with dynamic partition overwrite. Violations are judged at the end,
over the usage of all batches. When a chunk's writes are done its key is appended to a progress
table; a restarted backfill skips chunks found there, and a chunk interrupted half-way is simply
redone, since its writes replace partitions.

Rows whose partition columns are null belong to no hour; they form one extra chunk, so
every archived row is counted exactly once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import events as E
from meterline.operators import metrics as M
from meterline.plans.hourly import HourlyTargets
from meterline.plans.rewrite import partition_name
from meterline.runtime import materialize
from meterline.sinks import files
from meterline.sinks import metric_tables as MT

UNFILED = "unfiled"
_PROGRESS_SCHEMA = "chunk STRING"
# Every chunk's job joins the users anew, so a table beyond this size isn't sent to all tasks each time.
_SENT_USERS_BYTES = 32 << 20


def _unfiled() -> F.Column:
    return F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull() | F.col("hour").isNull()


def _chunk_key() -> F.Column:
    return F.when(_unfiled(), F.lit(UNFILED)).otherwise(
        F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day"))
    )


def _batch_of_row() -> F.Column:
    # The same key the hourly job gives the run of that hour.
    return F.when(_unfiled(), F.lit(UNFILED)).otherwise(
        F.format_string("%04d-%02d-%02dT%02d", F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    )


def finished_chunks(spark: SparkSession, progress_path: str) -> set[str]:
    if not files.path_exists(spark, progress_path):
        return set()
    markers = spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{progress_path}/*")
    return {r["chunk"] for r in markers.collect()}


def chunk_partitions(archive: DataFrame) -> dict[str, list[str]]:
    """The partitions that the archive has rows for, by chunk.

    Bounded by the number of archived hours, so it is safe to bring to the driver.
    """
    filed = archive.select(*S.PARTITION_COLUMNS).distinct()
    found: dict[str, list[str]] = {}
    for chunk, partition in filed.select(_chunk_key(), partition_name(S.PARTITION_COLUMNS)).collect():
        found.setdefault(chunk, []).append(partition)
    return found


def archive_chunks(archive: DataFrame) -> list[str]:
    """Chunk keys present in the archive: one per filed UTC day, plus `unfiled` if any."""
    return sorted(chunk_partitions(archive))


def _chunk_filter(chunk: str) -> F.Column:
    if chunk == UNFILED:
        return _unfiled()
    y, m, d = (int(x) for x in chunk.split("-"))
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d) & F.col("hour").isNotNull()


def _batches_of(chunk: str) -> set[str]:
    return {UNFILED} if chunk == UNFILED else {f"{chunk}T{hour:02d}" for hour in range(24)}


def run_chunks(archive: DataFrame, users: DataFrame, chunks: list[str], targets: HourlyTargets) -> None:
    """Publish metrics and usage for every filed hour of some chunks.

    `users` is the join side from `events.prepare_users`. Metrics and usage come from one join
    and one aggregation, as an email's usage is its metric.
    """
    keep = reduce(lambda a, b: a | b, [_chunk_filter(c) for c in chunks])
    rows = archive.where(keep).withColumn(MT.BATCH_COL, _batch_of_row())
    joined = E.enrich(rows, users, prepared=True)
    # The batch is a grouping key too, so each filed hour's run publishes its own rows.
    batch = (MT.BATCH_COL,)
    batches = set().union(*map(_batches_of, chunks))
    totals = materialize(M.windowed_totals(joined, S.HOURLY_FAMILIES, M.HOUR, extra_keys=batch, largest=("quota",)))
    MT.replace_batches(totals.drop("quota"), targets.metrics, batches, kept=True)
    usage = totals.where(F.col("type") == S.MAIL_TOTAL).select(F.col("id").alias("email"), F.col("value").alias("usage"), "quota", "timestamp", *batch)
    MT.replace_batches(usage, targets.usage, batches, kept=True)


def _in_partitions(rows: DataFrame, partitions: list[str]) -> DataFrame:
    return rows.where(partition_name(S.PARTITION_COLUMNS).isin(partitions))


def write_history(archive: DataFrame, partitions: list[str], targets: HourlyTargets) -> DataFrame:
    """Replace the history of some partitions by their archived rows; returns the history."""
    rows = _in_partitions(archive.select(*S.ARCHIVE_SCHEMA.fieldNames()), partitions)
    files.overwrite_partitions(files.by_partition(rows, S.PARTITION_COLUMNS), targets.history, S.PARTITION_COLUMNS)
    return files.read_history(archive.sparkSession, targets.history)


def publish_violations(spark: SparkSession, targets: HourlyTargets) -> None:
    """Judge every email's hour over all rows of that hour, wherever they were filed.

    Rows filed under another hour belong to the same quota, so usage is merged first. Each
    violation is published under its own clock hour; hours without one are emptied.
    """
    usage = MT.read_table(spark, targets.usage, S.OVERAGE_SCHEMA)
    merged = usage.groupBy("email", "timestamp").agg(F.try_sum("usage").alias("usage"), F.max("quota").alias("quota"))
    rows = M.over_quota(merged.select(*S.OVERAGE_SCHEMA.fieldNames())).withColumn(MT.BATCH_COL, MT.batch_key_col(F.col("timestamp")))
    filed = MT.read_table(spark, targets.usage, S.OVERAGE_SCHEMA, with_batch=True)
    hours = filed.select(MT.BATCH_COL).union(filed.select(MT.batch_key_col(F.col("timestamp")))).distinct()
    MT.replace_batches(rows, targets.overages, {r[0] for r in hours.collect()})


def run_backfill(
    spark: SparkSession,
    archive: DataFrame,
    users: DataFrame,
    targets: HourlyTargets,
    progress_path: str,
    max_chunks: int | None = None,
    concurrent_jobs: int = 4,
    chunks_per_job: int = 1,
) -> list[str]:
    """Process every archive chunk not yet finished; returns the chunks processed now.

    `max_chunks` stops after that many chunks (a planned stop, as when a run's time
    window ends); calling again resumes with the next unfinished chunk. Each Spark job
    handles `chunks_per_job` chunks (more chunks per job means fewer jobs, at the price of
    coarser resumption), and up to `concurrent_jobs` jobs run at once: they write disjoint
    partitions, each through its own staging folder.
    """
    done = finished_chunks(spark, progress_path)
    partitions = chunk_partitions(archive)
    todo = [c for c in sorted(partitions) if c not in done]
    if max_chunks is not None:
        todo = todo[:max_chunks]
    users = E.prepare_users(users, broadcast_max_bytes=_SENT_USERS_BYTES)
    step = max(1, chunks_per_job)
    groups = [todo[i : i + step] for i in range(0, len(todo), step)]
    history = write_history(archive, [p for c in todo for p in partitions[c]], targets) if todo else archive

    def one(group: list[str]) -> list[str]:
        # The history may hold hours that the archive no longer has; those aren't counted.
        run_chunks(_in_partitions(history, [p for c in group for p in partitions[c]]), users, group, targets)
        for chunk in group:
            # One folder per chunk: concurrent writers never share a commit folder.
            spark.createDataFrame([(chunk,)], _PROGRESS_SCHEMA).write.mode("overwrite").parquet(
                f"{progress_path}/{chunk}"
            )
        return group

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        finished = [chunk for group in pool.map(one, groups) for chunk in group]
    publish_violations(spark, targets)
    return finished


def complete_hourly_metrics(spark: SparkSession, targets: HourlyTargets) -> DataFrame:
    """All published hourly metrics merged per (hour, id, type).

    A misfiled event is published by the run of the hour it was filed under; merging
    the batches counts every event once, in the hour of its own timestamp.
    """
    return (
        MT.read_metrics(spark, targets.metrics)
        .groupBy("timestamp", "id", "type")
        .agg(F.try_sum("value").alias("value"))
        .select("timestamp", "id", "value", "type")
    )

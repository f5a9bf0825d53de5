"""The user table as dated versions, so that every message meets the users of its own time.

Each version is the whole table from one moment on, in a folder `since=<epoch microseconds>`.
A message is joined to the version in force when it arrived, however the stream is cut into
batches and whenever a batch is repeated. Publish a version before its moment comes.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schemas as S
from meterline.operators.joins import broadcast_if_small
from meterline.sinks import files

SINCE_COL = "since"
_SCHEMA = T.StructType(S.USER_SCHEMA.fields + [T.StructField(SINCE_COL, T.LongType())])
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def publish_users(users: DataFrame, path: str, since: datetime) -> None:
    """Let `users` be the whole user table for messages that arrive at `since` (with a time zone) or later."""
    micros = (since - _EPOCH) // timedelta(microseconds=1)
    files.replace_partition(users.select(*S.USER_SCHEMA.fieldNames()), path, {SINCE_COL: micros})


def version_starts(spark: SparkSession, path: str) -> list[int]:
    """When each completely written version begins, in epoch microseconds, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SINCE_COL}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def enrich_as_of_arrival(messages: DataFrame, path: str, attributes: tuple[str, ...] = ("name", "email", "quota")) -> DataFrame:
    """Join messages to the user rows of exactly their id, as the table stood at `arrival_ts`.

    Unknown and null ids drop out, as do messages from before the first version; an id held
    k times gives k rows. Only the versions in force during the batch are read.
    """
    spark = messages.sparkSession
    arrival = F.unix_micros("arrival_ts")
    first, last = messages.agg(F.min(arrival), F.max(arrival)).first()
    starts = version_starts(spark, path) if first is not None else []
    used = [a for a, b in zip(starts, [*starts[1:], None]) if a <= last and (b is None or b > first)]
    if used:
        users = files.read_partitioned(spark, path, _SCHEMA).where(F.col(SINCE_COL).isin(used) & F.col("id").isNotNull())
    else:
        users = spark.createDataFrame([], _SCHEMA)
    begun = F.filter(F.array(*map(F.lit, used)).cast("array<bigint>"), lambda start: start <= arrival)
    users = broadcast_if_small(users.select(SINCE_COL, "id", *attributes))
    joined = messages.withColumn(SINCE_COL, F.array_max(begun)).join(users, [SINCE_COL, "id"])
    return joined.select(*messages.columns, *attributes)

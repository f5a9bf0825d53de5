"""How users move and pause: sessions of activity and handovers between antennas.

A user's events are put in order within each clock hour first; then only what ends and begins
each hour is put in order over all hours. So a user with a large share of all traffic is
spread over many tasks, and the last step sees a few rows per user and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour() -> Column:
    return F.floor(F.unix_seconds("timestamp") / 3600)


def _after_pause(before: Column, now: Column, pause_seconds: int) -> Column:
    """1 where no event came before, or one longer ago than the pause; else 0."""
    # Decimals, since two timestamps can lie further apart than a BIGINT of microseconds.
    micros = [F.unix_micros(t).cast("decimal(20,0)") for t in (before, now)]
    return F.when(micros[1] - micros[0] <= pause_seconds * 1_000_000, 0).otherwise(1)


def usage_sessions(events: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Each user's spans of activity: runs of events with no pause longer than `pause_seconds`.

    Sessions may last over hours and days. Repeated events count; events without a user or a
    time are left out. `bytes` is null if no event has any or their sum exceeds a BIGINT.
    """
    moments = (
        events.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("id", "timestamp")
        .agg(F.count("*").alias("events"), F.sum(F.col("bytes").cast("decimal(20,0)")).alias("bytes"))
        .withColumn("hour", _hour())
    )
    totals = [F.sum("events").alias("events"), F.sum("bytes").alias("bytes")]
    in_hour = Window.partitionBy("id", "hour").orderBy("timestamp")
    parts = (
        moments.withColumn("begins", _after_pause(F.lag("timestamp").over(in_hour), F.col("timestamp"), pause_seconds))
        .withColumn("part", F.sum("begins").over(in_hour))
        .groupBy("id", "hour", "part")
        .agg(F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event"), *totals)
    )
    in_order = Window.partitionBy("id").orderBy("first_event")
    return (
        parts.withColumn("begins", _after_pause(F.lag("last_event").over(in_order), F.col("first_event"), pause_seconds))
        .withColumn("session", F.sum("begins").over(in_order))
        .groupBy("id", "session")
        .agg(F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"), *totals)
        .select("id", "first_event", "last_event", "events", F.col("bytes").try_cast("bigint").alias("bytes"))
    )


def antenna_handovers(events: DataFrame) -> DataFrame:
    """How often users went from one antenna straight to another, and how many users did.

    A user's events are ordered by time, those of one moment by antenna id. Repeated events
    add nothing; events without a user, time or antenna are left out.
    """
    known = F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("antenna_id").isNotNull()
    # All steps but the last need a user's hour together, so the events are exchanged once for them.
    by_hour = events.where(known).select("id", "timestamp", "antenna_id", _hour().alias("hour")).repartition("id", "hour")
    moments = by_hour.distinct()
    place = F.struct("timestamp", "antenna_id")
    in_hour = Window.partitionBy("id", "hour").orderBy("timestamp", "antenna_id")
    within = moments.select("id", F.col("antenna_id").alias("from_antenna"), F.lead("antenna_id").over(in_hour).alias("to_antenna"))
    hours = moments.groupBy("id", "hour").agg(F.min(place)["antenna_id"].alias("first"), F.max(place)["antenna_id"].alias("last"))
    following = F.lead("first").over(Window.partitionBy("id").orderBy("hour"))
    between = hours.select("id", F.col("last").alias("from_antenna"), following.alias("to_antenna"))
    return (
        within.unionAll(between)
        .where("from_antenna <> to_antenna")
        .groupBy("from_antenna", "to_antenna", "id")
        .agg(F.count("*").alias("moves"))
        .groupBy("from_antenna", "to_antenna")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))
    )

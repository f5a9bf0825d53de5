"""Reports that follow usage over time: silent antennas, lasting overuse, outdated metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions.calendar import utc_date
from meterline.operators import metrics as M

# Faults of the published metrics table.
MISSING = "missing"
ORPHAN = "orphan"
STALE = "stale"
REPEATED = "repeated"


def user_daily_usage(joined: DataFrame) -> DataFrame:
    """Bytes per email and UTC day beside 24 times the hourly quota; a null email is its own group."""
    daily = M.quota_usage(joined, "1 day")
    return daily.select(
        "email",
        utc_date(F.col("timestamp")).alias("day"),
        "usage",
        F.try_multiply(F.col("quota"), F.lit(24)).cast("long").alias("daily_quota"),
    )


def overage_episodes(joined: DataFrame) -> DataFrame:
    """Each email's quota violations, with those of consecutive clock hours merged into one row.

    Hours that follow each other differ from their rank by the same number, which names the
    episode. The ranking sees one row per email and hour, never raw events.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    rank = F.row_number().over(Window.partitionBy("email").orderBy("timestamp"))
    return (
        M.quota_violations(joined)
        .withColumn("episode", hour - rank)
        .groupBy("email", "episode")
        .agg(
            F.min("timestamp").alias("first_hour"),
            F.max("timestamp").alias("last_hour"),
            F.count(F.lit(1)).alias("hours"),
            F.try_sum("usage").alias("usage"),
            F.try_sum(F.try_subtract(F.col("usage"), F.col("quota"))).alias("excess"),
        )
        .drop("episode")
    )


def _silence(start: Column, end: Column) -> Column:
    """A silence that compares by length, then with the earlier start as the greater; null without an end."""
    # Decimals, since two timestamps can lie further apart than a BIGINT of microseconds.
    begin, stop = (F.unix_micros(t).cast("decimal(20,0)") for t in (start, end))
    return F.when(end.isNotNull(), F.struct((stop - begin).alias("micros"), (-begin).alias("minus_start")))


def antenna_silence(events: DataFrame) -> DataFrame:
    """Each antenna's longest time between two events that follow each other, and its last event.

    Of equally long silences the earliest counts. An antenna with one event has none; one
    whose events all share a timestamp was silent for 0 seconds. Silences are searched within
    each hour of an antenna first and then between its hours, so a busy antenna is spread
    over many tasks.
    """
    moments = (
        events.where(F.col("timestamp").isNotNull() & F.col("antenna_id").isNotNull())
        .groupBy("antenna_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600))
    )
    following = F.lead("timestamp").over(Window.partitionBy("antenna_id", "hour").orderBy("timestamp"))
    repeated = F.when(F.col("events") > 1, F.col("timestamp"))
    hours = (
        moments.withColumn("silence", _silence(F.col("timestamp"), F.coalesce(following, repeated)))
        .groupBy("antenna_id", "hour")
        .agg(
            F.sum("events").alias("events"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.max("silence").alias("within"),
        )
    )
    next_hour = F.lead("first").over(Window.partitionBy("antenna_id").orderBy("hour"))
    longest = F.max(F.greatest("within", "after"))
    return (
        hours.withColumn("after", _silence(F.col("last"), next_hour))
        .groupBy("antenna_id")
        .agg(F.sum("events").alias("events"), F.max("last").alias("last_seen"), longest.alias("longest"))
        .select(
            "antenna_id",
            "events",
            "last_seen",
            F.timestamp_micros((-F.col("longest.minus_start")).cast("long")).alias("silent_from"),
            F.floor(F.col("longest.micros") / 1_000_000).cast("long").alias("silent_seconds"),
        )
    )


def published_metrics_audit(published: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows of the hourly metrics table that disagree with totals computed afresh from `joined`.

    `status` is "missing" (never published), "orphan" (published without traffic), "stale"
    (some published value differs) or "repeated" (published several times, all right). Both
    sides are stacked and grouped once, which also matches null ids with each other.
    """
    columns = S.METRIC_SCHEMA.fieldNames()
    both = published.select(*columns, F.lit(True).alias("old")).unionByName(
        M.hourly_totals(joined).select(*columns, F.lit(False).alias("old"))
    )
    old, fresh = F.when(F.col("old"), F.col("value")), F.when(~F.col("old"), F.col("value"))
    copies, value = F.col("copies"), F.col("fresh_value")
    all_equal = F.when(value.isNull(), F.col("known") == 0).otherwise(
        (F.col("known") == copies) & (F.col("least") == value) & (F.col("most") == value)
    )
    status = (
        F.when(~F.col("has_fresh"), F.lit(ORPHAN))
        .when(copies == 0, F.lit(MISSING))
        .when(~all_equal, F.lit(STALE))
        .when(copies > 1, F.lit(REPEATED))
    )
    return (
        both.groupBy("timestamp", "type", "id")
        .agg(
            F.count_if("old").alias("copies"),
            F.bool_or(~F.col("old")).alias("has_fresh"),
            F.max(fresh).alias("fresh_value"),
            F.count(old).alias("known"),
            F.min(old).alias("least"),
            F.max(old).alias("most"),
        )
        .select("timestamp", "type", "id", status.alias("status"), "copies", "fresh_value")
        .where(F.col("status").isNotNull())
    )

"""Approximate aggregates: distinct users per antenna-hour and byte quantiles per app-day.

Both use mergeable sketches (an HLL sketch and Greenwald-Khanna quantile summaries), so
each partition builds a small sketch per group before the shuffle and a hot antenna or
app never pulls its raw rows into one task.

The distinct-user sketch is `hll_sketch_agg`: it keeps exact hash lists while a group is
small and switches to HLL registers only when it grows, so an antenna-hour with four
users reports four. (`approx_count_distinct` starts in register mode, where one hash
collision among four users is already a 25% error.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import utc_date, utc_hour_start

# Log2 of the HLL register count: 4096 registers, about 1.6% relative standard error.
DISTINCT_LG_K = 12
# Log2 of the hashes that a set sketch keeps: below 8192 users it is exact, above about 1% off.
SET_LG_K = 13
# Quantile summary accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_users_by_antenna_hour(archive: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null user ids per (UTC clock hour, antenna); null antenna is a group."""
    return (
        archive.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour_start(F.col("timestamp")).alias("timestamp"), "antenna_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("users"))
        .select("timestamp", "antenna_id", F.col("users").cast("long"))
    )


def bytes_quantiles_by_app_day(archive: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (UTC day, app): exact event count, approximate median and 99th percentile of bytes.

    The quantiles are byte values present in the group. Rows without timestamp or bytes
    are left out; repeated rows count.
    """
    q = F.percentile_approx("bytes", [0.5, 0.99], accuracy)
    return (
        archive.where(F.col("timestamp").isNotNull() & F.col("bytes").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("day"), "app")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select(
            "day",
            "app",
            "events",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p99"),
        )
    )


def antenna_user_churn(archive: DataFrame, lg_k: int = SET_LG_K) -> DataFrame:
    """Per antenna and UTC day: users, and how many of them are missing there the next day.

    Each day's users become one sketch of a set, and neighbouring days are subtracted. If the
    antenna has no traffic on the next day, all are lost; the latest day of all is left out,
    as its next day is still to come. Rows without time, antenna or user are left out.
    """
    known = F.col("timestamp").isNotNull() & F.col("antenna_id").isNotNull() & F.col("id").isNotNull()
    days = archive.where(known).groupBy("antenna_id", utc_date(F.col("timestamp")).alias("day")).agg(F.theta_sketch_agg("id", lg_k).alias("seen"))
    by_day = Window.partitionBy("antenna_id").orderBy("day")
    follows = F.lead("day").over(by_day) == F.date_add("day", 1)
    stayed_away = F.when(follows, F.theta_difference("seen", F.lead("seen").over(by_day))).otherwise(F.col("seen"))
    latest = archive.where(known).agg(F.max(utc_date(F.col("timestamp"))).alias("latest"))
    users, lost = (F.theta_sketch_estimate(c) for c in ("seen", "gone"))
    return (
        days.select("antenna_id", "day", "seen", stayed_away.alias("gone"))
        .join(F.broadcast(latest), F.col("day") < F.col("latest"))
        .select("antenna_id", "day", users.alias("users"), F.least(users, lost).alias("lost"))
    )

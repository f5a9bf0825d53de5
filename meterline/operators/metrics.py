"""Windowed byte totals in long form, quota usage and quota violations.

Metric rows are `(timestamp, id, value, type)`: `timestamp` is the window start, `type`
names the family and `id` holds that family's key (antenna id, user id, email or app).
Several families are computed in **one** pass: each event fans out to one `(id, type)`
pair per family and a single aggregation groups by `(window, id, type)`. The scan and
the join run once, and partial (map-side) aggregation absorbs hot keys before the shuffle.
The same functions serve batch DataFrames and watermarked streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions.calendar import utc_date, utc_hour_start

HOUR = "1 hour"
FIVE_MINUTES = "5 minutes"

# Timestamps reach about 9.2e12 seconds from the epoch; a window around one needs some room.
_LAST_WINDOWED_SECOND = 9_223_372_036_854 - 86_400


def has_window(timestamp: Column) -> Column:
    """Whether an event time is known and a window around it can be represented."""
    return F.coalesce(F.abs(F.unix_seconds(timestamp)) <= _LAST_WINDOWED_SECOND, F.lit(False))


def windowed_totals(
    events: DataFrame,
    families: dict[str, str],
    duration: str,
    time_col: str = "timestamp",
    value_col: str = "bytes",
    extra_keys: tuple[str, ...] = (),
    largest: tuple[str, ...] = (),
) -> DataFrame:
    """Sum `value_col` per tumbling window and key, for each family `{key column: tag}`.

    Windows are epoch-aligned and half-open, `[start, start + duration)`. Rows without
    an event time are skipped. A null key is its own group; `value` is null when every
    value of the group is null or their sum exceeds a BIGINT. A window with no rows yields no row. `extra_keys` are
    grouped on as well and kept after the four metric columns, followed by the largest non-null
    value of each column in `largest`.
    """
    windows = events.where(has_window(F.col(time_col))).select("*", F.window(time_col, duration).alias("window"))
    return totals_per_window(windows, families, value_col, extra_keys, largest)


def totals_per_window(events: DataFrame, families: dict[str, str], value_col: str = "bytes", extra_keys: tuple[str, ...] = (), largest: tuple[str, ...] = ()) -> DataFrame:
    """Like `windowed_totals`, for events that already carry their `window`."""
    pairs = F.array(
        *[
            F.struct(F.col(key).cast("string").alias("id"), F.lit(tag).alias("type"))
            for key, tag in families.items()
        ]
    )
    fanned = events.select(*extra_keys, "window", value_col, *largest, F.inline(pairs))
    sums = [F.try_sum(value_col).alias("value"), *[F.max(c).alias(c) for c in largest]]
    return fanned.groupBy(*extra_keys, "window", "id", "type").agg(*sums).select(
        F.col("window.start").alias("timestamp"), "id", "value", "type", *extra_keys, *largest
    )


def hourly_totals(joined: DataFrame, families: dict[str, str] | None = None) -> DataFrame:
    """Hourly metric rows over joined events (default: antenna, email and app families)."""
    return windowed_totals(joined, families or S.HOURLY_FAMILIES, HOUR)


def five_minute_totals(events: DataFrame, families: dict[str, str] | None = None) -> DataFrame:
    """5-minute metric rows over unjoined events (default: antenna, user and app families)."""
    return windowed_totals(events, families or S.FIVE_MINUTE_FAMILIES, FIVE_MINUTES)


def quota_usage(joined: DataFrame, duration: str = HOUR, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Usage of each email per clock hour beside its quota.

    `usage` sums non-null bytes; `quota` is the largest non-null quota among the email's
    joined rows (users sharing an email merge). Each hour stands alone.
    """
    return (
        joined.where(has_window(F.col("timestamp")))
        .groupBy(*extra_keys, F.window("timestamp", duration).alias("window"), "email")
        .agg(F.try_sum("bytes").alias("usage"), F.max("quota").alias("quota"))
        .select("email", "usage", "quota", F.col("window.start").alias("timestamp"), *extra_keys)
    )


def over_quota(usage: DataFrame) -> DataFrame:
    """Rows whose usage is strictly above quota; equal or null usage or quota is no violation."""
    return usage.where(F.coalesce(F.col("usage") > F.col("quota"), F.lit(False)))


def quota_violations(joined: DataFrame) -> DataFrame:
    """Emails over their hourly quota, one row per email and hour."""
    return over_quota(quota_usage(joined))


def top_emails_by_hour(joined: DataFrame, k: int = 10) -> DataFrame:
    """The `k` emails with the most bytes in each clock hour.

    Ranked by usage descending, ties by email ascending (binary order). Rows with no
    event time or no email, and groups with null usage, are left out. The filter on the
    row number lets Spark keep only the top `k` of every hour in each partition before
    the shuffle (a partial window group limit), so no hour is sorted whole in one task.
    """
    usage = (
        joined.where(has_window(F.col("timestamp")) & F.col("email").isNotNull())
        .groupBy(F.window("timestamp", HOUR).alias("window"), "email")
        .agg(F.try_sum("bytes").alias("usage"))
        .where(F.col("usage").isNotNull())
        .select(F.col("window.start").alias("timestamp"), "email", "usage")
    )
    w = Window.partitionBy("timestamp").orderBy(F.col("usage").desc(), F.col("email").asc())
    return (
        usage.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("timestamp", F.col("rank").cast("int").alias("rank"), "email", "usage")
    )


def quota_headroom(joined: DataFrame, warn_share: float = 0.8) -> DataFrame:
    """Per email and clock hour: usage, quota, the share of the quota used and a warning flag.

    `share` is usage / quota (null when either is null or the quota is 0); `near_limit`
    is true from `warn_share` of the quota upwards, so operators can warn a user before
    the hour ends over quota.
    """
    usage = quota_usage(joined)
    share = F.when(F.col("quota") != 0, F.col("usage") / F.col("quota"))
    return usage.select(
        "email",
        "timestamp",
        "usage",
        "quota",
        share.alias("share"),
        F.coalesce(share >= F.lit(warn_share), F.lit(False)).alias("near_limit"),
    )


def antenna_peak_hour(events: DataFrame) -> DataFrame:
    """For each antenna, the clock hour with the most bytes (ties: the earliest hour).

    Capacity serves all traffic, so `events` should not be limited to known users.

    Totals are aggregated per (antenna, hour) first, so the ranking window sees at most
    one row per hour of each antenna, whatever the antenna's traffic.
    """
    hourly = windowed_totals(events, {"antenna_id": S.ANTENNA_TOTAL}, HOUR).where(F.col("value").isNotNull())
    w = Window.partitionBy("id").orderBy(F.col("value").desc(), F.col("timestamp").asc())
    return (
        hourly.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(F.col("id").alias("antenna_id"), "timestamp", F.col("value").alias("bytes"))
    )


def app_share_by_hour(events: DataFrame) -> DataFrame:
    """Each application's bytes per clock hour and its share of the hour's bytes, all traffic counted.

    The share divides by the hour's total over all apps (null apps included); it is null
    when either total is null or the hour's total is 0. The hour total is a window over
    the already aggregated (hour, app) rows, so it sees one row per app, never raw events.
    """
    per_app = windowed_totals(events, {"app": S.APP_TOTAL}, HOUR).select(
        "timestamp", F.col("id").alias("app"), F.col("value").alias("bytes")
    )
    hour_total = F.try_sum("bytes").over(Window.partitionBy("timestamp"))
    return per_app.select(
        "timestamp",
        "app",
        "bytes",
        F.when(hour_total != 0, F.col("bytes") / hour_total).alias("share"),
    )


def antenna_load_anomalies(events: DataFrame, factor: float = 3.0, min_days: int = 3) -> DataFrame:
    """Antenna-hours whose bytes exceed `factor` times that antenna's usual level.

    The usual level of an antenna at an hour of the day (UTC) is the median of its hourly
    bytes over the days it carried traffic at that hour; only antenna/hour-of-day pairs
    seen on at least `min_days` days, with a positive usual level, are judged. All traffic counts, known users or not.
    Events are summed per antenna-hour first; the median is taken over those few rows.
    """
    hourly = (
        windowed_totals(events, {"antenna_id": S.ANTENNA_TOTAL}, HOUR)
        .where(F.col("value").isNotNull())
        .select("timestamp", F.col("id").alias("antenna_id"), F.col("value").alias("bytes"))
    )
    hour_of_day = F.pmod(F.floor(F.unix_seconds("timestamp") / 3600), F.lit(24))
    same_hour = Window.partitionBy("antenna_id", hour_of_day)
    return (
        hourly.withColumn("typical_bytes", F.percentile_approx("bytes", 0.5, 10_000).over(same_hour).cast("long"))
        .withColumn("_days", F.count(F.lit(1)).over(same_hour))
        .where((F.col("_days") >= min_days) & (F.col("typical_bytes") > 0))
        .where(F.col("bytes") > F.lit(factor) * F.col("typical_bytes"))
        .select("timestamp", "antenna_id", "bytes", "typical_bytes", (F.col("bytes") / F.col("typical_bytes")).alias("ratio"))
    )


def quota_crossings(joined: DataFrame) -> DataFrame:
    """The moment in each clock hour when an email's running total first passes its quota.

    The quota is the largest of the whole hour. Rows of one moment count together, so the
    running total sees one row per email and moment, however many events those hold. An email
    can be back within its quota by the end of the hour, when negative bytes follow.
    """
    moments = (
        joined.where(has_window(F.col("timestamp")))
        .groupBy("email", utc_hour_start(F.col("timestamp")).alias("hour"), "timestamp")
        .agg(F.sum(F.col("bytes").cast("decimal(20,0)")).alias("bytes"), F.max("quota").alias("quota"))
    )
    hour = Window.partitionBy("email", "hour")
    so_far = F.sum("bytes").over(hour.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0))
    return (
        moments.select("email", "hour", "timestamp", so_far.alias("so_far"), F.max("quota").over(hour).alias("quota"))
        .where("so_far > quota")
        .groupBy("email", "hour")
        .agg(F.max("quota").alias("quota"), F.min("timestamp").alias("crossed_at"))
        .select("email", F.col("hour").alias("timestamp"), "quota", "crossed_at")
    )


def usage_subtotals(events: DataFrame) -> DataFrame:
    """Events and bytes by UTC day, antenna and app, with every subtotal up to the grand total.

    `all_days`, `all_antennas` and `all_apps` tell a subtotal from a null value. Events are
    summed by all three keys first, so only those sums are repeated for the eight groupings.
    """
    keys = {"day": "all_days", "antenna_id": "all_antennas", "app": "all_apps"}
    finest = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("day"), "antenna_id", "app")
        .agg(F.count("*").alias("events"), F.sum(F.col("bytes").cast("decimal(20,0)")).alias("bytes"))
    )
    subtotal = [(F.grouping(key) == 1).alias(name) for key, name in keys.items()]
    totals = finest.cube(*keys).agg(*subtotal, F.sum("events").alias("events"), F.sum("bytes").try_cast("bigint").alias("bytes"))
    return totals.select(*keys, *keys.values(), "events", "bytes")

"""Who used an antenna, kept as one small summary per antenna and day.

A summary is a sketch from which the number of distinct users can be estimated. Summaries of
several days merge into that of all of them, so any span of days is answered from the store,
without the events and without counting a returning user twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import utc_date
from meterline.operators.sketches import DISTINCT_LG_K
from meterline.sinks import files

_SCHEMA = "antenna_id string, seen binary, day date"


def store_daily_users(events: DataFrame, path: str, lg_k: int = DISTINCT_LG_K) -> None:
    """Summarise events by antenna and UTC day, replacing the days that `events` has rows for.

    So a run takes whole days. Events without a time are left out, those without a user only
    show that the antenna had traffic; a null antenna is kept like any other.
    """
    days = events.where(F.col("timestamp").isNotNull()).groupBy("antenna_id", utc_date(F.col("timestamp")).alias("day"))
    seen = days.agg(F.hll_sketch_agg("id", lg_k).alias("seen"))
    files.overwrite_partitions(files.by_partition(seen, ["day"]), path, ["day"])


def distinct_users_by_span(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """For each antenna and day with traffic, the distinct users of the `days` days that end with it."""
    stored = files.read_partitioned(spark, path, _SCHEMA)
    day = F.unix_date("day")
    span = Window.partitionBy("antenna_id").orderBy(day).rangeBetween(1 - days, 0)
    users = F.hll_sketch_estimate(F.hll_union_agg("seen").over(span))
    return stored.select("antenna_id", "day", users.alias("users"))


def users_between(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Distinct users of each antenna from `first_day` to `last_day` (as `2026-03-04`); reads only those days."""
    stored = files.read_partitioned(spark, path, _SCHEMA).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return stored.groupBy("antenna_id").agg(F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("users"))

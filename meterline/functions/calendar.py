"""UTC calendar arithmetic on timestamp columns, independent of the session time zone.

Spark renders `year()`, `hour()` and friends in the session time zone. The archive is
partitioned by UTC calendar parts whatever zone the caller's session uses, so these
helpers work from epoch seconds instead: every expression stays a built-in, codegen'd
JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def _seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding `ts` (null for null)."""
    secs = _seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(_SECONDS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of `ts`."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_parts(ts: Column) -> dict[str, Column]:
    """The archive's partition columns: UTC year, month, day of month and hour of `ts`."""
    day = utc_date(ts)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": F.pmod(F.floor(_seconds(ts) / _SECONDS_PER_HOUR), F.lit(24)).cast("int"),
    }


def hour_from_parts(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Start of the UTC hour named by calendar parts; null when any part is null or invalid."""
    return F.try_make_timestamp_ltz(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))

"""Selecting archived events and attaching user attributes to them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators.joins import DEFAULT_BROADCAST_MAX_BYTES, broadcast_if_small

USER_ATTRIBUTES = ["name", "email", "quota"]


def utc_hour(hour: datetime) -> datetime:
    """The UTC clock hour holding `hour`; minutes and seconds are dropped.

    A naive datetime is taken as UTC; an aware one is converted to UTC first.
    """
    if hour.tzinfo is None:
        hour = hour.replace(tzinfo=timezone.utc)
    return hour.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def hour_slice(archive: DataFrame, hour: datetime) -> DataFrame:
    """Rows filed under the archive partition of one UTC hour.

    Rows are chosen by their partition columns, not their timestamp, so the filter
    prunes directories of a partitioned archive. Rows with null partitions never match.
    """
    h = utc_hour(hour)
    return archive.where(
        (F.col("year") == h.year)
        & (F.col("month") == h.month)
        & (F.col("day") == h.day)
        & (F.col("hour") == h.hour)
    )


def users_for_join(users: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """The user columns a join needs; rows without an id can never match, so they go."""
    cols = ["id"] + (USER_ATTRIBUTES if attributes is None else attributes)
    return users.select(*cols).where(F.col("id").isNotNull())


def prepare_users(
    users: DataFrame, attributes: list[str] | None = None, broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES
) -> DataFrame:
    """The join side of the user table, marked for broadcast when its measured size allows."""
    return broadcast_if_small(users_for_join(users, attributes), broadcast_max_bytes)


def enrich(
    events: DataFrame,
    users: DataFrame,
    attributes: list[str] | None = None,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
    prepared: bool = False,
) -> DataFrame:
    """Inner join of events to users on exact id equality.

    Events of unknown or null users drop out; an id loaded k times yields k rows per
    event. The user side is broadcast when its measured size allows, which also keeps a
    hot user id from landing in one shuffle partition. Works with a streaming `events`
    (stream-static join). With `prepared`, `users` is the output of `prepare_users`,
    measured once and reused across many joins.
    """
    attrs = USER_ATTRIBUTES if attributes is None else attributes
    right = users if prepared else prepare_users(users, attrs, broadcast_max_bytes)
    joined = events.join(right, "id", "inner")
    ordered = [c for c in events.columns] + [a for a in attrs if a not in events.columns]
    return joined.select(*ordered)


def enrich_archive(archive: DataFrame, users: DataFrame, **kw) -> DataFrame:
    """Archive rows of known users with the user's name, email and quota."""
    return enrich(archive.select(*[f.name for f in S.ARCHIVE_SCHEMA.fields]), users, **kw)

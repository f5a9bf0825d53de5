"""Small hand-built tables shared by the tests (all values made up for the tests)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions.calendar import utc_parts

T0 = 1600542000  # 2020-09-19 19:00:00 UTC

# (seconds after T0, user id, antenna, app, bytes)
BOUNDARY_EVENTS = [
    (0, "u1", "A", "CHAT", 60),
    (10, "u9", "A", "CHAT", 500),
    (299, "u1", "B", "MAIL", 40),
    (300, "u2", "A", "CHAT", 30),
    (3599, "u2", "A", "MAIL", 21),
    (3600, "u2", "B", "CHAT", 7),
]

USERS = [
    ("u1", "One", "one@example.com", 100),
    ("u2", "Two", "two@example.com", 50),
    ("u3", "Three", "three@example.com", 10),
]


def at(seconds_after_t0: int) -> datetime:
    return datetime.fromtimestamp(T0 + seconds_after_t0, tz=timezone.utc).replace(tzinfo=None)


def events_df(spark, rows=BOUNDARY_EVENTS):
    data = [(b, at(s), app, uid, ant) for s, uid, ant, app, b in rows]
    return spark.createDataFrame(data, S.EVENT_SCHEMA)


def archive_df(spark, rows=BOUNDARY_EVENTS):
    ev = events_df(spark, rows)
    return ev.withColumns(utc_parts(F.col("timestamp")))


def users_df(spark, rows=USERS):
    return spark.createDataFrame(rows, S.USER_SCHEMA)


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}

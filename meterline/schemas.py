"""Declared schemas of every dataset the engine reads or writes, and the metric tags.

Declaring schemas up front (instead of inferring them) keeps reads of an empty or
growing archive stable and lets Spark prune columns before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Metric tags: the `type` column of a metric row says what its `id` holds.
ANTENNA_TOTAL = "antenna_total_bytes"
USER_TOTAL = "user_total_bytes"
MAIL_TOTAL = "mail_total_bytes"
APP_TOTAL = "app_total_bytes"

# Key column -> tag, for the three families of each report.
HOURLY_FAMILIES = {"antenna_id": ANTENNA_TOTAL, "email": MAIL_TOTAL, "app": APP_TOTAL}
FIVE_MINUTE_FAMILIES = {"antenna_id": ANTENNA_TOTAL, "id": USER_TOTAL, "app": APP_TOTAL}

PARTITION_COLUMNS = ["year", "month", "day", "hour"]

# One raw message of the usage topic.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# A decoded usage event.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("bytes", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("app", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("antenna_id", T.StringType()),
    ]
)

# The archive: events plus their UTC calendar parts, which are its partition columns.
ARCHIVE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("quota", T.LongType()),
    ]
)

# Long-form metric rows (5-minute and hourly tables).
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

# Quota violations.
OVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("usage", T.LongType()),
        T.StructField("quota", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The yearly series as CSV text, one row per line.
SERIES_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
    ]
)

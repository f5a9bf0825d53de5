"""Ready-to-run reports over a folder of tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(`usage_messages`, `usage_archive`, `user_metadata`, `published_hourly`,
`published_overages`, `yearly_series`) and returns a lazy DataFrame, so callers decide
whether to show, count, write or stream it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas as S
from meterline.functions.calendar import utc_parts
from meterline.functions.decode import decode_messages
from meterline.operators import activity as AC
from meterline.operators import audits as A
from meterline.operators import events as E
from meterline.operators import metrics as M
from meterline.operators import quality as Q
from meterline.operators import series as SR
from meterline.operators import sketches as SK
from meterline.sources import tables as T

# The hour the hourly reports process unless told otherwise (UTC).
DEFAULT_HOUR = datetime(2026, 3, 4, 20, tzinfo=timezone.utc)


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.archive_scan(spark, T.table_path(tables_dir, "usage_archive"))


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.user_table(spark, T.table_path(tables_dir, "user_metadata"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.topic_table(spark, T.table_path(tables_dir, "usage_messages"))


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.series_text_table(spark, T.table_path(tables_dir, "yearly_series"))


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_archive(_archive(spark, tables_dir), _users(spark, tables_dir))


# --- archive and user table -------------------------------------------------------------

def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole event archive, nine columns, every stored row."""
    return _archive(spark, tables_dir)


def archive_hour_slice(spark: SparkSession, tables_dir: str, hour: datetime = DEFAULT_HOUR) -> DataFrame:
    """Archive rows filed under one UTC hour's partition."""
    return E.hour_slice(_archive(spark, tables_dir), hour)


def user_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole user dimension as stored."""
    return _users(spark, tables_dir)


def enrich_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive events of known users with the user's name, email and quota."""
    return _joined(spark, tables_dir)


# --- hourly metrics over the joined archive ------------------------------------------

def hourly_bytes_by_antenna(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bytes per antenna over the joined archive, tagged antenna_total_bytes."""
    return M.hourly_totals(_joined(spark, tables_dir), {"antenna_id": S.ANTENNA_TOTAL})


def hourly_bytes_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bytes per user email over the joined archive, tagged mail_total_bytes."""
    return M.hourly_totals(_joined(spark, tables_dir), {"email": S.MAIL_TOTAL})


def hourly_bytes_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bytes per application over the joined archive, tagged app_total_bytes."""
    return M.hourly_totals(_joined(spark, tables_dir), {"app": S.APP_TOTAL})


def combined_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The antenna, email and app families in one long table, from one scan and one join."""
    return M.hourly_totals(_joined(spark, tables_dir))


def hourly_quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage of each email in each clock hour beside its hourly quota."""
    return M.quota_usage(_joined(spark, tables_dir))


def quota_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which emails used more bytes than their quota, and in which clock hour."""
    return M.quota_violations(_joined(spark, tables_dir))


def top_users_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten emails with the most bytes in each clock hour."""
    return M.top_emails_by_hour(_joined(spark, tables_dir), 10)


def quota_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of its hourly quota each email used in each hour, flagged from 80%."""
    return M.quota_headroom(_joined(spark, tables_dir))


def app_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each application's share of all bytes of every clock hour."""
    return M.app_share_by_hour(_archive(spark, tables_dir))


def antenna_load_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Antenna-hours carrying over three times the antenna's median for that hour of day."""
    return M.antenna_load_anomalies(_archive(spark, tables_dir))


def antenna_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest clock hour of each antenna over all archived traffic."""
    return M.antenna_peak_hour(_archive(spark, tables_dir))


def five_minute_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three 5-minute families recomputed from the whole archive, nothing dropped as late."""
    return M.five_minute_totals(_archive(spark, tables_dir))


# --- sketches ---------------------------------------------------------------------------

def approx_users_by_antenna_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users seen by each antenna in each clock hour."""
    return SK.distinct_users_by_antenna_hour(_archive(spark, tables_dir))


def approx_bytes_quantiles_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count, approximate median and 99th percentile of bytes per app and UTC day."""
    return SK.bytes_quantiles_by_app_day(_archive(spark, tables_dir))


# --- quality ----------------------------------------------------------------------------

def archive_partition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows filed under an hour that disagrees with their own UTC timestamp."""
    return Q.misfiled_rows(_archive(spark, tables_dir))


def unknown_user_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly events and bytes of ids with no user row, which the joined reports drop."""
    return Q.unknown_user_usage(_archive(spark, tables_dir), _users(spark, tables_dir))


def user_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids loaded more than once, with copy and variant counts."""
    return Q.user_id_conflicts(_users(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered at two or more offsets, with their offset and arrival ranges."""
    return Q.duplicate_messages(_messages(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: messages, how many arrived over 15 s late, and the largest delay."""
    return Q.arrival_delay_profile(_messages(spark, tables_dir))


def late_message_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the 15-second watermark drops from the 5-minute totals, in offset order."""
    return Q.late_messages(_messages(spark, tables_dir))


# --- usage over time --------------------------------------------------------------------

def user_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per email and UTC day beside 24 times the hourly quota."""
    return A.user_daily_usage(_joined(spark, tables_dir))


def overage_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive hours in which an email was over its quota."""
    return A.overage_episodes(_joined(spark, tables_dir))


def antenna_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each antenna's longest time without traffic and its last event, all traffic counted."""
    return A.antenna_silence(_archive(spark, tables_dir))


def usage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's spans of activity, ended by a pause of over 30 minutes."""
    return AC.usage_sessions(_archive(spark, tables_dir))


def antenna_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often users moved from one antenna straight to another."""
    return AC.antenna_handovers(_archive(spark, tables_dir))


def antenna_user_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated users of each antenna and day, and how many are missing there the next day."""
    return SK.antenna_user_churn(_archive(spark, tables_dir))


def quota_crossing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment in each clock hour when an email passed its quota."""
    return M.quota_crossings(_joined(spark, tables_dir))


def usage_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic by day, antenna and app with every subtotal up to the grand total."""
    return M.usage_subtotals(_archive(spark, tables_dir))


def live_hourly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why live and hourly totals differ, per antenna and hour: late, unknown and repeated users."""
    return Q.live_hourly_reconciliation(_messages(spark, tables_dir), _users(spark, tables_dir))


def published_metrics_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published hourly metrics that are missing, outdated, repeated or without traffic."""
    published = T.metric_table(spark, T.table_path(tables_dir, "published_hourly"))
    return A.published_metrics_audit(published, _joined(spark, tables_dir))


# --- message decoding -------------------------------------------------------------------

def decode_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded into its five typed fields, keyed by offset."""
    return decode_messages(_messages(spark, tables_dir))


def message_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with the UTC year, month, day and hour of their event time."""
    decoded = decode_messages(_messages(spark, tables_dir))
    return decoded.withColumns(utc_parts(decoded["timestamp"]))


# --- yearly series ----------------------------------------------------------------------

def series_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly series with year and age converted to integers (bad cells null)."""
    return SR.typed_series(_series(spark, tables_dir))


def series_year_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest year of the series."""
    return SR.year_extent(SR.typed_series(_series(spark, tables_dir)))


def series_name_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names in order of first appearance, with their position."""
    return SR.name_domain(SR.typed_series(_series(spark, tables_dir)))


def baseline_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years elapsed since 1974 for each line of the series."""
    return SR.baseline_age(SR.typed_series(_series(spark, tables_dir)))


def overlay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and baseline ages, two rows per line."""
    return SR.overlay_series(SR.typed_series(_series(spark, tables_dir)))


def series_rescale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen coordinates of each observation."""
    return SR.rescale_series(SR.typed_series(_series(spark, tables_dir)))

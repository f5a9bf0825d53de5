"""Erase users who ask for it from the archive, the user table and the published reports."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schemas as S
from meterline.operators.joins import broadcast_if_small
from meterline.plans.rewrite import StoredTable, rewrite_partitions
from meterline.runtime import materialize
from meterline.sinks import files
from meterline.sinks import metric_tables as MT


@dataclass(frozen=True)
class ErasureTargets:
    """The stored tables that hold personal data."""

    archive: str
    users: str
    metrics: str
    overages: str


def _plain(user_id: Column) -> Column:
    """Ids compare with A-Z in lower case: some handsets send them in capitals."""
    return F.translate(user_id, string.ascii_uppercase, string.ascii_lowercase)


def _by_batch(path: str, schema: T.StructType) -> StoredTable:
    return StoredTable(path, T.StructType(schema.fields + [T.StructField(MT.BATCH_COL, T.StringType())]), (MT.BATCH_COL,))


def erase_users(spark: SparkSession, requests: DataFrame, targets: ErasureTargets, staging: str) -> None:
    """Erase the users whose `id` is in `requests`.

    Their events go from the archive and their rows from the user table, whatever the case of
    A-Z in the id. Hourly email totals and quota violations go if no remaining user has the
    email; totals that erased users share with others stay. Only partitions that hold erased
    rows are rewritten, so a second run with the same requests changes nothing.

    If a run is interrupted, call again with the same `staging` to finish it. Emails are
    found before the user table changes, and kept there.
    """
    erased_ids = materialize(requests.where("id IS NOT NULL").select(_plain(F.col("id")).alias("erased_id")).distinct())
    erased = broadcast_if_small(erased_ids)
    of_erased = lambda rows, how: rows.join(erased, _plain(rows["id"]) == erased["erased_id"], how)
    users = StoredTable(targets.users, S.USER_SCHEMA)

    emails_path = f"{staging}/emails"
    if not files.path_exists(spark, f"{emails_path}/_SUCCESS"):
        stored = users.read(spark)
        theirs, others = (of_erased(stored, how).where("email IS NOT NULL").select("email") for how in ("left_semi", "left_anti"))
        theirs.distinct().join(others, "email", "left_anti").write.mode("overwrite").parquet(emails_path)
    erased_emails = spark.read.schema("email string").parquet(emails_path).withColumnRenamed("email", "erased_email")
    emails = broadcast_if_small(erased_emails)

    def with_email(column: str, kind: Column):
        matches = lambda rows: (rows[column] == emails["erased_email"]) & kind
        return lambda rows: rows.join(emails, matches(rows), "left_semi"), lambda rows: rows.join(emails, matches(rows), "left_anti")

    events = StoredTable(targets.archive, S.ARCHIVE_SCHEMA, tuple(S.PARTITION_COLUMNS))
    with_id = (lambda rows: of_erased(rows, "left_semi"), lambda rows: of_erased(rows, "left_anti"))
    steps = {
        "archive": (events, with_id),
        "metrics": (_by_batch(targets.metrics, S.METRIC_SCHEMA), with_email("id", F.col("type") == S.MAIL_TOTAL)),
        "overages": (_by_batch(targets.overages, S.OVERAGE_SCHEMA), with_email("email", F.lit(True))),
        "users": (users, with_id),
    }
    # Lists that are sent to all tasks leave the stored rows where they are; longer ones are joined by an exchange.
    in_place = erased is not erased_ids and emails is not erased_emails
    for name, (table, (touched, change)) in steps.items():
        rewrite_partitions(spark, table, f"{staging}/{name}", touched, change, in_place)

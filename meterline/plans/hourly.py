"""The hourly job: one archived hour in, hourly metrics, violations and history out.

For hour H it reads only the archive partition of H, joins it to the users, and then:

* replaces what earlier runs of H published in the hourly metrics table;
* replaces H's rows in the violations table;
* overwrites the history partition of H with the unjoined slice.

The slice is persisted once and shared by the three writes. Every write replaces only
H's partition, so running H again leaves every output as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import events as E
from meterline.operators import metrics as M
from meterline.sinks import files
from meterline.sinks import metric_tables as MT
from meterline.sources import tables as T


@dataclass(frozen=True)
class HourlyTargets:
    """Where the hourly job publishes: metrics table, violations table, history folder."""

    metrics: str
    overages: str
    history: str

    @property
    def usage(self) -> str:
        """Where a backfill keeps each email's hourly usage before judging it."""
        return f"{self.overages}_usage"


#: Writes one of the tables "metrics" and "overages" for the run of an hour, replacing what
#: earlier runs of that hour wrote: (table, rows, hour).
Publish = Callable[[str, DataFrame, datetime], None]


def hourly_outputs(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(metric rows, violation rows) of a joined slice; rows without timestamp are skipped."""
    return M.hourly_totals(joined), M.quota_violations(joined)


def run_hour(
    spark: SparkSession,
    archive: DataFrame,
    users: DataFrame,
    hour: datetime,
    targets: HourlyTargets,
    publish: Publish | None = None,
) -> None:
    """Process one archived hour end to end (see the module description).

    `publish` writes metrics and violations elsewhere than the target folders, for example
    to a database with `sinks.jdbc.jdbc_replace_hour`.
    """
    paths = {"metrics": targets.metrics, "overages": targets.overages}
    write = publish or (lambda table, rows, of: MT.replace_batch(rows, paths[table], of))
    h = E.utc_hour(hour)
    slice_df = E.hour_slice(archive, h).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        joined = E.enrich_archive(slice_df, users)
        metrics, violations = hourly_outputs(joined)
        write("metrics", metrics, h)
        write("overages", violations, h)
        files.rewrite_history_hour(slice_df, targets.history, h)
    finally:
        slice_df.unpersist()


def published_hour(spark: SparkSession, targets: HourlyTargets, hour: datetime) -> DataFrame:
    """The metric rows the run of `hour` published, read back from the metrics table."""
    key = MT.batch_key(E.utc_hour(hour))
    return (
        MT.read_table(spark, targets.metrics, S.METRIC_SCHEMA, with_batch=True)
        .where(F.col(MT.BATCH_COL) == key)
        .select(*S.METRIC_SCHEMA.fieldNames())
    )


def run_hour_from_tables(
    spark: SparkSession, archive_path: str, users_path: str, hour: datetime, targets: HourlyTargets
) -> DataFrame:
    """Run the hourly job over stored tables and return the metric rows it published."""
    archive = T.archive_scan(spark, archive_path)
    users = T.user_table(spark, users_path)
    run_hour(spark, archive, users, hour, targets)
    return published_hour(spark, targets, hour)

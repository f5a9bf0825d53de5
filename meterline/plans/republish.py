"""Publishing one hour's freshly computed results into existing tables.

* `replace_hourly_metrics` / `replace_overages`: drop what earlier runs of the hour
  published, then add the new rows; running twice gives the same table.
* `append_hourly_metrics`: add the new rows and remove nothing (the plain append the
  hourly job used to do; rerunning an hour repeats its rows).
* `rewrite_history`: overwrite the hour's history partition from the archive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from meterline.operators import events as E
from meterline.operators import metrics as M
from meterline.sinks import files
from meterline.sinks import metric_tables as MT


def hour_joined(archive: DataFrame, users: DataFrame, hour: datetime) -> DataFrame:
    """The archive slice of `hour`, joined to the users."""
    return E.enrich_archive(E.hour_slice(archive, hour), users)


def replace_hourly_metrics(archive: DataFrame, users: DataFrame, hour: datetime, metrics_path: str) -> None:
    MT.replace_batch(M.hourly_totals(hour_joined(archive, users, hour)), metrics_path, E.utc_hour(hour))


def append_hourly_metrics(archive: DataFrame, users: DataFrame, hour: datetime, metrics_path: str) -> None:
    MT.append_rows(M.hourly_totals(hour_joined(archive, users, hour)), metrics_path, E.utc_hour(hour))


def replace_overages(archive: DataFrame, users: DataFrame, hour: datetime, overages_path: str) -> None:
    MT.replace_batch(M.quota_violations(hour_joined(archive, users, hour)), overages_path, E.utc_hour(hour))


def rewrite_history(archive: DataFrame, hour: datetime, history_path: str) -> None:
    h = E.utc_hour(hour)
    files.rewrite_history_hour(E.hour_slice(archive, h), history_path, h)

"""Move archived events that were filed under a wrong hour to the hour of their own timestamp."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions.calendar import utc_parts
from meterline.plans.rewrite import StoredTable, rewrite_partitions

_PARTS = S.PARTITION_COLUMNS


def _both_hours(archive: DataFrame) -> DataFrame:
    """For each misfiled event, the hour it is filed under and the one it belongs to."""
    own = utc_parts(F.col("timestamp"))
    right = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(own[c]) for c in _PARTS))
    both = F.array(F.struct(*_PARTS), F.struct(*[own[c].alias(c) for c in _PARTS]))
    return archive.where(F.col("timestamp").isNotNull() & ~right).select(F.inline(both))


def _under_own_hour(rows: DataFrame) -> DataFrame:
    own = utc_parts(F.col("timestamp"))
    return rows.withColumns({c: F.when(F.col("timestamp").isNotNull(), own[c]).otherwise(F.col(c)) for c in _PARTS})


def refile_archive(spark: SparkSession, archive_path: str, staging: str) -> None:
    """File every event under the UTC hour of its timestamp; events without one stay where they are.

    Only partitions that gain or lose events are read in full and rewritten, from a complete
    copy under `staging` (see `rewrite`).
    """
    rewrite_partitions(spark, StoredTable(archive_path, S.ARCHIVE_SCHEMA, tuple(_PARTS)), staging, _both_hours, _under_own_hour)

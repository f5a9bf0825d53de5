"""Rewriting only those partitions of a stored table that a change touches.

The new content of the touched partitions is written to a staging folder first and copied
from there, so a run that was interrupted is finished by calling it again with the same
folder. No other job may write to the table meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.sinks import files

# The folder value that stands for a null partition column.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet folder with its whole schema, partition columns included."""

    path: str
    schema: T.StructType
    partitions: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return files.read_partitioned(spark, self.path, self.schema)


def partition_name(columns: tuple[str, ...]) -> Column:
    """Names a row's partition; made of partition columns alone, so a filter on it prunes folders."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit(_NULL_PARTITION)) for c in columns])


def _folders(rows: DataFrame, columns: tuple[str, ...]) -> set[str]:
    """The partitions that rows lie in; for tables by hour, at most one for each hour."""
    return {r[0] for r in rows.select(partition_name(columns)).distinct().collect()}


def _filled(rows: DataFrame, columns: tuple[str, ...]) -> set[str]:
    """The partitions that a stored table has files for, told from the files' paths without reading them."""
    # A partition's value is escaped once in its folder's name and again in the path.
    value = lambda folder: unquote(unquote(folder.partition("=")[2]))
    return {"/".join(map(value, path.split("/")[-1 - len(columns) : -1])) for path in rows.inputFiles()}


def rewrite_partitions(
    spark: SparkSession,
    table: StoredTable,
    staging: str,
    touched: Callable[[DataFrame], DataFrame],
    change: Callable[[DataFrame], DataFrame],
    in_place: bool = False,
) -> None:
    """Replace the partitions of the rows that `touched` returns by what `change` makes of them.

    `touched` gets the whole table and returns rows with at least the partition columns;
    `change` gets all rows of those partitions and returns only rows that belong there. A
    finished run isn't applied again; a new run takes a new staging folder.

    `in_place` says that `change` leaves every row in its partition and in the task that read it.
    Stored files hold one partition each, so their rows are then written without an exchange.
    """
    if files.path_exists(spark, f"{staging}/finished/_SUCCESS"):
        return
    if not files.path_exists(spark, f"{staging}/emptied/_SUCCESS"):
        stored = table.read(spark)
        chosen = _folders(touched(stored), table.partitions)
        # Nothing is chosen of an unpartitioned table unless some row of it is.
        rows = change(stored.where(partition_name(table.partitions).isin(list(chosen))))
        if chosen:
            rows = rows if in_place else files.by_partition(rows, list(table.partitions))
            files.overwrite_partitions(rows, f"{staging}/rows", list(table.partitions))
        filled = _filled(_staged(spark, table, staging), table.partitions) if chosen else set()
        emptied = [(name,) for name in sorted(chosen - filled)]
        spark.createDataFrame(emptied, "folder string").write.mode("overwrite").parquet(f"{staging}/emptied")
    emptied = [r[0] for r in spark.read.parquet(f"{staging}/emptied").collect()]
    if files.path_exists(spark, f"{staging}/rows"):
        staged = _staged(spark, table, staging)
        # Staged files hold one partition each, so they are copied without an exchange.
        files.overwrite_partitions(staged, table.path, list(table.partitions))
        clear = lambda name: files.replace_partition(staged.limit(0), table.path, dict(zip(table.partitions, name.split("/"))))
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(clear, emptied if table.partitions else []))
    spark.createDataFrame([(len(emptied),)], "emptied int").write.mode("overwrite").parquet(f"{staging}/finished")


def _staged(spark: SparkSession, table: StoredTable, staging: str) -> DataFrame:
    return files.read_partitioned(spark, f"{staging}/rows", table.schema)

"""Batch readers with declared schemas.

Reading with a declared schema skips inference, keeps an empty or growing dataset
readable, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas as S


def table_path(root: str, name: str) -> str:
    """Path of the Parquet dataset `name` under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A large dataset already reads as many splits, and this returns it unchanged; a
    small file that cannot be split (one row group) would otherwise run every later
    per-row step, such as JSON decoding, in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the event archive: five event columns and the year/month/day/hour partitions.

    Works on a Hive-style partitioned folder (as the streaming archive writes it, where
    filters on the partition columns prune whole directories) and on flat Parquet files
    holding the same nine columns (where such filters are pushed to row groups). Every
    stored row is returned once: nulls, repeats and misfiled rows are kept as they are.
    """
    return read_parquet(spark, path, S.ARCHIVE_SCHEMA)


def user_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the user dimension (id, name, email, quota) from Parquet, all rows as stored."""
    return read_parquet(spark, path, S.USER_SCHEMA)


def topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored copy of the usage topic (msg_offset, topic_partition, arrival_ts, payload).

    Spread over the cores (see `spread`): decoding is the costly per-row step.
    """
    return spread(read_parquet(spark, path, S.TOPIC_SCHEMA))


def metric_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.METRIC_SCHEMA)


def overage_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.OVERAGE_SCHEMA)


def series_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the yearly series as text cells, one row per CSV line with its line number."""
    return read_parquet(spark, path, S.SERIES_TEXT_SCHEMA)

"""Parquet tables kept as Hive-style partitioned folders.

Replacing a partition means rewriting only that partition's folder, so a job that is
run again for the same hour leaves every other hour as it was, and a rerun after a
failure repairs what the failed run left half-written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas as S


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def partition_dir(path: str, values: dict[str, object]) -> str:
    """Folder of one partition, `col=value/...` under `path`, in the order given."""
    parts = "/".join(f"{k}={v}" for k, v in values.items())
    return f"{path.rstrip('/')}/{parts}"


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned Parquet folder with a declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def by_partition(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Exchange rows so that each partition is written by few tasks, into few files.

    Adaptive execution splits a large partition into several tasks and merges small ones.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows, each into the folder of its partition values (created as needed)."""
    by_partition(df, partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions that `df` has rows for; all others stay intact.

    A table without partition columns is replaced as a whole. Rows are written from the tasks
    that hold them; see `by_partition` for those that lie mixed.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, values: dict[str, object], rows_per_file: int | None = None) -> None:
    """Replace one partition with `df` (partition columns excluded), even when `df` is empty.

    An empty result still clears the partition, so a rerun whose input shrank leaves no
    stale rows behind.
    """
    data = df.drop(*values.keys())
    writer = data.write.mode("overwrite")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(partition_dir(path, values))


def history_hour_values(hour) -> dict[str, object]:
    """Partition values of the archive/history folder for one UTC hour."""
    return {"year": hour.year, "month": hour.month, "day": hour.day, "hour": hour.hour}


def rewrite_history_hour(slice_df: DataFrame, history_path: str, hour) -> None:
    """Overwrite the history partition of `hour` with the archive slice filed under it."""
    replace_partition(
        slice_df.select(*[f.name for f in S.ARCHIVE_SCHEMA.fields]),
        history_path,
        history_hour_values(hour),
    )


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return read_partitioned(spark, history_path, S.ARCHIVE_SCHEMA)

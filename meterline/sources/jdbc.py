"""Reading tables from a relational database over JDBC.

The user dimension lives in the operational database. A plain JDBC read comes back as
one partition through one connection; for a large table, pass a numeric partition column
and bounds so Spark opens `num_partitions` connections, each reading one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas as S


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table. Credentials travel in `properties` and are never logged."""
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_user_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], **partitioning) -> DataFrame:
    """Read the user dimension and give it its declared column types."""
    df = jdbc_table(spark, url, table, properties, **partitioning)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in S.USER_SCHEMA.fields])

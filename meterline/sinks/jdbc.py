"""Writing results to a relational database over JDBC.

Spark's JDBC writer appends rows and creates a missing table, committing once per task.
It cannot delete, so republishing an hour deletes that hour's rows first with one
statement on a JDBC connection opened from the driver, then appends the new rows. The
two steps are not one transaction; rerunning the hour repairs a failure between them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sinks.metric_tables import BATCH_COL, batch_key


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append a DataFrame's rows to a table, creating it when absent."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def jdbc_delete_batch(spark: SparkSession, url: str, table: str, properties: dict[str, str], batch: str) -> int:
    """Delete the rows that the run of one hour published; returns the count.

    The table name is an identifier chosen by the caller, never data.
    """
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in properties.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.prepareStatement(f'DELETE FROM {table} WHERE "{BATCH_COL}" = ?')
        stmt.setString(1, batch)
        return stmt.executeUpdate()
    finally:
        conn.close()


def jdbc_replace_hour(df: DataFrame, url: str, table: str, properties: dict[str, str], hour: datetime) -> None:
    """Replace what earlier runs of `hour` published with the freshly computed rows.

    An hour's run also publishes rows of other clock hours (misfiled events), so the table
    needs the text column `batch_hour`, which names the run that wrote each row.
    """
    jdbc_delete_batch(df.sparkSession, url, table, properties, batch_key(hour))
    jdbc_append(df.withColumn(BATCH_COL, F.lit(batch_key(hour))), url, table, properties)


def append_new_windows(batch: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append a micro-batch of closed-window metric rows, skipping those already in the table.

    Reads back only the table rows within the batch's time range (the predicate is
    pushed to the database), compares null-safely on (timestamp, id, type), and appends
    the rest: a replayed micro-batch adds nothing. For `foreachBatch`.
    """
    batch = batch.persist()
    try:
        bounds = batch.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        if bounds["lo"] is None:
            return
        spark = batch.sparkSession
        existing = (
            spark.read.jdbc(url, table, properties=properties)
            .where((F.col("timestamp") >= F.lit(bounds["lo"])) & (F.col("timestamp") <= F.lit(bounds["hi"])))
            .select("timestamp", "id", "type")
        )
        cond = [batch[c].eqNullSafe(existing[c]) for c in ("timestamp", "id", "type")]
        jdbc_append(batch.join(existing, cond, "left_anti"), url, table, properties)
    finally:
        batch.unpersist()

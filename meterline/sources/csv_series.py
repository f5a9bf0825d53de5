"""Reading the yearly series straight from a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one UTF-8 CSV file with a `year,name,age` header as text cells, numbering lines.

    Cells stay strings: `operators.series.typed_series` converts them, so a bad cell
    becomes null rather than an error. `line_no` numbers the data lines from 1 in file
    order. It is built without funnelling rows through one task: each read partition
    counts its rows, a running total over those counts (one row per partition) gives each
    partition's first line number, and that small table is broadcast back. The splits of
    one file are read in file order, so partition order is line order.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("year", "name", "age")])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    starts = (
        rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_first", "_start")
    )
    # One row per read partition: a bound fixed by the number of file splits.
    numbered = rows.join(F.broadcast(starts), "_part")
    line_no = (F.col("_start") + (F.col("_pos") - F.col("_first")) + 1).cast("long")
    return numbered.select(line_no.alias("line_no"), "year", "name", "age")

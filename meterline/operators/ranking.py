"""Dense global numbering without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the value buckets the numbering works in; one bucket is ordered by one task.
DEFAULT_BUCKET_WIDTH = 1 << 20


def global_row_number(df: DataFrame, order_col: str, out_col: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Number rows 1..n by a unique, non-null integer column, in ascending order.

    A global `row_number()` with no partition sorts every row in one task. Here rows are
    cut into buckets of `bucket_width` consecutive values: a count per bucket and a
    running total over those counts (one row per bucket) give each bucket's first
    number, and rows are numbered within their bucket in parallel.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / bucket_width))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    numbered = bucketed.join(starts, "_bucket").withColumn(out_col, (F.col("_start") + within).cast("int"))
    return numbered.drop("_bucket", "_start")

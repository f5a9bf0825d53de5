"""Loading users into the user dimension without ever duplicating an id.

A user id that appears twice in the dimension doubles that user's bytes in every
join, so the load accepts an id only when the input holds it exactly once, adds only
ids the table does not have yet, and reports every rejected row with its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators.joins import broadcast_if_small
from meterline.sinks import files

REJECT_NULL_ID = "null_id"
REJECT_REPEATED_ID = "repeated_id"


def split_users(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): ids present in exactly one input row are accepted.

    Ids compare exactly. One grouping by id (partially aggregated before the shuffle, so a
    much-repeated id costs little) yields the accepted rows directly; the rows of
    repeated ids are found again with a semi join. Rejected rows keep all their columns
    plus a `reason`.
    """
    rows = users.select(*S.USER_SCHEMA.fieldNames())
    attrs = [c for c in S.USER_SCHEMA.fieldNames() if c != "id"]
    per_id = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in attrs])
    )
    accepted = per_id.where(F.col("_copies") == 1).select(*S.USER_SCHEMA.fieldNames())
    repeated = broadcast_if_small(per_id.where(F.col("_copies") > 1).select("id"))
    rejected = rows.join(repeated, "id", "left_semi").withColumn("reason", F.lit(REJECT_REPEATED_ID)).unionByName(
        rows.where(F.col("id").isNull()).withColumn("reason", F.lit(REJECT_NULL_ID))
    )
    return accepted, rejected


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The dimension table; an absent table reads as empty."""
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], S.USER_SCHEMA)
    return spark.read.schema(S.USER_SCHEMA).parquet(path)


def load_users(spark: SparkSession, users: DataFrame, target_path: str, rejects_path: str | None = None) -> DataFrame:
    """Append accepted users whose id the target lacks; return the rows added.

    Creates the target when absent. Rejected rows that `rejects_path`, when given, lacks are
    appended to it. Running the load again on the same input adds nothing. The returned frame is
    the set of new rows as computed before the write (lazy; do not re-read it after).
    """
    accepted, rejected = split_users(users)
    existing = read_dimension(spark, target_path).select("id").distinct()
    new_rows = accepted.join(existing, "id", "left_anti").select(*S.USER_SCHEMA.fieldNames())
    new_rows.write.mode("append").parquet(target_path)
    if rejects_path:
        if files.path_exists(spark, rejects_path):
            rejected = rejected.exceptAll(spark.read.schema(rejected.schema).parquet(rejects_path))
        rejected.write.mode("append").parquet(rejects_path)
    return new_rows

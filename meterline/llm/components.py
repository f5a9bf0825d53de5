"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.runtime import materialize


def _to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the least of them all, node included.

    With `upward` only neighbours above the node move, and both directions of an edge count;
    without, only neighbours below it.
    """
    if upward:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = edges.join(least, "a")
    if upward:
        out = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the least node reachable, for every node that has an edge.

    `edges` has two columns of numbers, a > b. Every round hangs all nodes nearer to their
    least neighbour; a few rounds leave each under its component's least node.
    """
    edges = materialize(edges.toDF("a", "b").where("a > b").distinct())
    seen = None
    while True:
        edges = materialize(_to_least(_to_least(edges, upward=True), upward=False))
        now = tuple(edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    ends = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(ends.select("node", F.col("node").alias("component")))

"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (itself included).

    Both ways, only larger neighbours move; else only smaller ones do, and the node itself.
    """
    around = links.select("a", "b")
    if both_ways:
        around = around.union(links.select("b", "a")).toDF("a", "b")
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).withColumnRenamed("a", "node")
    near = around.join(smallest, F.col("a") == F.col("node"))
    if both_ways:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
    return moved.filter("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``a, b``: each node that has links, but for the smallest of its component, with that smallest node.

    ``links`` has two long columns.  Rounds of the two star operations contract every
    component to a star; their number grows with the logarithm of its size.  Each
    round is checkpointed to shared storage, so a lost executor costs one round at most.
    """
    shared_root(links.sparkSession)  # names the checkpoint folder where the cluster doesn't
    links = links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, both_ways=True), both_ways=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state

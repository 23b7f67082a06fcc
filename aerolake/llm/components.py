"""Connected components of large graphs as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (``a``, ``b``) can reach, as ``node`` and ``component``.

    Every step links each node's greater neighbours, then its smaller ones,
    to the least node around it, until nothing changes. The number of steps
    grows with the logarithm of a component's length. Nodes of very high
    degree are combined in the aggregation and split in the join.
    """
    checkpoint_dir(edges.sparkSession)

    def least_around(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = both.join(least_around(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The smaller neighbours of a node, and the node, now meet at their least.
        links = links.join(least_around(links), "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")) \
            .select("x.a", "x.b").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionAll(links.select("b", "b").distinct().toDF("node", "component"))

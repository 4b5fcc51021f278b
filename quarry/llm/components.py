"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: A node's neighbours are spread over so many tasks; what they are joined with is one row for each node.
PARTS = 4


def _beside_least(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Pairs (node, component) with ``_least`` of the node. A node may have very many neighbours."""
    copies = least.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return pairs.withColumn("_part", F.pmod(F.xxhash64("component"), F.lit(PARTS))).join(copies, ["node", "_part"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes but these smallest.

    ``links`` has two node columns. Rounds of the large-star and small-star steps turn the graph
    into stars around the smallest nodes: each step links a node's neighbours to the smallest of
    them. The number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns[:2]
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node > component").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("_least"))
        large = (_beside_least(both, least).where("component > node")
                 .select(F.col("component").alias("node"), F.col("_least").alias("component")).distinct())
        least = large.groupBy("node").agg(F.min("component").alias("_least"))
        small = _beside_least(large, least).select("component", "_least", "node")
        edges = stored(small.select(F.col("component").alias("node"), F.col("_least").alias("component"))
                       .unionByName(small.select("node", F.col("_least").alias("component")))
                       .where("node > component").distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now

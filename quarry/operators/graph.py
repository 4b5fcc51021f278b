"""Single-pass analytics over a directed edge list ``edges(src, dst[, weight])``.

Every operator is a plan of projections, ``explode`` and aggregates, so each edge is read
once and aggregates combine map-side before the shuffle; a source holding a large share of the
edges costs one partial row per partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.common import KEY_ROWS, join_salted, parts_by_key, salt_many, scalar_row


def vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids occurring as ``src`` or ``dst`` (column ``node``)."""
    return (edges.select(F.col(src).alias("node"))
            .union(edges.select(F.col(dst).alias("node")))
            .distinct())


def _endpoints(edges: DataFrame, src: str, dst: str, out_value, in_value) -> DataFrame:
    """Each edge as two rows: (src, out_value) and (dst, in_value)."""
    return edges.select(F.inline(F.array(
        F.struct(F.col(src).alias("node"), out_value.alias("v")),
        F.struct(F.col(dst).alias("node"), in_value.alias("v")),
    )))


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """In, out and total degree per node; every edge row counts, a self-loop adds 2."""
    sides = edges.select(F.inline(F.array(
        F.struct(F.col(src).alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col(dst).alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )))
    return (sides.groupBy("node")
            .agg(F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def degree_difference(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Out-degree minus in-degree per node; a self-loop adds 0."""
    sides = _endpoints(edges, src, dst, F.lit(1), F.lit(-1))
    return sides.groupBy("node").agg(F.sum("v").cast("long").alias("diff"))


def degree_difference_histogram(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Number of nodes per out-minus-in degree value (including 0)."""
    return (degree_difference(edges, src, dst).groupBy("diff")
            .agg(F.count(F.lit(1)).alias("node_count")))


def max_out_weight(edges: DataFrame) -> DataFrame:
    """Largest non-zero weight per source; sources with only zero or null weights are absent."""
    return (edges.filter(F.col("weight") != 0)
            .groupBy("src").agg(F.max("weight").alias("max_weight")))


def degree_leaders(edges: DataFrame, min_weight: int = 5) -> DataFrame:
    """Nodes with the highest in ('i'), out ('o') and total ('t') degree over heavy distinct edges.

    Edges are the distinct (src, dst, weight) triples with ``weight >= min_weight``. The three
    leaders come from one aggregate over the unpivoted degree table; ties go to the smallest id.
    """
    heavy = edges.select("src", "dst", "weight").filter(F.col("weight") >= min_weight).distinct()
    deg = degrees(heavy)
    per_kind = deg.select(F.inline(F.array(
        F.struct(F.lit("i").alias("c"), F.col("node"), F.col("in_degree").alias("d")),
        F.struct(F.lit("o").alias("c"), F.col("node"), F.col("out_degree").alias("d")),
        F.struct(F.lit("t").alias("c"), F.col("node"), F.col("degree").alias("d")),
    )))
    best = per_kind.groupBy("c").agg(F.min(F.struct((-F.col("d")).alias("nd"), F.col("node"))).alias("b"))
    return best.select(F.col("b.node").alias("v"), (-F.col("b.nd")).alias("d"), "c")


def distinct_links(edges: DataFrame) -> DataFrame:
    return edges.distinct()


def degree_classes(edges: DataFrame, hub_above: int = 5) -> DataFrame:
    """Per node: total degree, dense rank of that degree (highest is 1), class size, hub flag.

    Ranking runs over the distinct degree values only, a table whose size is bounded by about
    twice the square root of the edge count, so its single-partition window is small. The nodes of a
    common degree are spread over tasks.
    """
    deg = degrees(edges).select("node", "degree")
    classes = deg.groupBy("degree").agg(F.count(F.lit(1)).alias("class_size"))
    ranked = classes.withColumn("degree_rank",
                                F.dense_rank().over(Window.orderBy(F.col("degree").desc())).cast("int"))
    parts = parts_by_key(deg, "degree", KEY_ROWS).where("_parts > 1")
    return (join_salted(salt_many(deg, "degree", "node", parts), ranked, "degree", parts)
            .select("node", "degree", "degree_rank", "class_size",
                    (F.col("degree") > hub_above).alias("hub")))


def degree_index(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Out-degree of every id 0..M (M = largest id) and the manifest of the graph.

    The id range is generated by ``spark.range`` in parallel and joined to the per-source
    counts, so no id list passes through the driver.
    """
    spark = edges.sparkSession
    stats = scalar_row(edges.agg(
        F.greatest(F.max("src"), F.max("dst")).alias("m"), F.count(F.lit(1)).alias("e")))
    max_node = stats["m"]
    manifest = {"node_count": 0 if max_node is None else max_node + 1,
                "edge_count": stats["e"], "max_node": max_node}
    if max_node is None:
        return spark.createDataFrame([], "node long, out_degree long"), manifest
    out = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    ids = spark.range(0, max_node + 1).withColumnRenamed("id", "node")
    index = (ids.join(out, "node", "left")
             .select("node", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))
    return index, manifest


def distinct_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def collapse_reciprocal(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct pairs with one direction of each reciprocal pair kept (the smaller source).

    A pair (a, b) with a > b is removed by an anti-join when (b, a) exists; one-way pairs
    and self-loops keep their direction.
    """
    pairs = distinct_pairs(edges, src, dst)
    forward = pairs.filter(F.col("src") < F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"))
    return pairs.join(forward, ["src", "dst"], "left_anti")


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Each distinct pair with ``reciprocal`` true when its reverse also occurs."""
    pairs = distinct_pairs(edges)
    reverse = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("r"))
    return (pairs.join(reverse, ["src", "dst"], "left")
            .select("src", "dst", F.coalesce("r", F.lit(False)).alias("reciprocal")))


def average_degree(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct nodes, distinct (src, dst) pairs and pairs per node, as one row."""
    n = vertices(edges, src, dst).agg(F.count(F.lit(1)).alias("nodes")).withColumn("_k", F.lit(1))
    e = distinct_pairs(edges, src, dst).agg(F.count(F.lit(1)).alias("edges")).withColumn("_k", F.lit(1))
    return (n.join(e, "_k").drop("_k")
            .withColumn("average_degree", F.try_divide(F.col("edges").cast("double"), F.col("nodes"))))


def split_usable(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): rows with a readable weight, and rows whose weight is null with a reason."""
    good = edges.filter(F.col("weight").isNotNull())
    bad = edges.filter(F.col("weight").isNull()).withColumn("reason", F.lit("weight missing or unreadable"))
    return good, bad

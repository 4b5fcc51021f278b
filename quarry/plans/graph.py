"""Link graph jobs over the ``links(src, dst, weight)`` table of a data folder.

``*_SQL`` constants state the same results in plain SQL over ``links`` for the tests.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quarry.operators import graph as ops
from quarry.operators.iterative import component_sizes
from quarry.session import output_dir
from quarry.sources import io, tables
from quarry.sources.packed import read_packed_graph, write_packed_graph

log = logging.getLogger(__name__)

EDGE_SCHEMA = StructType([StructField("src", LongType()), StructField("dst", LongType()),
                          StructField("weight", IntegerType())])


def link_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vertices(tables.links(spark, data_dir))


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.degrees(tables.links(spark, data_dir))


def degree_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.degree_difference(tables.links(spark, data_dir))


def degree_difference_histogram(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The two-stage edge job: diff per node, then nodes per diff, written as TSV lines."""
    hist = ops.degree_difference_histogram(tables.links(spark, data_dir))
    out = out or output_dir(spark, "degree_difference_histogram")
    io.write_delimited(hist, out, sep="\t", single_file=True, order=["diff"])
    return spark.read.schema("diff long, node_count long").option("sep", "\t").csv(out)


def max_out_weight(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Largest non-zero outgoing weight per source, written as one TSV file."""
    result = ops.max_out_weight(tables.links(spark, data_dir))
    out = out or output_dir(spark, "max_out_weight")
    io.write_delimited(result, out, sep="\t", single_file=True)
    return spark.read.schema("src long, max_weight int").option("sep", "\t").csv(out)


def degree_leaders(spark: SparkSession, data_dir: str, min_weight: int = 5, out: str | None = None) -> DataFrame:
    """Top in/out/total degree nodes over heavy distinct edges, written as CSV with a header."""
    result = ops.degree_leaders(tables.links(spark, data_dir), min_weight=min_weight)
    out = out or output_dir(spark, "degree_leaders")
    io.write_delimited(result, out, sep=",", header=True, single_file=True)
    return spark.read.schema("v long, d long, c string").option("header", "true").csv(out)


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_links(tables.links(spark, data_dir))


def degree_classes(spark: SparkSession, data_dir: str, hub_above: int = 5) -> DataFrame:
    return ops.degree_classes(tables.links(spark, data_dir), hub_above=hub_above)


def degree_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Out-degree of every id 0..max, written as Parquet with a JSON manifest beside it."""
    index, manifest = ops.degree_index(tables.links(spark, data_dir))
    out = out or output_dir(spark, "degree_index")
    index.write.mode("errorifexists").parquet(os.path.join(out, "index"))
    io.write_record(spark, os.path.join(out, "manifest"), manifest)
    log.info("degree index manifest %s", manifest)
    return spark.read.parquet(os.path.join(out, "index"))


def packed_graph_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the link graph as packed binary files, read it back and store edges and degrees as tables.

    One row per record: ``record`` is edge or degree, ``id`` and ``value`` are its two numbers.
    """
    out = out or output_dir(spark, "packed_graph")
    edges, degrees = read_packed_graph(spark, write_packed_graph(tables.links(spark, data_dir), out))
    edges = io.replace_table(spark, edges, "packed_edges", os.path.join(out, "edges"))
    degrees = io.replace_table(spark, degrees, "packed_degrees", os.path.join(out, "degrees"))
    return (edges.select(F.lit("edge").alias("record"), F.col("src").cast("long").alias("id"), F.col("dst").cast("long").alias("value"))
            .unionByName(degrees.select(F.lit("degree").alias("record"), "id", F.col("out_degree").alias("value"))))


PACKED_GRAPH_ROUND_TRIP_SQL = """
SELECT 'edge' AS record, src AS id, dst AS value FROM links
UNION ALL
SELECT 'degree', r.id, COUNT(l.src)
FROM (SELECT UNNEST(generate_series(0, (SELECT MAX(GREATEST(src, dst)) FROM links))) AS id) r LEFT JOIN links l ON l.src = r.id
GROUP BY r.id
"""


def collapse_reciprocal(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.collapse_reciprocal(tables.links(spark, data_dir))


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reciprocal_links(tables.links(spark, data_dir))


def average_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.average_degree(tables.links(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """The group of each node among those that heavy links hold together, and its size."""
    edges = tables.links(spark, data_dir)
    return component_sizes(ops.vertices(edges), edges.where(F.col("weight") >= min_weight))


def ingest_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep rows with a usable weight as the ``edges`` table; set the rest aside with a reason."""
    good, bad = ops.split_usable(tables.links(spark, data_dir))
    out = out or output_dir(spark, "ingest_links")
    edges = io.replace_table(spark, good, "edges", os.path.join(out, "edges"))
    quarantine = io.replace_table(spark, bad, "edges_quarantine", os.path.join(out, "quarantine"))
    log.info("ingest_links: %d good rows, %d bad rows", edges.count(), quarantine.count())
    return edges


def links_text_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write links as headerless TSV and read it back with the declared edge schema."""
    out = out or output_dir(spark, "links_text")
    io.write_delimited(tables.links(spark, data_dir).select("src", "dst", "weight"), out, sep="\t")
    return io.read_delimited(spark, out, EDGE_SCHEMA, sep="\t")


LINK_VERTICES_SQL = """
SELECT DISTINCT node FROM (SELECT src AS node FROM links UNION ALL SELECT dst FROM links)
"""

LINK_DEGREES_SQL = """
WITH s AS (SELECT src AS node, 0 AS i, 1 AS o FROM links UNION ALL SELECT dst, 1, 0 FROM links)
SELECT node, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       CAST(sum(i) + sum(o) AS BIGINT) AS degree
FROM s GROUP BY node
"""

DEGREE_DIFFERENCE_SQL = """
SELECT node, CAST(sum(v) AS BIGINT) AS diff
FROM (SELECT src AS node, 1 AS v FROM links UNION ALL SELECT dst, -1 FROM links) GROUP BY node
"""

DEGREE_DIFFERENCE_HISTOGRAM_SQL = f"""
SELECT diff, count(*) AS node_count FROM ({DEGREE_DIFFERENCE_SQL}) GROUP BY diff
"""

MAX_OUT_WEIGHT_SQL = """
SELECT src, max(weight) AS max_weight FROM links WHERE weight <> 0 GROUP BY src
"""

DEGREE_LEADERS_SQL = """
WITH e AS (SELECT DISTINCT src, dst, weight FROM links WHERE weight >= 5),
s AS (SELECT src AS node, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e),
d AS (SELECT node, sum(i) AS i, sum(o) AS o, sum(i) + sum(o) AS t FROM s GROUP BY node),
k AS (SELECT 'i' AS c, node, i AS d FROM d UNION ALL SELECT 'o', node, o FROM d
      UNION ALL SELECT 't', node, t FROM d)
SELECT node AS v, CAST(d AS BIGINT) AS d, c
FROM (SELECT *, row_number() OVER (PARTITION BY c ORDER BY d DESC, node) AS r FROM k) WHERE r = 1
"""

DISTINCT_LINKS_SQL = "SELECT DISTINCT src, dst, weight FROM links"

DEGREE_CLASSES_SQL = f"""
WITH d AS (SELECT node, degree FROM ({LINK_DEGREES_SQL})),
c AS (SELECT degree, count(*) AS class_size,
             CAST(dense_rank() OVER (ORDER BY degree DESC) AS INTEGER) AS degree_rank
      FROM d GROUP BY degree)
SELECT node, d.degree, degree_rank, class_size, d.degree > 5 AS hub FROM d JOIN c USING (degree)
"""

DEGREE_INDEX_SQL = """
WITH m AS (SELECT greatest(max(src), max(dst)) AS m FROM links),
o AS (SELECT src, count(*) AS c FROM links GROUP BY src)
SELECT g.node, CAST(coalesce(o.c, 0) AS BIGINT) AS out_degree
FROM (SELECT unnest(generate_series(0, (SELECT m FROM m))) AS node) g LEFT JOIN o ON g.node = o.src
"""

COLLAPSE_RECIPROCAL_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM links)
SELECT src, dst FROM p
WHERE NOT (src > dst AND EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src))
"""

RECIPROCAL_LINKS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM links)
SELECT src, dst, EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src) AS reciprocal FROM p
"""

AVERAGE_DEGREE_SQL = f"""
SELECT n.nodes, e.edges, e.edges / n.nodes AS average_degree
FROM (SELECT count(*) AS nodes FROM ({LINK_VERTICES_SQL})) n,
     (SELECT count(*) AS edges FROM (SELECT DISTINCT src, dst FROM links)) e
"""

INGEST_LINKS_SQL = "SELECT src, dst, weight FROM links WHERE weight IS NOT NULL"

LINKS_TEXT_ROUND_TRIP_SQL = "SELECT src, dst, weight FROM links"

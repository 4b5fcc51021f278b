"""Film similarity jobs over stored neighbour pages: flattening, current pages, discovery,
top neighbours, the similarity edge list and its graph metrics.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, iterative, similarity
from quarry.session import output_dir
from quarry.sources import io, responses, tables


def _pages(spark, data_dir):
    return tables.read_table(spark, data_dir, "similar_pages")


def flatten_similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.flatten_pages(_pages(spark, data_dir))


def discover_films(spark: SparkSession, data_dir: str, genre: str = "drama", since: str = "2000-01-01",
                   k: int = 300) -> DataFrame:
    return similarity.discover(tables.films(spark, data_dir, similarity.discoverable(genre, since)), genre, since, k)


def top_neighbours_per_seed(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return similarity.top_neighbours(_pages(spark, data_dir), n)


def similarity_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    seeds = discover_films(spark, data_dir)
    pages = _pages(spark, data_dir).join(seeds, "film_id", "left_semi")
    return seeds, similarity.similarity_edges(seeds, similarity.top_neighbours(pages, 5))


def similarity_graph(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Seeds, their top five stored neighbours, reciprocal pairs collapsed; seeds and edges
    written as CSV files (seeds headerless, edges with header Source,Target)."""
    seeds, edges = similarity_edges(spark, data_dir)
    out = out or output_dir(spark, "similarity_graph")
    io.write_delimited(seeds.select(F.col("film_id").alias("id"), "title"), os.path.join(out, "seeds"),
                       sep=",", single_file=True, order=["id"])
    io.write_delimited(edges.select(F.col("source").alias("Source"), F.col("target").alias("Target")),
                       os.path.join(out, "edges"), sep=",", header=True, single_file=True)
    return spark.read.schema("source long, target long").option("header", "true").csv(os.path.join(out, "edges"))


def similarity_graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = similarity_edges(spark, data_dir)
    edges = edges.cache()
    counts = graph.average_degree(edges, "source", "target").first()
    stats = iterative.path_stats(edges, "source", "target")
    edges.unpersist()
    avg = stats["total"] / stats["pairs"] if stats["pairs"] else None
    return spark.createDataFrame(
        [(counts["nodes"], counts["edges"], counts["average_degree"], stats["diameter"], avg)],
        "nodes long, edges long, average_degree double, diameter long, average_path_length double")


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour pages of the seed films that are still to be fetched, and how often that has failed."""
    return similarity.missing_pages(discover_films(spark, data_dir), _pages(spark, data_dir))


def similarity_pages_from_crawl(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Turn a crawler's stored answers into neighbour pages.

    They are written as ``similar_pages`` under ``out``, so the similarity jobs take ``out`` as data folder.
    """
    pages = responses.parse_pages(tables.read_table(spark, data_dir, "similar_responses"))
    out = out or output_dir(spark, "crawled_pages")
    pages.write.mode("errorifexists").parquet(tables.table_path(out, "similar_pages"))
    return _pages(spark, out).select("fetch_id", "film_id", "page", "fetched_at", "total_results", "results")


_PAGES_OK = "(SELECT * FROM similar_pages WHERE results IS NOT NULL)"

_CURRENT = f"""
SELECT film_id, page, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, max(fetched_at) AS fetched_at,
       arg_max(results, (fetched_at, fetch_id)) AS results
FROM {_PAGES_OK} p GROUP BY film_id, page
"""

UPSERT_SIMILAR_PAGES_SQL = f"""
SELECT film_id, page, fetch_id, fetched_at, CAST(len(results) AS INTEGER) AS n_results FROM ({_CURRENT})
"""

TOP_NEIGHBOURS_PER_SEED_SQL = f"""
WITH l AS (SELECT film_id, page, generate_subscripts(results, 1) AS position, unnest(results).id AS neighbour_id
           FROM ({_CURRENT})),
f AS (SELECT film_id, neighbour_id, min((page, position)) AS first_at FROM l
      WHERE neighbour_id IS NOT NULL AND neighbour_id <> film_id GROUP BY 1, 2),
r AS (SELECT film_id, neighbour_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY first_at) AS INTEGER) AS rank FROM f)
SELECT * FROM r WHERE rank <= 5
"""

DISCOVER_FILMS_SQL = """
SELECT film_id, title, popularity, release_date,
       CAST(row_number() OVER (ORDER BY popularity DESC, film_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT ON (film_id) * FROM films ORDER BY film_id)
WHERE list_contains(genres, 'drama') AND release_date >= DATE '2000-01-01' AND popularity IS NOT NULL
ORDER BY popularity DESC, film_id LIMIT 300
"""

SIMILARITY_GRAPH_SQL = f"""
WITH e AS (SELECT DISTINCT t.film_id AS src, t.neighbour_id AS dst FROM ({TOP_NEIGHBOURS_PER_SEED_SQL}) t
           WHERE t.film_id IN (SELECT film_id FROM ({DISCOVER_FILMS_SQL})))
SELECT src AS source, dst AS target FROM e
WHERE NOT (src > dst AND EXISTS (SELECT 1 FROM e q WHERE q.src = e.dst AND q.dst = e.src))
"""

CRAWL_BACKLOG_SQL = f"""
WITH s AS (SELECT film_id FROM ({DISCOVER_FILMS_SQL})),
t AS (SELECT film_id, arg_max(total_results, (fetched_at, fetch_id)) FILTER (WHERE total_results IS NOT NULL) AS total
      FROM {_PAGES_OK} p GROUP BY film_id),
n AS (SELECT film_id, unnest(generate_series(1, greatest(1, CAST(ceil(coalesce(total, 0) / 20) AS INTEGER)))) AS page
      FROM s LEFT JOIN t USING (film_id))
SELECT film_id, CAST(n.page AS INTEGER) AS page, count(p.fetch_id) AS failed_fetches, max(p.fetched_at) AS last_failed_at
FROM n LEFT JOIN similar_pages p USING (film_id, page)
GROUP BY film_id, n.page HAVING count(p.results) = 0
"""

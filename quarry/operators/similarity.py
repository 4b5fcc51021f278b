"""Stored "similar films" answers: flattening, current pages, top neighbours and discovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions import columns as C
from quarry.operators import graph
from quarry.operators.common import rank_top


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per listed neighbour with its 1-based position; titles with escapes decoded."""
    return pages.select(
        "fetch_id", "film_id", "page", "fetched_at",
        F.posexplode("results").alias("_pos", "_r"),
    ).select(
        "fetch_id", "film_id", "page", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_r.id").alias("neighbour_id"), C.unescape_u4(F.col("_r.title")).alias("neighbour_title"))


def page_winners(pages: DataFrame, extra=("results",)) -> DataFrame:
    """Per (film_id, page), the successful fetch with the latest fetched_at (ties: larger fetch_id).

    A max over a struct ordered by (fetched_at, fetch_id) is order-independent and idempotent,
    so merging batches in any split, or replaying one, gives the same winners.
    """
    ok = pages.filter(F.col("results").isNotNull())
    best = F.max(F.struct("fetched_at", "fetch_id", *extra)).alias("w")
    return ok.groupBy("film_id", "page").agg(best).select(
        "film_id", "page", "w.fetch_id", "w.fetched_at", *[f"w.{c}" for c in extra])


def current_pages(pages: DataFrame) -> DataFrame:
    """Current stored pages with their neighbour counts."""
    return page_winners(pages).select(
        "film_id", "page", "fetch_id", "fetched_at", F.size("results").cast("int").alias("n_results"))


def top_neighbours(pages: DataFrame, n: int = 5) -> DataFrame:
    """Each seed's first ``n`` neighbours from its current pages, in page then position order.

    The seed itself and null ids are skipped and a neighbour listed twice keeps its first place.
    The per-seed limit runs as a window group limit, so only ``n`` rows per seed survive the sort.
    """
    current = page_winners(pages)
    listed = current.select("film_id", "page", F.posexplode("results").alias("position", "r")).select(
        "film_id", "page", "position", F.col("r.id").alias("neighbour_id"))
    kept = listed.filter(F.col("neighbour_id").isNotNull() & (F.col("neighbour_id") != F.col("film_id")))
    first = kept.groupBy("film_id", "neighbour_id").agg(F.min(F.struct("page", "position")).alias("at"))
    w = Window.partitionBy("film_id").orderBy("at")
    return (first.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select("film_id", "neighbour_id", "rank"))


def discoverable(genre: str = "drama", since: str = "2000-01-01") -> Column:
    """Holds for films with a popularity that list ``genre`` and came out on or after ``since``."""
    return (F.array_contains("genres", genre) & (F.col("release_date") >= F.lit(dt.date.fromisoformat(since)))
            & F.col("popularity").isNotNull())


def discover(films: DataFrame, genre: str = "drama", since: str = "2000-01-01", k: int = 300) -> DataFrame:
    """The ``k`` most popular films listing ``genre`` released on or after ``since``."""
    kept = films.filter(discoverable(genre, since))
    top = rank_top(kept, [F.col("popularity").desc(), F.col("film_id")], k)
    return top.select("film_id", "title", "popularity", "release_date", F.col("rank").cast("int"))


def similarity_edges(seeds: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Edges seed -> neighbour for the given seeds, reciprocal pairs collapsed."""
    edges = neighbours.join(seeds.select("film_id"), "film_id", "left_semi").select(
        F.col("film_id").alias("src"), F.col("neighbour_id").alias("dst"))
    return graph.collapse_reciprocal(edges).select(F.col("src").alias("source"), F.col("dst").alias("target"))


def missing_pages(seeds: DataFrame, pages: DataFrame, page_size: int = 20) -> DataFrame:
    """Pages of the seeds' neighbours that no fetch has brought yet: (film_id, page, failed_fetches, last_failed_at).

    How many pages a seed has follows from ``total_results`` of its latest successful fetch; page 1 is
    always needed.
    """
    asked = pages.join(seeds.select("film_id"), "film_id", "left_semi")
    tried = asked.groupBy("film_id", "page").agg(
        F.count(F.lit(1)).alias("failed_fetches"), F.max("fetched_at").alias("last_failed_at"),
        F.max(F.when(F.col("results").isNotNull(), F.struct("fetched_at", "fetch_id", "total_results"))).alias("_stored"))
    totals = tried.groupBy("film_id").agg(F.max("_stored").alias("_latest"))
    last = F.greatest(F.lit(1), F.ceil(F.coalesce("_latest.total_results", F.lit(0)) / page_size).cast("int"))
    needed = seeds.select("film_id").join(totals, "film_id", "left").select(
        "film_id", F.explode(F.sequence(F.lit(1), last)).alias("page"))
    return (needed.join(tried, ["film_id", "page"], "left").where("_stored IS NULL")
            .select("film_id", "page", F.coalesce("failed_fetches", F.lit(0)).cast("long").alias("failed_fetches"), "last_failed_at"))

"""Film catalog reports: jobs that read a data folder and return the report.

Each ``*_SQL`` constant states the same report in plain SQL over the raw tables (``films``,
``film_cast``); the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import catalog as ops
from quarry.operators.common import stable
from quarry.session import output_dir
from quarry.sources import io, tables

log = logging.getLogger(__name__)

PAIRS_VIEW = "collaboration_pairs"


def members_with_film_count(spark: SparkSession, data_dir: str, n: int = 2, k: int = 10) -> DataFrame:
    return ops.members_with_film_count(tables.film_cast(spark, data_dir), n=n, k=k)


def top_cast_by_score(spark: SparkSession, data_dir: str, min_score: int = 40, min_films: int = 3,
                      k: int = 10) -> DataFrame:
    return ops.top_cast_by_score(tables.films(spark, data_dir), tables.film_cast(spark, data_dir),
                                 min_score=min_score, min_films=min_films, k=k)


def cast_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cast_member_pairs(tables.film_cast(spark, data_dir))


def collaboration_pairs(spark: SparkSession, data_dir: str, min_shared: int = 3, min_avg: float = 50) -> DataFrame:
    return ops.collaboration_pairs(tables.films(spark, data_dir), tables.film_cast(spark, data_dir),
                                   min_shared=min_shared, min_avg=min_avg)


def best_collaborators_report(spark: SparkSession, data_dir: str, k: int = 5) -> dict:
    """The collaboration report: the pair view, its schema, its overall mean and the top members."""
    film_cast = tables.film_cast(spark, data_dir)
    pairs = stable(ops.collaboration_pairs(tables.films(spark, data_dir), film_cast))
    pairs.createOrReplaceTempView(PAIRS_VIEW)
    view = spark.table(PAIRS_VIEW)
    columns = [(c.name, c.dataType) for c in spark.catalog.listColumns(PAIRS_VIEW)]
    mean = view.agg(F.avg("average_movie_score").alias("m")).first()["m"]
    top = ops.best_collaborators(view, film_cast, k=k)
    log.info("view %s columns %s; mean average_movie_score %s", PAIRS_VIEW, columns, mean)
    return {"view": PAIRS_VIEW, "columns": columns, "mean_average_movie_score": mean, "top": top}


def best_collaborators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cast members ranked by the mean score of their good collaborations (top ``k``)."""
    return best_collaborators_report(spark, data_dir, k=k)["top"]


def lowest_scored_films(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return ops.lowest_scored_films(tables.films(spark, data_dir, F.col("score").isNotNull()), k=k)


def mean_score_at_least(spark: SparkSession, data_dir: str, minimum: int = 5) -> DataFrame:
    return ops.mean_score_at_least(tables.films(spark, data_dir, F.col("score") >= minimum), minimum=minimum)


def score_extent_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.score_extent_by_genre(tables.films(spark, data_dir))


def flag_above_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    films = tables.films(spark, data_dir).select("film_id", "score")
    return ops.flag_above_mean(films, "score", "above_mean")


def cast_filmographies(spark: SparkSession, data_dir: str, buckets: int | None = None, out: str | None = None) -> DataFrame:
    """List every member's films from tables that are stored in buckets by film, so that joining them moves no row."""
    out = out or output_dir(spark, "films_in_buckets")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    films = io.replace_table(spark, tables.films(spark, data_dir), "films_by_id", os.path.join(out, "films"), "film_id", buckets=buckets)
    credits = io.replace_table(spark, tables.film_cast(spark, data_dir).select("film_id", "cast_id", "cast_name").distinct(), "credits_by_film",
                               os.path.join(out, "credits"), "film_id", buckets=buckets)
    return ops.filmographies(films, credits)



_FILMS = "(SELECT DISTINCT ON (film_id) * FROM films ORDER BY film_id)"
_MEMBERS = "(SELECT film_id, cast_id, min(cast_name) AS name FROM film_cast GROUP BY 1, 2)"

MEMBERS_WITH_FILM_COUNT_SQL = f"""
SELECT cast_id, min(name) AS cast_name, count(*) AS movie_count
FROM {_MEMBERS} m GROUP BY cast_id HAVING count(*) = 2
ORDER BY cast_name ASC NULLS LAST, cast_id LIMIT 10
"""

TOP_CAST_BY_SCORE_SQL = f"""
SELECT cast_id, min(name) AS cast_name,
       avg(CASE WHEN f.score >= 40 THEN f.score END) AS average_score,
       count(CASE WHEN f.score >= 40 THEN 1 END) AS movie_count
FROM {_MEMBERS} m LEFT JOIN {_FILMS} f USING (film_id)
GROUP BY cast_id HAVING count(CASE WHEN f.score >= 40 THEN 1 END) >= 3
ORDER BY round(average_score, 9) DESC, cast_name ASC NULLS LAST, cast_id LIMIT 10
"""

CAST_MEMBER_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT film_id, cast_id FROM film_cast)
SELECT a.film_id, a.cast_id AS cast_member_id1, b.cast_id AS cast_member_id2
FROM m a JOIN m b ON a.film_id = b.film_id AND a.cast_id < b.cast_id
"""

COLLABORATION_PAIRS_SQL = f"""
WITH m AS (SELECT DISTINCT c.film_id, c.cast_id, f.score
           FROM film_cast c JOIN {_FILMS} f ON c.film_id = f.film_id WHERE f.score IS NOT NULL)
SELECT a.cast_id AS cast_member_id1, b.cast_id AS cast_member_id2,
       count(*) AS movie_count, avg(a.score) AS average_movie_score
FROM m a JOIN m b ON a.film_id = b.film_id AND a.cast_id < b.cast_id
GROUP BY 1, 2 HAVING count(*) >= 3 AND avg(a.score) >= 50
"""

BEST_COLLABORATORS_SQL = f"""
WITH p AS ({COLLABORATION_PAIRS_SQL}),
s AS (SELECT id AS cast_member_id, avg(average_movie_score) AS collaboration_score
      FROM (SELECT cast_member_id1 AS id, average_movie_score FROM p
            UNION ALL SELECT cast_member_id2, average_movie_score FROM p) GROUP BY id),
n AS (SELECT cast_id, min(cast_name) AS cast_name FROM film_cast GROUP BY cast_id)
SELECT s.cast_member_id, n.cast_name, s.collaboration_score
FROM s LEFT JOIN n ON s.cast_member_id = n.cast_id
ORDER BY round(collaboration_score, 9) DESC, cast_name ASC NULLS LAST, cast_member_id LIMIT 5
"""

LOWEST_SCORED_FILMS_SQL = f"""
SELECT film_id, title, score,
       CAST(row_number() OVER (ORDER BY score, title ASC NULLS FIRST, film_id) AS INTEGER) AS rank
FROM {_FILMS} f WHERE score IS NOT NULL
ORDER BY score, title ASC NULLS FIRST, film_id LIMIT 5
"""

MEAN_SCORE_AT_LEAST_SQL = f"""
SELECT avg(score) AS mean_score, count(*) AS films FROM {_FILMS} f WHERE score >= 5
"""

SCORE_EXTENT_BY_GENRE_SQL = f"""
WITH g AS (SELECT DISTINCT film_id, score, unnest(genres) AS genre FROM {_FILMS} f)
SELECT genre, count(*) AS films, count(score) AS scored, min(score) AS min_score,
       max(score) AS max_score, CAST(sum(score) AS BIGINT) AS sum_score, avg(score) AS mean_score
FROM g WHERE genre IS NOT NULL GROUP BY genre
"""

FLAG_ABOVE_MEAN_SCORE_SQL = f"""
SELECT film_id, score, CAST(score > (SELECT avg(score) FROM {_FILMS} x) AS INTEGER) AS above_mean
FROM {_FILMS} f
"""

CAST_FILMOGRAPHIES_SQL = f"""
WITH m AS (SELECT DISTINCT c.cast_id, f.film_id, f.title, f.release_date, f.score FROM film_cast c JOIN {_FILMS} f ON c.film_id = f.film_id),
n AS (SELECT cast_id, min(cast_name) AS cast_name FROM film_cast GROUP BY cast_id)
SELECT m.cast_id, CAST(row_number() OVER w AS INTEGER) AS film_number, cast_name, film_id, title, release_date, score, avg(score) OVER w AS mean_score_so_far
FROM m JOIN n USING (cast_id) WINDOW w AS (PARTITION BY m.cast_id ORDER BY release_date NULLS LAST, film_id ROWS UNBOUNDED PRECEDING)
"""

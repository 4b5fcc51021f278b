"""Film overview search jobs: postings, term counts and proximity matches.

``*_SQL`` constants state the same results in DuckDB SQL over ``films`` for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.session import output_dir
from quarry.sources import tables


def _overviews(spark, data_dir):
    # Copies of a film are identical, so text work runs before any dedupe and only small
    # results (ids, postings keyed by film and position) are made distinct.
    return tables.read_table(spark, data_dir, "films").select("film_id", "overview")


def build_overview_postings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Postings of overview tokens, stored sorted by term for lookups.

    The range partitioning uses (term, film_id), so a very common term spreads over several
    files instead of landing whole in one task.
    """
    posts = text.postings(_overviews(spark, data_dir).dropDuplicates(["film_id"]), "film_id", "overview")
    posts = posts.select("film_id", F.col("pos").cast("int").alias("pos"), "term")
    out = out or output_dir(spark, "overview_postings")
    posts.repartitionByRange("term", "film_id").sortWithinPartitions("term", "film_id", "pos").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def count_term_matches(spark: SparkSession, data_dir: str, term: str = "fight", index: str | None = None) -> DataFrame:
    """Number of films whose overview has ``term``, from the texts or from stored postings under ``index``."""
    if index:
        return text.indexed_term_matches(spark.read.parquet(index), "film_id", term)
    return text.count_term_matches(_overviews(spark, data_dir), "film_id", "overview", term)


def match_near(spark: SparkSession, data_dir: str, a: str = "love", b: str = "story", distance: int = 5, index: str | None = None) -> DataFrame:
    """Films whose overview has ``a`` near ``b``, from the texts or from stored postings under ``index``."""
    if index:
        return text.indexed_near(spark.read.parquet(index), "film_id", a, b, distance)
    return text.match_near(_overviews(spark, data_dir), "film_id", "overview", a, b, distance)


def search_films(spark: SparkSession, data_dir: str, query: str = "love story", k: int = 10) -> DataFrame:
    """The films whose overviews have all words of ``query``, the most relevant first."""
    found = text.most_relevant(_overviews(spark, data_dir), "film_id", "overview", query, k)
    titles = tables.read_table(spark, data_dir, "films").select("film_id", "title").join(
        F.broadcast(found.select("film_id")), "film_id", "left_semi").dropDuplicates(["film_id"])
    return found.join(titles, "film_id").select("rank", "film_id", "title", "relevance")


_TOKENS = r"""
SELECT film_id, list_transform(regexp_extract_all(coalesce(overview, ''), '[A-Za-z0-9\x{80}-\x{10FFFF}]+'),
       lambda t: translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS toks
FROM (SELECT DISTINCT ON (film_id) film_id, overview FROM films ORDER BY film_id)
"""

BUILD_OVERVIEW_POSTINGS_SQL = f"""
SELECT film_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS term FROM ({_TOKENS})
"""

COUNT_TERM_MATCHES_SQL = f"SELECT 'fight' AS term, count(*) AS films FROM ({_TOKENS}) WHERE list_contains(toks, 'fight')"

MATCH_NEAR_SQL = f"""
WITH p AS ({BUILD_OVERVIEW_POSTINGS_SQL})
SELECT DISTINCT a.film_id FROM p a JOIN p b ON a.film_id = b.film_id
WHERE a.term = 'love' AND b.term = 'story' AND abs(a.pos - b.pos) BETWEEN 1 AND 6
"""

SEARCH_FILMS_SQL = f"""
WITH d AS (SELECT film_id, len(toks) AS l, len(list_filter(toks, lambda t: t = 'love')) AS a,
                  len(list_filter(toks, lambda t: t = 'story')) AS b FROM ({_TOKENS}) WHERE len(toks) > 0),
s AS (SELECT count(*) AS n, avg(l) AS m, count(*) FILTER (WHERE a > 0) AS na, count(*) FILTER (WHERE b > 0) AS nb FROM d),
r AS (SELECT film_id, ln(1 + (n - na + 0.5) / (na + 0.5)) * 2.2 * a / (a + 0.3 + 0.9 * l / m)
                    + ln(1 + (n - nb + 0.5) / (nb + 0.5)) * 2.2 * b / (b + 0.3 + 0.9 * l / m) AS relevance
      FROM d, s WHERE a > 0 AND b > 0)
SELECT CAST(row_number() OVER (ORDER BY round(relevance, 9) DESC, film_id) AS INTEGER) AS rank, film_id, title, relevance
FROM r JOIN (SELECT DISTINCT film_id, title FROM films) USING (film_id) ORDER BY rank LIMIT 10
"""

"""Corpus and catalog loading jobs: the bigram ratio report and the film catalog load.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables for the tests.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import corpus
from quarry.operators.common import stable
from quarry.session import output_dir
from quarry.sources import io, tables

log = logging.getLogger(__name__)


def bigram_ratio_top(spark: SparkSession, data_dir: str, min_occurrences: int = 300, min_books: int = 12,
                     k: int = 15, out: str | None = None) -> DataFrame:
    """Top ``k`` bigrams by occurrences per book over frequent yearly rows, written as TSV lines.

    The input may be a folder or glob of count files; here it is the table's Parquet path.
    """
    counts = spark.read.parquet(tables.table_path(data_dir, "bigram_counts"))
    top = corpus.bigram_ratio_top(counts, min_occurrences, min_books, k)
    out = out or output_dir(spark, "bigram_ratio_top")
    io.write_delimited(top, out, sep="\t", single_file=True)
    return top


def bigram_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly use of the top bigrams as chart lines on linear, square-root and log axes."""
    counts = tables.read_table(spark, data_dir, "bigram_counts")
    return corpus.trend_chart(corpus.yearly_trend(counts, stable(corpus.bigram_ratio_top(counts))))


def films_csv_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the film catalog without its genres as CSV files and return what reading them gives."""
    films = tables.read_table(spark, data_dir, "films").select(
        "film_id", "title", "score", "release_date", "popularity", "vote_count", "overview")
    return io.read_csv(spark, io.write_csv(films, out or output_dir(spark, "films_csv")), films.schema)


def load_film_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load films and credits as distinct rows into named tables laid out for lookups.

    ``films`` is clustered by film_id; ``film_cast`` is written twice, clustered by film_id and
    by cast_id, so lookups on either key read few files. The second column of each clustering
    key lets a prolific person or a huge cast span several files. A second load replaces the
    tables.
    """
    out = out or output_dir(spark, "film_catalog")
    report = []
    for name, layouts in (("films", [("films", ("film_id",))]),
                          ("film_cast", [("film_cast", ("film_id", "cast_id")),
                                         ("film_cast_by_cast", ("cast_id", "film_id"))])):
        raw = tables.read_table(spark, data_dir, name)
        rows_read = raw.count()
        kept = raw.distinct()
        written = None
        for table_name, key in layouts:
            written = io.replace_table(spark, kept, table_name, os.path.join(out, table_name), cluster_by=key)
        rows_kept = written.count()
        report.append((name, rows_read, rows_kept, rows_read - rows_kept))
    log.info("film catalog load: %s", report)
    return spark.createDataFrame(report, "table string, rows_read long, rows_kept long, repeats_dropped long")


BIGRAM_RATIO_TOP_SQL = """
SELECT bigram, CAST(sum(occurrences) AS DOUBLE) / sum(books) AS occur_per_book
FROM bigram_counts WHERE occurrences >= 300 AND books >= 12
GROUP BY bigram ORDER BY occur_per_book DESC, bigram LIMIT 15
"""

BIGRAM_TREND_CHART_SQL = f"""
WITH y AS (SELECT year, sum(occurrences) AS total FROM bigram_counts GROUP BY year),
u AS (SELECT bigram, year, sum(occurrences) AS n FROM bigram_counts GROUP BY bigram, year),
g AS (SELECT bigram, unnest(generate_series((SELECT min(year) FROM y), (SELECT max(year) FROM y))) AS year FROM ({BIGRAM_RATIO_TOP_SQL})),
t AS (SELECT bigram, year, CAST(coalesce(n, 0) AS BIGINT) AS occurrences, coalesce(1000000.0 * n / total, 0) AS m
      FROM g LEFT JOIN u USING (bigram, year) LEFT JOIN y USING (year)),
r AS (SELECT *, max(m) OVER () AS p, min(year) OVER () AS y0, max(year) OVER () AS y1 FROM t)
SELECT bigram, CAST(year AS INTEGER) AS year, occurrences, m AS per_million,
       CASE WHEN y1 = y0 THEN 80.0 ELSE 80 + 620 * (year - y0) / (y1 - y0) END AS x, 570 - 550 * m / p AS y_linear,
       570 - 550 * sqrt(m / p) AS y_sqrt, CASE WHEN p <= 0.1 THEN 570.0 ELSE 570 - 550 * ln(greatest(m, 0.1) / 0.1) / ln(p / 0.1) END AS y_log
FROM r
"""

LOAD_FILM_CATALOG_SQL = """
SELECT 'films' AS "table", (SELECT count(*) FROM films) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM films)) AS rows_kept,
       (SELECT count(*) FROM films) - (SELECT count(*) FROM (SELECT DISTINCT * FROM films)) AS repeats_dropped
UNION ALL
SELECT 'film_cast', (SELECT count(*) FROM film_cast), (SELECT count(*) FROM (SELECT DISTINCT * FROM film_cast)),
       (SELECT count(*) FROM film_cast) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_cast))
"""

FILMS_CSV_ROUND_TRIP_SQL = """
SELECT film_id, title, score, release_date, popularity, vote_count, overview FROM films
"""

"""Corpus statistics over yearly n-gram counts ``(bigram, year, occurrences, books)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions import columns as C
from quarry.operators.common import rank_top, scalar_row


def frequent_rows(counts: DataFrame, min_occurrences: int = 300, min_books: int = 12) -> DataFrame:
    """Rows judged alone: occurrences and books at least the given minimums."""
    return counts.filter((F.col("occurrences") >= min_occurrences) & (F.col("books") >= min_books))


def ratio_sums(rows: DataFrame) -> DataFrame:
    """Exact integer sums per bigram (combined map-side before the shuffle)."""
    return rows.groupBy("bigram").agg(F.sum("occurrences").alias("occurrences"), F.sum("books").alias("books"))


def top_ratio(sums: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` bigrams with the largest sum(occurrences) / sum(books), ties by bigram."""
    ratio = sums.select("bigram", (F.col("occurrences").cast("double") / F.col("books")).alias("occur_per_book"))
    top = rank_top(ratio, [F.col("occur_per_book").desc(), F.col("bigram")], k)
    return top.select("bigram", "occur_per_book")


def bigram_ratio_top(counts: DataFrame, min_occurrences: int = 300, min_books: int = 12, k: int = 15) -> DataFrame:
    return top_ratio(ratio_sums(frequent_rows(counts, min_occurrences, min_books)), k)


def yearly_trend(counts: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Use of each of a few ``bigrams`` in every year of ``counts``: (bigram, year, occurrences, per_million).

    Years without rows are filled with 0. Each side is summed by year before they meet.
    """
    years = scalar_row(counts.agg(F.min("year").alias("first"), F.max("year").alias("last")))
    every = F.explode(F.sequence(F.lit(years["first"]).cast("int"), F.lit(years["last"]).cast("int"))).alias("year")
    totals = counts.groupBy("year").agg(F.sum("occurrences").alias("_all"))
    used = counts.join(bigrams, "bigram", "left_semi").groupBy("bigram", "year").agg(F.sum("occurrences").alias("occurrences"))
    share = F.try_divide(F.col("occurrences") * F.lit(1e6), F.col("_all"))
    return (bigrams.select("bigram", every).join(used, ["bigram", "year"], "left").join(totals, "year", "left")
            .select("bigram", "year", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                    F.coalesce(share, F.lit(0.0)).alias("per_million")))


def trend_chart(trend: DataFrame) -> DataFrame:
    """Chart coordinates of a trend: x from the year, y from the use on three kinds of axis.

    Takes the rows of ``yearly_trend``, which are few, so one window over all of them finds the ranges.
    """
    whole = Window.partitionBy(F.lit(0))
    ranged = trend.select("*", F.min("year").over(whole).alias("_y0"), F.max("year").over(whole).alias("_y1"),
                          F.max("per_million").over(whole).alias("_peak"))
    return ranged.select(
        "bigram", "year", "occurrences", "per_million", C.linear_scale("year", "_y0", "_y1", 80, 700).alias("x"),
        C.linear_scale("per_million", F.lit(0.0), "_peak", 570, 20).alias("y_linear"),
        C.sqrt_scale("per_million", F.lit(0.0), "_peak", 570, 20).alias("y_sqrt"),
        C.log_scale("per_million", F.lit(0.1), "_peak", 570, 20).alias("y_log"))

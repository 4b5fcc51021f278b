"""Relational reports over a film catalog and its cast credits.

Inputs are ``films(film_id, title, score, ...)`` with one row per film and the raw credits
``film_cast(film_id, cast_id, cast_name, ...)``. A membership is a distinct (film_id, cast_id)
pair; a cast member's name is the smallest non-null name recorded for the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.common import pairs_within_groups, rank_top, scalar_row, stable

SCORE_DECIMALS = 9
# Members of a film up to which all of its pairs are made.
CAST_ROWS = 500


def named_memberships(film_cast: DataFrame) -> DataFrame:
    """Distinct (film_id, cast_id) with the smallest name of that credit (``name``)."""
    return film_cast.groupBy("film_id", "cast_id").agg(F.min("cast_name").alias("name"))


def memberships(film_cast: DataFrame) -> DataFrame:
    return film_cast.select("film_id", "cast_id").distinct()


def members_with_film_count(film_cast: DataFrame, n: int = 2, k: int = 10) -> DataFrame:
    """Members credited in exactly ``n`` distinct films, first ``k`` by name then id."""
    per_member = (
        named_memberships(film_cast).groupBy("cast_id")
        .agg(F.min("name").alias("cast_name"), F.count(F.lit(1)).alias("movie_count"))
        .filter(F.col("movie_count") == n)
    )
    return rank_top(per_member, [F.col("cast_name").asc_nulls_last(), F.col("cast_id")], k).select(
        "cast_id", "cast_name", "movie_count")


def top_cast_by_score(films: DataFrame, film_cast: DataFrame, min_score: int = 40,
                      min_films: int = 3, k: int = 10) -> DataFrame:
    """Members with the best mean score over their films scoring at least ``min_score``.

    Low-scoring films are removed before counting. Names come from every credit of the id,
    so the credits are joined to the scores with a left join and aggregated once.
    """
    scores = films.select("film_id", "score").filter(F.col("score").isNotNull())
    good = F.col("score") >= min_score
    per_member = (
        named_memberships(film_cast).join(scores, "film_id", "left")
        .groupBy("cast_id")
        .agg(F.min("name").alias("cast_name"),
             F.count(F.when(good, 1)).alias("movie_count"),
             F.avg(F.when(good, F.col("score"))).alias("average_score"))
        .filter(F.col("movie_count") >= min_films)
    )
    order = [F.round("average_score", SCORE_DECIMALS).desc(), F.col("cast_name").asc_nulls_last(),
             F.col("cast_id")]
    return rank_top(per_member, order, k).select("cast_id", "cast_name", "average_score", "movie_count")


def cast_member_pairs(film_cast: DataFrame) -> DataFrame:
    """Every pair of different members of a film, ``cast_member_id1 < cast_member_id2``.

    Films with very large casts are split across tasks (see ``pairs_within_groups``).
    """
    pairs = pairs_within_groups(memberships(film_cast), "film_id", "cast_id")
    return pairs.select("film_id", F.col("cast_id1").alias("cast_member_id1"),
                        F.col("cast_id2").alias("cast_member_id2"))


def collaboration_pairs(films: DataFrame, film_cast: DataFrame, min_shared: int = 3,
                        min_avg: float = 50) -> DataFrame:
    """Member pairs sharing at least ``min_shared`` scored films averaging at least ``min_avg``.

    Films with at most ``CAST_ROWS`` members are paired outright, so their pairs grow with the credits. Of
    larger films, only pairs that can reach ``min_shared`` are counted: with all films in one order, smallest
    cast first, members who share ``min_shared`` films share one that is not among the last ``min_shared - 1``
    of either. So only the others are paired, and each pair found is checked on the large films of the member
    who has fewer.
    """
    scored = stable(memberships(film_cast).join(films.select("film_id", "score").filter(F.col("score").isNotNull()), "film_id"))
    sized = scored.join(scored.groupBy("film_id").agg(F.count(F.lit(1)).alias("_size")), "film_id")
    small, large = sized.where(F.col("_size") <= CAST_ROWS), stable(sized.where(F.col("_size") > CAST_ROWS).select("film_id", "cast_id", "score"))
    pair = ["cast_id1", "cast_id2"]
    shared = pairs_within_groups(small, "film_id", "cast_id", left_cols=("score",)).select(*pair, F.col("score1").alias("score"))
    if not large.isEmpty():
        many = large.groupBy("cast_id").agg(F.count(F.lit(1)).alias("_films"))
        place = F.row_number().over(Window.partitionBy("cast_id").orderBy(F.desc("_size"), F.desc("film_id")))
        first = sized.join(many, "cast_id").withColumn("_place", place).where(F.col("_place") >= min_shared)
        found = pairs_within_groups(first, "film_id", "cast_id", left_cols=("_films",), right_cols=("_films",))
        fewer = F.col("_films1") <= F.col("_films2")
        found = found.select(F.when(fewer, F.col("cast_id1")).otherwise(F.col("cast_id2")).alias("cast_id"),
                             F.when(fewer, F.col("cast_id2")).otherwise(F.col("cast_id1")).alias("_other")).distinct()
        both = found.join(large, "cast_id").join(large.select("film_id", F.col("cast_id").alias("_other")), ["film_id", "_other"], "left_semi")
        shared = shared.union(both.select(F.least("cast_id", "_other"), F.greatest("cast_id", "_other"), "score"))
    return (
        shared.groupBy(F.col("cast_id1").alias("cast_member_id1"), F.col("cast_id2").alias("cast_member_id2"))
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("score").alias("average_movie_score"))
        .filter((F.col("movie_count") >= min_shared) & (F.col("average_movie_score") >= min_avg))
    )


def member_names(film_cast: DataFrame) -> DataFrame:
    return film_cast.groupBy("cast_id").agg(F.min("cast_name").alias("cast_name"))


def best_collaborators(pairs: DataFrame, film_cast: DataFrame, k: int = 5) -> DataFrame:
    """Members ranked by the unweighted mean of the pair means they take part in.

    Each pair is read once and unfolded into its two members, so the pair table is not
    scanned twice.
    """
    sides = pairs.select(
        F.explode(F.array("cast_member_id1", "cast_member_id2")).alias("cast_member_id"),
        "average_movie_score")
    scores = sides.groupBy("cast_member_id").agg(F.avg("average_movie_score").alias("collaboration_score"))
    named = scores.join(member_names(film_cast).withColumnRenamed("cast_id", "cast_member_id"),
                        "cast_member_id", "left")
    order = [F.round("collaboration_score", SCORE_DECIMALS).desc(), F.col("cast_name").asc_nulls_last(),
             F.col("cast_member_id")]
    return rank_top(named, order, k).select("cast_member_id", "cast_name", "collaboration_score")


def lowest_scored_films(films: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest-scored films, ties by title as stored (null first) then id."""
    order = [F.col("score"), F.col("title").asc_nulls_first(), F.col("film_id")]
    top = rank_top(films.filter(F.col("score").isNotNull()), order, k)
    return top.select("film_id", "title", "score", F.col("rank").cast("int").alias("rank"))


def mean_score_at_least(films: DataFrame, minimum: int = 5) -> DataFrame:
    return films.filter(F.col("score") >= minimum).agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("films"))


def score_extent_by_genre(films: DataFrame) -> DataFrame:
    """Score extent per genre; a film counts once per distinct non-null genre it lists."""
    genres = F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))
    per_genre = films.select("film_id", "score", F.explode(genres).alias("genre"))
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("score").alias("scored"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum(F.col("score").cast("long")).alias("sum_score"),
        F.avg("score").alias("mean_score"),
    )


def flag_above_mean(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds ``out`` = 1 where ``col`` is strictly above its mean over all rows, else 0.

    The mean is one aggregate row, read as a literal, so no join is needed.
    """
    mean = scalar_row(df.agg(F.avg(col).alias("m")))["m"]
    if mean is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, (F.col(col) > F.lit(float(mean))).cast("int"))


def filmographies(films: DataFrame, film_cast: DataFrame) -> DataFrame:
    """Every member's films in order of release, numbered, with the mean score up to each.

    ``films`` has each film once and ``film_cast`` each membership. A member may have very many films:
    credits are cut into ranges in order, each range counts its own, and what stands before it is added.
    """
    rows = film_cast.select("film_id", "cast_id").distinct().join(films.select("film_id", "title", "release_date", "score"), "film_id")
    order = ["cast_id", F.col("release_date").isNull(), "release_date", "film_id"]
    ranges = stable(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    own = ranges.groupBy("cast_id", "_range").agg(F.count(F.lit(1)).alias("_n"), F.count("score").alias("_scored"), F.sum("score").alias("_sum"))
    earlier = Window.partitionBy("cast_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = own.select("cast_id", "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_n", "_scored", "_sum")])
    here = Window.partitionBy("cast_id", "_range").orderBy(*order[1:])
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_sum") + F.coalesce(F.sum("score").over(so_far), F.lit(0))
    return ranges.join(before.join(member_names(film_cast), "cast_id"), ["cast_id", "_range"]).select(
        "cast_id", (F.col("_n") + F.row_number().over(here)).cast("int").alias("film_number"), "cast_name", "film_id", "title", "release_date", "score",
        F.try_divide(total.cast("double"), F.col("_scored") + F.count("score").over(so_far)).alias("mean_score_so_far"))

"""Reshaping and chart-data preparation: unpivot, nesting, ordinal indexes, per-key series,
quantile bins, rankings and axis scales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions import columns as C
from quarry.operators.common import KEY_ROWS, join_salted, parts_by_key, salt_many, scalar_row, with_row_number
from quarry.sources.tables import not_blank


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str], index_name: str,
                     value_name: str, labels: Sequence | None = None) -> DataFrame:
    """One row per input row and measure; ``labels`` name each measure (default: its column)."""
    labels = list(labels) if labels is not None else list(measures)
    pairs = F.array(*[F.struct(F.lit(lbl).alias(index_name), F.col(m).alias(value_name))
                      for lbl, m in zip(labels, measures)])
    return df.select(*ids, F.inline(pairs))


def ordinal_index(df: DataFrame, col: str, order: str) -> DataFrame:
    """0-based index of each distinct value of ``col`` by its smallest ``order``.

    The numbering runs over the distinct values only (one row each), with the distributed
    numbering, so no single task has to hold every distinct value.
    """
    firsts = df.filter(not_blank(col)).groupBy(col).agg(F.min(order).alias(f"first_{order}"))
    numbered = with_row_number(firsts, [F.col(f"first_{order}"), F.col(col)], "index", start=0)
    return numbered.withColumn("index", F.col("index").cast("int"))


def anchor_bins(df: DataFrame, value: str, by: str, max_col: str = "_mx") -> DataFrame:
    """Add ``bin`` = number of anchor-quantile cuts <= value, the cuts built per ``by`` group
    from 0, 8 and the group's largest value. The group maxima are one aggregate joined back, large
    groups spread over tasks."""
    keyed = df.withColumn("_by", F.struct(by)).withColumn("_row", F.xxhash64(*df.columns))
    # Rows without a group have no largest value.
    maxima = keyed.groupBy("_by").agg(F.max(F.when(F.col(by).isNotNull(), F.col(value))).alias(max_col))
    parts = parts_by_key(keyed, "_by", KEY_ROWS).where("_parts > 1")
    return (join_salted(salt_many(keyed, "_by", "_row", parts), maxima, "_by", parts)
            .withColumn("bin", C.threshold_bin(value, C.anchor_quantile_cuts(max_col)))
            .select(*df.columns, "bin"))


def nest_by_key(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per key with an array of structs of ``fields`` sorted by those fields in order."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("entries"))


def period_entries(map_col: str, prefix: str = "year_"):
    """Array of (year int, delta) from a map, keys 'year_<digits>' only, sorted by year."""
    pattern = f"^{prefix}[0-9]+$"
    kept = F.filter(F.map_entries(F.col(map_col)), lambda e: e["key"].rlike(pattern))
    typed = F.transform(kept, lambda e: F.struct(
        F.substring(e["key"], len(prefix) + 1, 1 << 20).try_cast("int").alias("year"),
        e["value"].alias("delta")))
    return F.array_sort(typed)


def explode_periods(df: DataFrame, key: str, map_col: str, prefix: str = "year_") -> DataFrame:
    return df.select(key, F.inline(period_entries(map_col, prefix)))


def growth_rates(df: DataFrame, key: str, base: str, map_col: str, prefix: str = "year_") -> DataFrame:
    """Each period's delta over the level before it (base plus all earlier deltas).

    A series lives in one row, so the level runs along inside the row: no shuffle and no window.
    """
    zero = F.lit(0).cast("long")
    start = F.struct(F.col(base).cast("long").alias("level"),
                     F.array().cast("array<struct<year:int,delta:bigint,previous_level:bigint>>").alias("rows"))
    step = lambda acc, e: F.struct(
        (acc["level"] + F.coalesce(e["delta"], zero)).alias("level"),
        F.concat(acc["rows"], F.array(F.struct(e["year"].alias("year"), e["delta"].cast("long").alias("delta"),
                                               acc["level"].alias("previous_level")))).alias("rows"))
    rows = df.select(key, F.inline(F.aggregate(period_entries(map_col, prefix), start, step, lambda acc: acc["rows"])))
    rate = F.when(F.col("previous_level") != 0,
                  F.col("delta").cast("double") / F.col("previous_level"))
    return rows.withColumn("growth_rate", rate)


def total_with_deltas(df: DataFrame, base: str, map_col: str) -> DataFrame:
    """Add ``total`` = base plus every non-null value of the map (null base gives null)."""
    total = F.col(base) + F.aggregate(F.map_values(F.col(map_col)), F.lit(0).cast("long"),
                                      lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("long")))
    return df.withColumn("total", total)


def rank_with_gaps(df: DataFrame, partition: Sequence[str], value: str, name: str) -> DataFrame:
    """``name`` = 1 + number of rows of the partition with a greater value (3, 3, 3, 6).

    Rows are first counted per distinct value (map-side combined), the running count runs
    over those distinct values only, and the ranks are joined back; a partition holding a
    large share of the rows therefore never lands whole in one window task.
    """
    counts = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_c"))
    above = Window.partitionBy(*partition).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*partition, value,
                          (F.lit(1) + F.coalesce(F.sum("_c").over(above), F.lit(0))).cast("int").alias(name))
    return df.join(ranks, [*partition, value])


def standings(routines: DataFrame, decimals: int = 3) -> DataFrame:
    """Rank routines within (meet, apparatus) and athletes within a meet by summed score.

    Scores are rounded before comparing, so equal totals tie whatever the summation order.
    Both rankings partition by meet, so no task holds more than one meet.
    """
    scored = (routines.filter(F.col("total_score").isNotNull())
              .withColumn("_t", F.round("total_score", decimals)))
    ranked = rank_with_gaps(scored, ["meet_id", "apparatus"], "_t", "rank")
    overall = (scored.groupBy("meet_id", "athlete_id")
               .agg(F.sum("total_score").alias("overall_total"))
               .withColumn("_o", F.round("overall_total", decimals)))
    overall = rank_with_gaps(overall, ["meet_id"], "_o", "overall_rank")
    return ranked.join(overall, ["meet_id", "athlete_id"]).select(
        "score_id", "meet_id", "athlete_id", "apparatus", "total_score", "rank", "overall_total",
        "overall_rank")


def global_rank(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Positions 1..n in a total order, computed without a single-partition window."""
    return with_row_number(df, order, name)


def scatter_scales(films: DataFrame) -> DataFrame:
    """Chart coordinates: x from score, y from votes (linear, square root, clamped log), size from
    popularity. The domains are one aggregate row read as literals."""
    pts = films.filter(F.col("score").isNotNull() & F.col("popularity").isNotNull()).select(
        "film_id", "score", "vote_count", "popularity")
    d = scalar_row(pts.agg(F.max("score").alias("s"), F.max("vote_count").alias("v"),
                           F.min("popularity").alias("p0"), F.max("popularity").alias("p1")))
    if d["s"] is None:
        return pts.select("film_id", *[F.lit(None).cast("double").alias(c)
                                       for c in ("x", "y_linear", "y_sqrt", "y_log", "size")])
    zero, floor, s, v, p0, p1 = (F.lit(float(x)) for x in (0, 0.1, d["s"], d["v"], d["p0"], d["p1"]))
    votes = F.col("vote_count").cast("double")
    return pts.select(
        "film_id", C.linear_scale("score", zero, s, 80, 700).alias("x"),
        C.linear_scale(votes, zero, v, 570, 20).alias("y_linear"), C.sqrt_scale(votes, zero, v, 570, 20).alias("y_sqrt"),
        C.log_scale(votes, floor, v, 570, 20).alias("y_log"), C.linear_scale("popularity", p0, p1, 30, 80).alias("size"))

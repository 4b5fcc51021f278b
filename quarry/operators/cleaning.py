"""Cleaning, recoding and validation of raw records.

A cleaning recipe is an ordered list of named steps; each step maps a DataFrame to a
DataFrame with column expressions only, so the whole recipe fuses into one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.sources.tables import not_blank


def recode_binary(df: DataFrame, col: str, match: str = "M", out: str | None = None) -> DataFrame:
    """``match`` (exactly) becomes 0, anything else, null included, becomes 1."""
    return df.withColumn(out or col, F.when(F.col(col).eqNullSafe(F.lit(match)), 0).otherwise(1))


def fill_missing(df: DataFrame, cols: Sequence[str], value: str = "0") -> DataFrame:
    """Null becomes the text ``value``; empty strings stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def replace_literal(df: DataFrame, col: str, old: str = "55+", new: str = "56-100") -> DataFrame:
    """Replace every literal occurrence of ``old`` (no pattern meaning) by ``new``."""
    return df.withColumn(col, F.replace(F.col(col), F.lit(old), F.lit(new)))


def flag_threshold(df: DataFrame, col: str, out: str, threshold: float = 1000,
                   after: str | None = None) -> DataFrame:
    """Add ``out`` = 1 when ``col`` reads as a number above ``threshold``, 0 if not, else null.

    ``after`` places the new column right after that column.
    """
    flagged = df.withColumn(out, C.above_threshold(col, threshold))
    if after is None:
        return flagged
    names = [c for c in df.columns]
    pos = names.index(after) + 1
    return flagged.select(*names[:pos], out, *names[pos:])


@dataclass(frozen=True)
class Step:
    """One named cleaning step."""
    name: str
    apply: Callable[[DataFrame], DataFrame]


def apply_recipe(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order; each is a projection, so the result is one fused plan."""
    for step in steps:
        df = step.apply(df)
    return df


def purchase_recipe(threshold: float = 1000) -> list[Step]:
    """The purchase cleaning recipe, in order."""
    return [
        Step("recode gender", lambda d: recode_binary(d, "gender")),
        Step("fill missing categories", lambda d: fill_missing(d, ["product_category_2", "product_category_3"])),
        Step("replace open age band", lambda d: replace_literal(d, "age")),
        Step("flag large purchase", lambda d: flag_threshold(d, "purchase", "high_value", threshold, after="purchase")),
    ]


def validate_credentials(df: DataFrame, user: str = "username", password: str = "password") -> DataFrame:
    """Add ``status`` ('EMPTY', 'OK', 'BAD') and ``codes`` (failed password rules).

    Missing or empty fields give 'EMPTY' with no codes; the password column is dropped.
    """
    empty = ~(not_blank(user) & not_blank(password))
    codes = C.password_rule_codes(password)
    return (df.withColumn("codes", F.when(empty, F.array().cast("array<int>")).otherwise(codes))
            .withColumn("status", F.when(empty, "EMPTY").when(F.size("codes") == 0, "OK").otherwise("BAD"))
            .drop(password))


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is neither null nor empty (no trimming)."""
    return df.filter(not_blank(key))


def first_and_last_by(df: DataFrame, key: str, order: str, last_cols: Sequence[str],
                      first_cols: Sequence[str]) -> DataFrame:
    """Per key: ``last_cols`` from the row with the greatest ``order`` and ``first_cols`` from the
    row with the smallest, nulls kept as values. One aggregate with map-side combine."""
    last = F.max(F.struct(F.col(order), *[F.col(c) for c in last_cols])).alias("_last")
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in first_cols])).alias("_first")
    return df.groupBy(key).agg(last, first).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in last_cols],
        *[F.col(f"_first.{c}").alias(c) for c in first_cols])


def bin_by_thresholds(df: DataFrame, col: str, cuts: Sequence[float] = C.RATE_CUTS,
                      bounds=C.RATE_BOUNDS) -> DataFrame:
    """Add ``bin`` (number of cuts <= value), ``lower`` and ``upper``; nulls stay null."""
    binned = df.withColumn("bin", C.threshold_bin(col, cuts))
    lower, upper = C.bin_bounds("bin", cuts, bounds)
    return binned.withColumn("lower", lower).withColumn("upper", upper)


def purchase_amounts(df: DataFrame) -> DataFrame:
    return df.select("purchase_id", C.lenient_long("purchase").alias("amount"))


def spending_report(cleaned: DataFrame, by: Sequence[str] = ("age", "city_category", "gender")) -> DataFrame:
    """Purchases, buyers and amounts for each combination of ``by`` and all subtotals, where null means all."""
    amount = C.lenient_long("purchase").alias("_amount")
    rows = cleaned.select(*by, "user_id", "high_value", amount)
    return rows.cube(*by).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.count_if(F.col("_amount").isNull()).alias("unreadable"),
        F.sum(F.col("_amount").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total_amount"),
        F.avg("_amount").alias("mean_amount"), F.count_if(F.col("high_value") == 1).alias("large_purchases"))


def amount_flag(col: str, threshold: float) -> Column:
    return C.above_threshold(col, threshold)

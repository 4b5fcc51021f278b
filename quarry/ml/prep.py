"""Labelled-record preparation: feature lists, seeded splits and folds, scaling, entropy, gain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.operators.common import scalar_row, with_row_number

# The ten numeric features of the applicants table, in table order.
NUMERIC_FEATURES = ("age", "call_seconds", "contacts_now", "days_since", "contacts_before", "rate_change",
                    "price_index", "confidence_index", "rate_3m", "staff_count")
HASH_BUCKETS = 1_000_000


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Every column except ``exclude``, in table order."""
    return [c for c in df.columns if c not in set(exclude)]


def numeric_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in features if isinstance(types[c], NumericType)]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null among ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def unit_hash(seed: int, key) -> Column:
    """A number in [0, 1) fixed by the seed and the key, uniform over keys."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def train_test_split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 100) -> DataFrame:
    """Add ``split`` = 'test' or 'train' from a seeded hash of the key alone.

    The side of a row never depends on partitioning, row order or label, and needs no shuffle.
    """
    return df.withColumn("split", F.when(unit_hash(seed, key) < test_size, "test").otherwise("train"))


def fold_column(df: DataFrame, key: str, folds: int, seed: int = 100, name: str = "fold",
                strata: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based fold, dealt in turn over the rows of each combination of ``strata``.

    Within a combination the rows stand in the order of a seeded hash of the key, so sizes differ by at
    most one row. All rows are numbered in one distributed sort, however few combinations there are.
    The result has no more partitions than ``df``: a fit makes many passes, each with a task for each.
    """
    shuffled = F.xxhash64(F.lit(seed + 7919), F.col(key))
    numbered = with_row_number(df, [*strata, shuffled, key], "_number", start=0)
    dealt = numbered.withColumn(name, F.pmod(F.col("_number"), F.lit(folds)).cast("int")).drop("_number")
    return dealt.coalesce(df.rdd.getNumPartitions())


def standardize(df: DataFrame, cols: Sequence[str], fit_on: Column | None = None) -> tuple[DataFrame, dict]:
    """Z-score ``cols`` with the mean and population deviation of the rows where ``fit_on`` holds.

    The statistics are one aggregate row; a zero deviation is taken as 1; nulls stay null.
    """
    basis = df.filter(fit_on) if fit_on is not None else df
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = scalar_row(basis.agg(*aggs))
    stats = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        stats[c] = (m if m is not None else 0.0, s if s else 1.0)
    scaled = df.withColumns({c: (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in cols})
    return scaled, stats


def entropy_of(pos: Column, n: Column) -> Column:
    """Base-2 entropy of a 0/1 label with ``pos`` ones out of ``n``; 0 when pure or empty."""
    p = pos.cast("double") / n
    term = lambda q: F.when((q > 0) & (q < 1), -q * F.log2(q)).otherwise(F.lit(0.0))
    return F.when(n > 0, term(p) + term(F.lit(1.0) - p)).otherwise(F.lit(0.0))


def label_entropy(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Rows, positives and label entropy, overall (group null) or per group."""
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    counts = df.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("positives"))
    return counts.withColumn("entropy", entropy_of(F.col("positives"), F.col("rows")))


def goes_left(df: DataFrame, feature: str, value) -> Column:
    """Numeric features go left when <= value, text features when equal to value."""
    if feature in numeric_features(df, [feature]):
        return F.col(feature) <= F.lit(float(value))
    return F.col(feature) == F.lit(str(value))


def information_gain(df: DataFrame, label: str, feature: str, value) -> DataFrame:
    """Gain of splitting the rows with a non-null ``feature`` at ``value``; one row."""
    kept = df.filter(F.col(feature).isNotNull())
    left = goes_left(kept, feature, value)
    c = kept.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos"),
        F.count(F.when(left, 1)).alias("ln"), F.sum(F.when(left, F.col(label).cast("long"))).alias("lp"))
    n, pos = F.col("n"), F.coalesce(F.col("pos"), F.lit(0))
    ln, lp = F.col("ln"), F.coalesce(F.col("lp"), F.lit(0))
    rn, rp = n - ln, pos - lp
    gain = (entropy_of(pos, n) - (ln / n) * entropy_of(lp, ln) - (rn / n) * entropy_of(rp, rn))
    return c.select(F.lit(feature).alias("feature"), F.lit(str(value)).alias("value"),
                    ln.alias("left_rows"), rn.alias("right_rows"),
                    F.when(n > 0, gain).alias("gain"))


def majority_label(df: DataFrame, label: str, by: str) -> DataFrame:
    """Per group: rows and the most frequent 0/1 label, ties to 0; null groups form one group."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                                F.sum(F.col(label).cast("long")).alias("_pos"))
    return counts.select(by, "rows", F.when(F.col("_pos") * 2 > F.col("rows"), 1).otherwise(0).alias("majority_label"))


def accuracy_by(df: DataFrame, label: str, prediction: str, by: str = "split") -> DataFrame:
    """Rows and the share of exact matches per ``by`` value."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                              F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))

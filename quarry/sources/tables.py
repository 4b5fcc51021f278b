"""Reading the raw tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "films", "film_cast", "similar_pages", "links", "bigram_counts", "routine_scores",
    "spell_tallies", "city_growth", "district_stats", "signups", "purchases", "applicants", "similar_responses",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of ``data_dir``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key for tables whose rows sharing a key are copies.

    ``dropDuplicates`` on the key aggregates map-side first, so repeated rows cost no shuffle
    volume beyond one row per key and partition.
    """
    return df.dropDuplicates(list(keys))


def films(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Distinct films (rows sharing a film_id are copies), of which ``keep`` holds if given.

    The condition reaches the scan, so only wanted films are shuffled to drop the copies.
    """
    rows = read_table(spark, data_dir, "films")
    return distinct_by_key(rows if keep is None else rows.filter(keep), "film_id")


def film_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_cast")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchases (rows sharing a purchase_id are copies)."""
    return distinct_by_key(read_table(spark, data_dir, "purchases"), "purchase_id")


def routine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routines (rows sharing a score_id are copies)."""
    return distinct_by_key(read_table(spark, data_dir, "routine_scores"), "score_id")


def not_blank(c) -> F.Column:
    """True when a string is neither null nor empty; blanks are not trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))

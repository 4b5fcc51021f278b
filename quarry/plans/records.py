"""Record cleaning and validation jobs: the purchase cleaning recipe and the sign-up check.

``*_SQL`` constants state the same results in plain SQL over the raw tables for the tests.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cleaning
from quarry.session import output_dir
from quarry.sources import io, tables

log = logging.getLogger(__name__)

PURCHASE_COLUMNS = ("purchase_id", "user_id", "product_id", "gender", "age", "occupation", "city_category",
                    "stay_years", "marital_status", "product_category_1", "product_category_2",
                    "product_category_3", "purchase", "high_value")


def recode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.purchases(spark, data_dir).select("purchase_id", "gender")
    return cleaning.recode_binary(p, "gender", "M", out="gender_code").select("purchase_id", "gender_code")


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.purchases(spark, data_dir).select("purchase_id", "product_category_2", "product_category_3")
    return cleaning.fill_missing(p, ["product_category_2", "product_category_3"])


def replace_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.replace_literal(tables.purchases(spark, data_dir).select("purchase_id", "age"), "age")


def flag_large_purchase(spark: SparkSession, data_dir: str, threshold: float = 1000) -> DataFrame:
    p = tables.purchases(spark, data_dir).select("purchase_id", "purchase")
    return cleaning.flag_threshold(p, "purchase", "high_value", threshold).select("purchase_id", "high_value")


def parse_purchase_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.purchase_amounts(tables.purchases(spark, data_dir))


def clean_purchases(spark: SparkSession, data_dir: str, threshold: float = 1000, out: str | None = None) -> DataFrame:
    """Apply the purchase recipe and write the cleaned table, replacing earlier output."""
    recipe = cleaning.purchase_recipe(threshold)
    log.info("purchase recipe: %s", [s.name for s in recipe])
    cleaned = cleaning.apply_recipe(tables.purchases(spark, data_dir), recipe).select(*PURCHASE_COLUMNS)
    out = out or output_dir(spark, "clean_purchases")
    return io.replace_table(spark, cleaned, "purchases_clean", out)


def purchase_report(spark: SparkSession, data_dir: str, threshold: float = 1000) -> DataFrame:
    """Who spends how much: cleaned purchases by age band, city category and gender, with all subtotals."""
    return cleaning.spending_report(cleaning.apply_recipe(tables.purchases(spark, data_dir), cleaning.purchase_recipe(threshold)))


def validate_signups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Judge every submission; accepted rows and the rest go to separate tables, no passwords."""
    judged = cleaning.validate_credentials(tables.read_table(spark, data_dir, "signups"))
    out = out or output_dir(spark, "validate_signups")
    accepted = judged.filter(F.col("status") == "OK").drop("codes")
    rejected = judged.filter(F.col("status") != "OK")
    io.replace_table(spark, accepted, "signups_accepted", os.path.join(out, "accepted"))
    io.replace_table(spark, rejected, "signups_quarantine", os.path.join(out, "quarantine"))
    return judged.select("signup_id", "username", "status", "codes")


_PURCHASES = "(SELECT DISTINCT ON (purchase_id) * FROM purchases ORDER BY purchase_id)"

RECODE_GENDER_SQL = f"SELECT purchase_id, CASE WHEN gender = 'M' THEN 0 ELSE 1 END AS gender_code FROM {_PURCHASES} p"

FILL_MISSING_CATEGORIES_SQL = f"""
SELECT purchase_id, coalesce(product_category_2, '0') AS product_category_2,
       coalesce(product_category_3, '0') AS product_category_3 FROM {_PURCHASES} p
"""

REPLACE_AGE_BAND_SQL = f"SELECT purchase_id, replace(age, '55+', '56-100') AS age FROM {_PURCHASES} p"

_HIGH = """CASE WHEN regexp_full_match(trim(purchase), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
           THEN CAST(CAST(trim(purchase) AS DOUBLE) > 1000 AS INTEGER) END"""

FLAG_LARGE_PURCHASE_SQL = f"SELECT purchase_id, {_HIGH} AS high_value FROM {_PURCHASES} p"

PARSE_PURCHASE_AMOUNTS_SQL = f"""
SELECT purchase_id, CASE WHEN regexp_full_match(trim(purchase), '[+-]?[0-9]+') THEN TRY_CAST(trim(purchase) AS BIGINT) END AS amount
FROM {_PURCHASES} p
"""

CLEAN_PURCHASES_SQL = f"""
SELECT purchase_id, user_id, product_id, CASE WHEN gender = 'M' THEN 0 ELSE 1 END AS gender,
       replace(age, '55+', '56-100') AS age, occupation, city_category, stay_years, marital_status,
       product_category_1, coalesce(product_category_2, '0') AS product_category_2,
       coalesce(product_category_3, '0') AS product_category_3, purchase, {_HIGH} AS high_value
FROM {_PURCHASES} p
"""

PURCHASE_REPORT_SQL = f"""
WITH c AS (SELECT replace(age, '55+', '56-100') AS age, city_category, CASE WHEN gender = 'M' THEN 0 ELSE 1 END AS gender,
                  user_id, {_HIGH} AS high_value,
                  CASE WHEN regexp_full_match(trim(purchase), '[+-]?[0-9]+') THEN TRY_CAST(trim(purchase) AS BIGINT) END AS amount
           FROM {_PURCHASES} p)
SELECT age, city_category, gender, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       count(*) FILTER (WHERE amount IS NULL) AS unreadable, CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount,
       avg(amount) AS mean_amount, count(*) FILTER (WHERE high_value = 1) AS large_purchases
FROM c GROUP BY CUBE (age, city_category, gender)
"""

VALIDATE_SIGNUPS_SQL = """
WITH s AS (SELECT signup_id, username, password,
                  username IS NULL OR username = '' OR password IS NULL OR password = '' AS empty FROM signups),
c AS (SELECT signup_id, username, empty,
             CASE WHEN empty THEN CAST([] AS INTEGER[]) ELSE list_filter([
                 CASE WHEN length(password) < 8 THEN 1 END,
                 CASE WHEN NOT regexp_matches(password, '[A-Z]') THEN 2 END,
                 CASE WHEN NOT regexp_matches(password, '[0-9]') THEN 3 END], lambda x: x IS NOT NULL) END AS codes
      FROM s)
SELECT signup_id, username, CASE WHEN empty THEN 'EMPTY' WHEN len(codes) = 0 THEN 'OK' ELSE 'BAD' END AS status,
       CAST(codes AS INTEGER[]) AS codes FROM c
"""

"""Incremental jobs run over a data folder's tables as their stream sources.

Each job consumes everything available (a catch-up run), so its result equals the batch job
over the whole table; running it again later picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import corpus as corpus_plan
from quarry.plans import graph as graph_plan
from quarry.plans import neighbours
from quarry.plans import records
from quarry.session import output_dir
from quarry.sources import tables
from quarry.streaming import jobs


def stream_degree_difference(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    job = jobs.DegreeDifferenceStream(spark, tables.table_path(data_dir, "links"),
                                      work_dir or output_dir(spark, "stream_degree_difference"))
    job.run()
    return job.result()


def stream_bigram_ratio(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    job = jobs.BigramRatioStream(spark, tables.table_path(data_dir, "bigram_counts"),
                                 work_dir or output_dir(spark, "stream_bigram_ratio"))
    job.run()
    return job.result()


def upsert_similar_pages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    job = jobs.SimilarPagesStore(spark, tables.table_path(data_dir, "similar_pages"),
                                 work_dir or output_dir(spark, "upsert_similar_pages"))
    job.run()
    return job.result()


def stream_validate_signups(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    job = jobs.SignupValidationStream(spark, tables.table_path(data_dir, "signups"),
                                      work_dir or output_dir(spark, "stream_validate_signups"))
    job.run()
    return job.result()


STREAM_DEGREE_DIFFERENCE_SQL = graph_plan.DEGREE_DIFFERENCE_HISTOGRAM_SQL
STREAM_BIGRAM_RATIO_SQL = corpus_plan.BIGRAM_RATIO_TOP_SQL
UPSERT_SIMILAR_PAGES_SQL = neighbours.UPSERT_SIMILAR_PAGES_SQL
STREAM_VALIDATE_SIGNUPS_SQL = records.VALIDATE_SIGNUPS_SQL

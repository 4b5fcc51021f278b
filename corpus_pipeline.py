"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the one before it kept. Its result is
written as Parquet to the job's shared folder and read again, so that a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contamination
from quarry.llm.language import UNKNOWN, fit_languages, identify
from quarry.llm.minhash import near_duplicates
from quarry.llm.queries import pack_documents
from quarry.llm.storage import stored
from quarry.llm.suffixes import remove_repeated_passages
from quarry.llm.training import labelled_sample
from quarry.sources.tables import read_table

#: Texts less familiar than this in their most likely language are in no known language.
LEAST_FAMILIARITY = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in none of the languages that ``lang`` names."""
    model = fit_languages(labelled_sample(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang"))
    judged = identify(docs, model, ("_language", "_score", "_familiarity"))
    return judged.where((F.col("_language") != UNKNOWN) & (F.col("_familiarity") >= LEAST_FAMILIARITY)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cleaned = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", chars).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import compare_tokenizers
from quarry.llm.automata import remove_repeated_substrings
from quarry.llm.decontamination import contamination
from quarry.llm.factorization import fit_quality, score_quality
from quarry.llm.language import fit_languages, identify
from quarry.llm.minhash import near_duplicates
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.packing import pack_runs, token_runs
from quarry.llm.rules import COUNTS, apply_rules, fit_rules
from quarry.llm.storage import stored
from quarry.llm.suffixes import remove_repeated_passages
from quarry.llm.tokens import encode_texts, tokenize_to_files
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.llm.training import fold_of, labelled_sample
from quarry.llm.whitening import whiten
from quarry.session import output_dir
from quarry.sources.tables import read_table

#: Scores from here on are predicted as label 1.
THRESHOLD = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = fit_quality(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", keep=~held_out), "quality", ("n_chars",))
    return score_quality(docs, model, ("n_chars",)).select("doc_id", held_out.alias("held_out"), "score", _predicted())


def _predicted() -> Column:
    return (F.col("score") >= THRESHOLD).cast("int").alias("predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise all documents into compact files and report each document as read back from them."""
    tokens = tokenize_to_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), 2, output_dir(spark, "tokens"))
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _without_repeats(cleaned: DataFrame) -> DataFrame:
    """The counts and a digest of the remaining words, joined by single blanks."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut runs of 13 words and more that an earlier document has, and report what is left."""
    return _without_repeats(remove_repeated_substrings(read_table(spark, data_dir, "documents").select("doc_id", "text")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has, and report what is left."""
    return _without_repeats(remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by counts and by a classifier learned from the quality labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_rules(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality"), "quality")
    return apply_rules(docs, model).select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = fit_languages(labelled_sample(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang", keep=~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of toxic content for every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    spoken = fit_languages(labelled_sample(texts, docs.select("doc_id", "lang"), "lang", keep=~held_out))
    model = fit_toxicity(labelled_sample(texts, read_table(spark, data_dir, "labels"), "toxic", keep=~held_out), "toxic", spoken)
    return score_toxicity(texts, model).select("doc_id", held_out.alias("held_out"), "score", _predicted())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document and whether it is the one that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each run of tokens with a checksum, its sequence and its place there."""
    runs = token_runs(encode_texts(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 0))
    return pack_runs(stored(runs.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer go together in every document."""
    return compare_tokenizers(read_table(spark, data_dir, "documents"), *(tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading principal components, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))

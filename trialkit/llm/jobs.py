"""The corpus jobs as functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm import alignment, contamination, factors, jaccard, mixing, packing, quality, secrets, simhash, tokens, toxicity, wrappers


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, which all executors can read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by form, a digest and all spans."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), size=4, percent=85)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 13 words or more that an earlier one holds, as a digest."""
    rest = factors.without_repeats(_table(spark, folder, "documents"), length=13)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier trained on the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return simhash.compare_with_next(_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_pages(_table(spark, folder, "pages"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return tokens.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document shares ten words with, as counts and a digest of their ids."""
    found = contamination.find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    aligned = alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")

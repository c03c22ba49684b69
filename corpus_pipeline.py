"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is written as Parquet
before the next one reads it.  All but the last return documents with the same columns;
the source mix adds the number of the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialkit.llm.jaccard import keep_one_of_each
from trialkit.llm.jobs import tokenizer_file
from trialkit.llm.mixing import mixed
from trialkit.llm.packing import sequences
from trialkit.llm.quality import keep_good
from trialkit.llm.secrets import mask_secrets
from trialkit.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials masked."""
    return mask_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, as often as the mix of sources takes them, with a number for each copy."""
    return mixed(docs, copy="copy")


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: their token ids, and the documents that these come from."""
    return sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the `documents` table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

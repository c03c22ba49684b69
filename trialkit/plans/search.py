"""A word index for finding trials by their eligibility criteria and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{Nd}]+"

#: Trials whose words one task counts at a time; their distinct words are held in memory.
TRIALS_PER_TASK = 5000


def _words(text: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)


def word_index(criteria: DataFrame, outcomes: DataFrame, trials: int = 0) -> DataFrame:
    """How often each trial (`nct_id`) has each word in its criteria and in its outcomes.

    Words are runs of letters and digits in lower case.  `trials` is the number of trials that have the
    word.  It comes from a join, not a window, so a word of nearly every trial isn't one task's work.

    The texts are dealt out by trial before they are split into words, to more tasks the more `trials`
    there are, so the memory of a task doesn't grow with the registry.
    """
    texts = criteria.select("nct_id", F.lit(1).alias("criteria"), F.col("criterion_text").alias("text"))
    for column in ("measure", "description"):
        texts = texts.unionAll(outcomes.select("nct_id", F.lit(0), column))
    dealt = texts.where("text is not null").repartition(trials // TRIALS_PER_TASK + 1, "nct_id")
    found = dealt.select("nct_id", "criteria", F.explode(_words("text")).alias("word")).groupBy("word", "nct_id").agg(
        F.sum("criteria").alias("in_criteria"), F.sum(1 - F.col("criteria")).alias("in_outcomes"))
    return found.join(found.groupBy("word").agg(F.count("*").alias("trials")), "word").select(
        "word", "nct_id", "in_criteria", "in_outcomes", "trials")


def stored_index(index: DataFrame, path: str) -> DataFrame:
    """The index as stored at `path`, in word order: a filter on words skips the files and pages of others."""
    index.repartitionByRange("word", "nct_id").sortWithinPartitions("word", "nct_id").write.parquet(path)
    return index.sparkSession.read.parquet(path)

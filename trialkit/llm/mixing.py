"""Mixes sources to target weights, to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialkit.llm.quality import SPACE
from trialkit.llm.rows import with_row_ids

#: Ranges of random keys in which each source's sizes are summed before the running sums.
RANGES = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], total: float, epochs: float) -> list[float]:
    """Splits `total` by weight; what exceeds `epochs` times a size is shared anew among the rest."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= epochs * sizes[i]}
        for i in full or open_:
            targets[i] = float(epochs * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: float = 2,
                seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """For each document its size in words, its source's size and target, and the words the mix takes.

    Sources, by code point with null last, have the weights in turn.  Each source's documents are put
    in order of a random key, hashed from `doc_id`.  The mix takes whole epochs of them and then the
    first ones, up to exactly the target rounded to a word: the document at the cut is taken in part.
    A document never counts more than `epochs` times.  Reruns give the same mix.  The columns named
    in `keep` stay.
    """
    spark = docs.sparkSession
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sized = docs.select(
        "doc_id", *keep, "source", word_count("text").alias("size"), key.alias("key"),
        F.pmod(F.shiftrightunsigned(key, 20), F.lit(RANGES)).alias("range"),
    )
    sums = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    # One row for each source: the plan of the mix, like its weights, is the caller's.
    found = sorted(sources.collect(), key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.source_size for r in found]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), epochs)
    plan = spark.createDataFrame(
        [(r.source, r.source_size, t) for r, t in zip(found, targets, strict=True)],
        f"source {docs.schema['source'].dataType.simpleString()}, source_size long, target double",
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start"))
    starts = starts.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))).select("s.*", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d").join(
        starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range"))
    )
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("range_start") - F.col("inside")
    return placed.select(
        "doc_id", *keep, "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long").alias("taken"),
    )


def mixed(docs: DataFrame, copy: str | None = None, **options) -> DataFrame:
    """The mix itself: rows of `docs`, as often as the mix takes them, with all their columns.

    A document at a cut comes once more with its first words only, as many as the budget allows.
    With `copy`, a column of that name numbers the copies of each row from 1.  Ids may be null or repeat.
    """
    rows = with_row_ids(docs)
    mix = mix_sources(rows.select("doc_id", "_row", "source", "text"), keep=("_row",), **options)
    taken = mix.filter("taken > 0").select("_row", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    epochs = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    copies = rows.join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), epochs)))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    first = F.array_join(F.slice(F.array_remove(F.split("text", SPACE), ""), F.lit(1), left.cast("int")), " ")
    columns = {"text": F.when(left >= F.col("_size"), F.col("text")).otherwise(first)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(left >= F.col("_size"), F.col("n_chars")).otherwise(F.char_length(first)).cast(docs.schema["n_chars"].dataType)
    numbers = [F.col("_copy").alias(copy)] if copy else []
    return copies.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns], *numbers)

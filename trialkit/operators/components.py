"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each node that has an edge to another one, with the smallest node it is connected to.

    Returns `node` and `component`.  Edges may repeat and point either way; loops and edges with a
    null end don't count.  Each round links every node's neighbours to its smallest one, first the
    larger neighbours and then the smaller ones, so a chain of n nodes takes in the order of log n
    rounds.  It ends when a round changes nothing.  The edges never leave the executors, and every
    round's edges are checkpointed, so lost executors cost one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("low").alias("component"))
        before = state
        both = stars.select("node", F.col("low").alias("other")).unionAll(stars.select(F.col("low").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        larger = (
            both.join(least, "node")
            .filter("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("low"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("low").alias("node"), "least"))).alias("e"))
        stars = smaller.select("e.node", F.col("e.least").alias("low")).filter("node != low").distinct().checkpoint()

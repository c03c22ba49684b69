"""The prefix tree of conversations, with totals of every subtree.

Conversations that begin alike share work: a model that has read one turn sequence needn't read it
again for the next conversation.  The tree has one node for each distinct sequence of first turns,
and its subtree totals tell what sharing saves.

A node is known by two hashes of its turns, each the exclusive or of one hash for every turn and its
position.  So a conversation's turns can lie in several tasks: every task hashes its own ones and
then adds what the earlier ones came to.

Subtree totals come from tree contraction.  Every round removes all leaves, which hand their totals
to their parents, and about half of each chain of nodes with a single child.  A tree of n nodes is
gone after in the order of log n rounds, however deep it is.  Then the nodes taken out of chains get
their totals, last round first, from the nodes below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trialkit.session import scratch_path

#: Characters of a text that decide in which task its turn is sorted.
KEY_CHARS = 64


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of each conversation within a task, whose rows come in order."""
    block, last, count = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        place = np.arange(1, len(ids) + 1) - np.repeat(first, np.diff(np.append(first, len(ids))))
        if ids[0] == last:
            place[: first[1] if len(first) > 1 else None] += count
        last, count = ids[-1], int(place[-1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(ids), block, np.int64)), pa.array(place.astype(np.int64))],
            [*batch.schema.names, "block", "place"],
        )


def number_turns(turns: DataFrame, **columns: Column) -> DataFrame:
    """The turns of each `conv_id` with their `position` from 1, and the given `columns` of them.

    Turns go by `turn`, null first; equal numbers by role and then by text.  Null roles and texts
    count as empty.  Rows without a `conv_id` are left out.  All turns are sorted together, so a long
    conversation is spread over tasks; `block` is the task that sorted the row.
    """
    empty = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *empty)
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    ordered = rows.repartitionByRange(*order, F.substring("text", 1, KEY_CHARS)).sortWithinPartitions(*order, "text")
    kept = ordered.select("conv_id", *[c.alias(n) for n, c in columns.items()])
    placed = _stored(kept.mapInArrow(_places, StructType([*kept.schema, StructField("block", LongType()), StructField("place", LongType())])), "turns")
    earlier = _before(placed.groupBy("conv_id", "block").agg(F.count("*").alias("n")), F.sum, "n", "earlier")
    numbered = _with_earlier(placed, earlier, ["earlier"])
    return numbered.select("conv_id", "block", (F.col("place") + F.col("earlier")).alias("position"), *columns)


def _before(blocks: DataFrame, total, value: str, name: str) -> DataFrame:
    """For each block of a conversation what its earlier blocks come to; null in the first one."""
    window = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn(name, total(value).over(window))


def _with_earlier(rows: DataFrame, blocks: DataFrame, names: list[str]) -> DataFrame:
    """Adds columns of `blocks` to the rows, 0 where they are null.

    A block holds the middle or end of one conversation at most, so no more rows than there were
    sorting tasks are broadcast.
    """
    known = F.broadcast(blocks.filter(F.col(names[0]).isNotNull()).select("conv_id", "block", *names))
    return rows.join(known, ["conv_id", "block"], "left").fillna(0, names)


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns, with the hashes of that sequence.

    `a` and `b` are the hashes, `up_a` and `up_b` those without the last turn, `size` its bytes.
    """
    numbered = number_turns(
        turns, t1=F.xxhash64(F.lit(1), "role", "text"), t2=F.xxhash64(F.lit(2), "role", "text"), size=F.octet_length("text").cast("long")
    ).select("conv_id", "block", "position", "size", F.xxhash64("position", "t1").alias("h1"), F.xxhash64("position", "t2").alias("h2"))
    blocks = numbered.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    blocks = _before(_before(blocks, F.bit_xor, "x1", "before1"), F.bit_xor, "x2", "before2")
    so_far = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    inside = numbered.withColumns({"x1": F.bit_xor("h1").over(so_far), "x2": F.bit_xor("h2").over(so_far)})
    a, b = (F.col(f"x{i}").bitwiseXOR(F.col(f"before{i}")) for i in (1, 2))
    some = _with_earlier(inside, blocks, ["before1", "before2"]).select(
        "conv_id", F.col("position").alias("depth"), a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("h1")).alias("up_a"), b.bitwiseXOR(F.col("h2")).alias("up_b"), "size"
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    return some.unionByName(ids.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("up_a"), none.alias("up_b"), zero.alias("size")))


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ordered ids of each batch by commas, one text for each node."""
    for batch in batches:
        a, b, ids = (batch.column(i) for i in range(3))
        x, y = a.to_numpy(), b.to_numpy()
        first = np.flatnonzero(np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]))[: len(x)])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(x)), pa.int32()), pc.cast(ids, pa.string()))
        at = pa.array(first)
        yield pa.RecordBatch.from_arrays([a.take(at), b.take(at), ids.take(at), pc.binary_join(lists, ",")], ["a", "b", "conv_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the lists of each node, which come one after another and in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, state.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    The ids are sorted over all tasks and joined there.  One task then hashes a node's lists as they
    stream by, so even a sequence that a third of all conversations consist of takes no memory.
    """
    ends = prefixes.groupBy("conv_id").agg(F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    ordered = ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    lists = ordered.mapInArrow(_id_lists, "a long, b long, conv_id long, ids string")
    return lists.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def _round(state: DataFrame, number: int, values: list[str]) -> DataFrame:
    """Takes leaves and half of each chain out of the tree.

    `own_` is what a node and all its removed descendants sum to, and `plus_` what has to be added to
    a node's total on the way to its parent, for the nodes removed between them.  Rows get a
    `status`: `leaf`, `spliced` (a node between its parent and its only child, the `heir`) or `open`.
    """
    label, above = F.col("depth"), F.col("up_depth")
    if number % 2:  # depths halve plain chains; random labels keep any other chain from lasting
        label, above = (F.shiftrightunsigned(F.xxhash64(c, F.lit(number)), 1) for c in ("node", "parent"))
    apart = label.bitwiseXOR(above)
    chosen = (F.col("kids") == 1) & F.col("parent").isNotNull() & (label.bitwiseAND(apart).bitwiseAND(-apart) != 0)
    state = state.withColumns({"leaf": F.col("kids") == 0, "chosen": F.coalesce(chosen, F.lit(False))})
    plus = {v: F.col(f"plus_{v}") for v in values}
    up = state.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count_if("leaf").alias("leaves"),
        F.max(F.when(~F.col("leaf"), F.col("node"))).alias("heir"),
        F.max(~F.col("leaf") & F.col("chosen")).alias("heir_chosen"),
        *[F.sum(F.when(F.col("leaf"), F.col(f"own_{v}") + plus[v])).alias(f"got_{v}") for v in values],
        *[F.max(F.when(~F.col("leaf"), plus[v])).alias(f"heir_{v}") for v in values],
    )
    seen = state.join(up, "node", "left").fillna(0, ["leaves", *[f"got_{v}" for v in values]])
    spliced = F.col("chosen") & F.col("heir").isNotNull() & ~F.col("heir_chosen")
    seen = seen.withColumns(
        {"status": F.when(F.col("leaf"), "leaf").when(spliced, "spliced").otherwise("open"), "kids": F.col("kids") - F.col("leaves")}
        | {f"own_{v}": F.col(f"own_{v}") + F.col(f"got_{v}") for v in values}
    )
    bypass = seen.filter("status = 'spliced'").select(
        F.col("heir").alias("node"), F.col("parent").alias("to"), F.col("up_depth").alias("to_depth"), *[(F.col(f"own_{v}") + plus[v]).alias(f"more_{v}") for v in values]
    )
    return seen.join(bypass, "node", "left").select(
        "status", "node", F.coalesce("to", "parent").alias("parent"), "depth", F.coalesce("to_depth", "up_depth").alias("up_depth"), "kids", "heir",
        *[f"own_{v}" for v in values],
        *[(plus[v] + F.coalesce(f"more_{v}", F.lit(0))).alias(f"plus_{v}") for v in values],
        *[F.coalesce(f"heir_{v}", F.lit(0)).alias(f"heir_{v}") for v in values],
    )


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of the columns `values`, all long, over every node and its descendants.

    `tree` has a unique number `node`, its `parent` (null for a root), its `depth` and its number of
    children, `kids`.  Each round's nodes are written, so a lost executor costs one round at most.
    """
    state = tree.select(
        "node", "parent", "depth", (F.col("depth") - 1).alias("up_depth"), "kids",
        *[F.col(v).alias(f"own_{v}") for v in values], *[F.lit(0).cast("long").alias(f"plus_{v}") for v in values],
    )
    rounds, totals = [], []
    while not state.isEmpty():
        rounds.append(_stored(_round(state, len(rounds), values), "contraction"))
        state = rounds[-1].filter("status = 'open'").select(*state.columns)
    for done in reversed(rounds):
        total = done.filter("status = 'leaf'").select("node", *[F.col(f"own_{v}").alias(v) for v in values])
        spliced = done.filter("status = 'spliced'")
        if totals and not spliced.isEmpty():
            below = totals[0]
            for known in totals[1:]:
                below = below.unionAll(known)
            sums = [(F.col(v) + F.col(f"own_{v}") + F.col(f"heir_{v}")).alias(v) for v in values]
            expanded = spliced.join(below.withColumnRenamed("node", "heir"), "heir").select("node", *sums)
            totals.append(_stored(expanded, "expansion"))
        totals.append(total)
    result = tree.select("node", *values).limit(0)
    for known in totals:
        result = result.unionAll(known)
    return result


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all sequences of first turns, one row for each node.

    `turns` holds `conv_id`, `turn`, `role` and `text`, ordered as `number_turns` says.  A node at
    depth d is a distinct sequence of d first turns (role and text); the root has none.  Its members
    are the conversations that begin with it.  `conversations` may list further `conv_id`s, which
    have no turns and belong to the root alone.

    Returns `conv_id` (the smallest member) and `depth`, which together name the node,
    `parent_conv_id`, `n_convs` (members), `n_children`, `n_leaves` (childless nodes in its subtree),
    `saved_tokens` and `ends_sha256`.  The saving of a node is the size of its last text in bytes for
    every member but one; `saved_tokens` sums it over the subtree.  The digest is that of the ids of
    the members that end there.  Without any conversation there is no node.
    """
    ids = turns.select("conv_id")
    prefixes = _stored(_prefixes(turns, ids if conversations is None else ids.unionAll(conversations.select("conv_id"))), "prefixes")
    nodes = prefixes.groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("up_a", "up_b", "size")]
    )
    nodes = _stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["up_a", "up_b", "depth"], "left")
    kids = linked.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    tree = linked.join(kids, "node", "left").fillna(0, ["kids"]).withColumns(
        {"n_leaves": F.when(F.col("kids") == 0, 1).otherwise(0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}
    )
    tree = _stored(tree, "tree")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    nobody = hashlib.sha256().hexdigest()
    return tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(_end_digests(prefixes), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")
    )

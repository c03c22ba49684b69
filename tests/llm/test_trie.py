"""The conversation tree against brute force.  All chat turns are made up for the test."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from trialkit.llm.trie import number_turns, prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, kids int"


def expected_tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        children = sum(1 for m in members if m and m[:-1] == node)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children, len(childless), saved, digest))
    return sorted(rows, key=str)


def found_tree(turns, conversations=None):
    return sorted((tuple(r) for r in prefix_tree(turns, conversations).collect()), key=str)


def test_tree_equals_brute_force_on_odd_conversations(spark):
    start = [("user", "hello"), ("assistant", "good day"), ("user", "é")]
    deep = [("user", f"step {i}") for i in range(70)]
    conversations = {
        1: start, 2: start, 30: start + [("user", "more")], 4: start[:1], 5: start[:2] + [("user", "other")], 6: [("user", ""), ("", "x")],
        7: deep, 8: deep[:40] + [("user", "branch")], 9: deep[:40] + [("assistant", "branch")], 10: deep, 11: [("a", "bc")], 12: [("ab", "c")], 13: [("user", "same")] * 3,
    }
    rows = [(c, i if i else None, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0)], SCHEMA)
    more = spark.createDataFrame([(99,), (98,), (1,), (None,)], "conv_id long")
    expected = {c: tuple(t) for c, t in conversations.items()}
    assert found_tree(turns) == expected_tree(expected)
    assert found_tree(turns, more) == expected_tree(expected | {99: (), 98: ()})


def test_no_conversation_gives_no_node(spark):
    assert found_tree(spark.createDataFrame([], SCHEMA)) == []


def test_a_conversation_is_numbered_across_tasks(spark):
    rows = [(1, i, "user", "x", 0) for i in range(3000)] + [(2, 5, "b", "x", 0), (2, 5, "a", "z", 0), (2, 5, "a", "y", 0), (2, None, "c", "n", 0)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        numbered = number_turns(spark.createDataFrame(rows, SCHEMA).repartition(8), turn=F.col("turn"), text=F.col("text"))
    finally:
        spark.conf.set(coalesce, "true")
    assert numbered.filter("conv_id = 1").select("block").distinct().count() > 1
    assert numbered.filter("conv_id = 1 and position = turn + 1").count() == 3000
    assert [r.text for r in numbered.filter("conv_id = 2").orderBy("position").collect()] == ["n", "y", "z", "x"]


def test_totals_of_a_long_chain_need_few_rounds(spark, monkeypatch):
    from trialkit.llm import trie

    rounds = []
    monkeypatch.setattr(trie, "_round", lambda state, number, values, real=trie._round: rounds.append(number) or real(state, number, values))
    chain = spark.createDataFrame([(i, i - 1 if i else None, i, 0 if i == 299 else 1, 1) for i in range(300)], "node long, parent long, depth long, kids long, n long")
    assert {r.node: r.n for r in subtree_totals(chain, ["n"]).collect()} == {i: 300 - i for i in range(300)}
    assert len(rounds) <= 18

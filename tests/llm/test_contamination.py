"""Test items in documents against brute force, on made-up words."""

import re

import numpy as np
import pytest

from trialkit.llm.contamination import find_test_items, without_test_items

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def items(spark):
    random = np.random.default_rng(7)
    texts = [" ".join(random.choice(["ab", "cd", "é", "x1"], n)) for n in (30, 30, 12, 10, 9, 3, 1)]
    rows = [(f"q{i}", t) for i, t in enumerate(texts)] + [("twice", texts[0]), ("none", None), ("signs", "?! -"), (None, "unnamed item of the set")]
    return spark.createDataFrame(rows, "item_id string, text string")


@pytest.fixture(scope="module")
def docs(spark, items):
    random = np.random.default_rng(8)
    known = [r.text for r in items.collect() if r.text]
    texts = [" ".join(random.choice(["AB", "cd", "É", "é", "x1", "new"], 60)) for _ in range(20)]
    texts += [f"start, {k.upper()}. end" for k in known] + [" ".join(known), known[0][:-3], "", None, "...", known[0], known[0]]
    return spark.createDataFrame([(i % 30, t, i) for i, t in enumerate(texts)], "doc_id long, text string, matches int")


@pytest.mark.parametrize("size", [1 << 20, 150])
def test_hits_equal_brute_force(docs, items, size):
    windows = {}
    for r in items.collect():
        w = words(r.text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(r.item_id)
    expected = []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        expected.append((r.doc_id, len(w), len(hit), sorted(found - {None})))
    rows = find_test_items(docs, items, item_bytes=size).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == sorted(expected)
    texts = {r.item_id: words(r.text) for r in items.collect()}
    for r in rows:
        for m in r.matches:
            assert any(w == texts[m.item_id][i : i + m.words] for w in [words(d.text)[m.start : m.start + m.words] for d in docs.filter(docs.doc_id == r.doc_id).collect()] for i in range(len(texts[m.item_id])))


def test_affected_documents_go(spark, docs, items):
    rest = without_test_items(docs, items)
    assert rest.columns == docs.columns
    assert find_test_items(rest, items).filter("n_hit > 0").isEmpty()
    assert without_test_items(docs, items.limit(0)).count() == docs.count()
    assert find_test_items(docs.limit(0), items).isEmpty()

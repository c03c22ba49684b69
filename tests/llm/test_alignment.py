"""Token groups of two tokenizers against brute force on odd texts."""

import os
from collections import Counter

import numpy as np
import pytest

from trialkit.llm.alignment import LONG_TEXT, BytePieces, WordPieces, align_tokens, last_of_group, pair_counts, score_links

TEXTS = [
    "plain words, and 1234 numbers", " leading and  double  spaces ", "tabs\tand\nlines\r\n", "naïve café œuvre ÄÖÜß", "日本語 и русский 🙂🙂", "<|endoftext|> <s> </s>",
    "don't they'll I'VE", "x", " ", "\x00\x01", "", None, "a mark ▁ that one tokenizer takes for a space", "plain words, and 1234 numbers", "unhappiness unhappily",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(f"d{i}", t, 0) for i, t in enumerate(TEXTS)], "doc_id string, text string, links int")


def ends(pieces, ids):
    return dict(zip(np.cumsum(pieces.size[ids]).tolist(), ids.tolist(), strict=True))


def test_groups_and_links_equal_brute_force(docs, files):
    a, b = BytePieces(files[0]), WordPieces(files[1])
    expected, links = {}, {}
    for r in docs.collect():
        x, y = (ends(p, p.ids(t)) if r.text else {} for p, t in ((a, f" {r.text}"), (b, r.text)))
        if r.text and "▁" in r.text:
            x = y = {}
        cuts, groups, start = sorted(set(x) & set(y)), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(t[e]) for e in t if start < e <= cut) for t in (x, y)))
            start = cut
        links[r.doc_id] = [(x[c], y[c]) for c in cuts]
        expected[r.doc_id] = (len(x), len(y), ";".join(groups))
    aligned = align_tokens(docs, *files)
    assert {r.doc_id: (r.n_a, r.n_b, r.groups) for r in aligned.collect()} == expected
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    assert {(r.a, r.b): r["count"] for r in pair_counts(aligned).collect()} == counts
    best = {i: max(n for (_, j), n in counts.items() if i == j) for _, i in counts}
    scored = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in score_links(aligned).collect()}
    assert scored == {d: (len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p)) for d, p in links.items()}


def test_both_byte_level_libraries_give_the_same_ids(files):
    a = BytePieces(files[0])
    letters = "".join(chr(c) for c in [*range(1, 0x3000), *range(0xFE00, 0x10000), *range(0x1F300, 0x1F700)] if not 0xD800 <= c < 0xE000)
    for text in [*filter(None, TEXTS), *(f" {c}x {c} 1{c}" for c in letters[::7]), letters]:
        assert a.ids(text).tolist() == a.slow.encode(text, add_special_tokens=False).ids
    assert a.joined(a.ids(" " * (LONG_TEXT * 6))).tobytes() == b" " * (LONG_TEXT * 6)


def test_a_chain_of_overlaps_is_one_group():
    a, b = np.arange(2, 4001, 2), np.append(np.arange(1, 4000, 2), 4000)
    assert set(last_of_group(a, b)) == {len(a) + len(b) - 1}
    assert last_of_group(np.array([1, 2]), np.array([1, 2])).tolist() == [2, 3, 2, 3]


def test_no_texts(docs, files):
    assert score_links(align_tokens(docs.limit(0), *files)).isEmpty()
    assert [tuple(r)[1:] for r in score_links(align_tokens(docs.filter("text is null"), *files)).collect()] == [(0, 0, "", 0, 0, 0)]

"""The whole pipeline on made-up documents with odd ids and columns."""

import os

import numpy as np
import pytest

import corpus_pipeline
from trialkit.llm import packing, tokens
from trialkit.llm.jaccard import keep_one_of_each
from trialkit.llm.mixing import mixed
from trialkit.llm.quality import keep_good

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "st", "r", "ling")]


def prose(seed, n=200):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    named = [(i, prose(i)) for i in range(1, 30)]
    # Some ids are missing and one names two texts; the last rows are repeats, a near copy, and texts that are too short.
    odd = [(None, prose(100)), (None, prose(101)), (7, prose(102)), (1, prose(1)), (None, prose(2)), (40, prose(3) + " end"), (41, "short"), (42, None), (None, "")]
    return [(i, t, "en", "web", len(t or ""), 5, "x") for i, t in named + odd]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, taken string"


def test_no_document_is_lost(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    ids, found = tokens.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), set()
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        held = np.frombuffer(row.ids, "<u4")
        found |= {(p.doc_id, held[p.offset : p.offset + p.length].tobytes()) for p in row.parts if p.copy == 1}
    expected = {(i, ids.of(t.encode()) + np.array([1], "<u4").tobytes()) for i, t, *_ in rows[:32]}
    assert found == expected


def test_stages_keep_rows_with_odd_ids(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = lambda found: sorted((r.doc_id or 0, r.text) for r in found.collect())
    good = keep_good(docs)
    assert good.columns == docs.columns
    assert texts(good) == sorted((i or 0, t) for i, t, *_ in rows[:-3])
    assert texts(keep_one_of_each(good)) == sorted((i or 0, t) for i, t, *_ in rows[:32])
    mix = mixed(docs, copy="copy")
    assert mix.columns == [*docs.columns, "copy"]
    assert sum(len(r.text.split()) for r in mix.collect()) == round(1.5 * sum(len((r[1] or "").split()) for r in rows))


def test_long_texts_count_by_their_pieces(spark):
    docs = spark.createDataFrame([("a" * 100_000,), ("b",), (None,), ("",)], "text string")
    assert packing.most_pieces(docs) == 4 + 100_000 // 4096
    assert packing.most_pieces(docs.limit(0)) == 0

"""Token counts and ids against the tokenizers' own libraries on odd strings."""

import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trialkit.llm.packing import tokenized_pieces
from trialkit.llm.tokens import count_tokens

SIGNS = ["a", "The", "unhappiness", " ", "  ", "\n", "\t", "é", "é", "ß", "日本", "🙂", "▁", "<s>", "</s>", "<unk>", "<|endoftext|>", "1234", "don't", "\x00", "​", " ", "ﬁ", ".", "--", "[CLS]", "|||"]


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(9)
    return ["".join(random.choice(SIGNS, random.integers(1, 30))) for _ in range(1500)] + ["", None, "word " * 9000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, file("piece_bpe_32k.model")).collect()}
    counts = [len(model.encode(t or "")) for t in texts]
    assert found == {i: (len((t or "").encode()), n, n > 4096) for i, (t, n) in enumerate(zip(texts, counts, strict=True))}


def test_pieces_hold_the_ids_of_the_library(docs, texts):
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    found = {}
    for r in tokenized_pieces(docs, file("word_bpe_49k.json")).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and len(ids) <= 4096
        found[r.doc_id] += ids
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}

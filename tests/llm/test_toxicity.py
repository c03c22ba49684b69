"""The toxicity classifier on made-up texts and labels."""

import zlib

import numpy as np

from trialkit.llm import toxicity


def test_every_labelled_text_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE", 150)  # several tasks
    random = np.random.default_rng(3)
    letters = [chr(97 + i) + chr(97 + j) for i in range(20) for j in range(20)]
    rows = []
    for i in range(900):
        label = i % 3 == 0
        rows.append((i, " ".join([*random.choice(letters, 30), "vile" if label else "kind"]), "en", int(label)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    texts = toxicity.labelled_texts(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    learned = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5]
    assert texts.count() == len(learned)
    seen = toxicity._summed(texts, lambda documents, labels: np.array([len(labels), labels.sum()] + [0] * toxicity.PARTS))
    assert seen[:2].tolist() == [len(learned), sum(r[3] for r in learned)]
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()}
    held_out = [r for r in rows if found[r[0]].held_out]
    assert len(held_out) == len(rows) - len(learned)
    assert np.mean([found[r[0]].predicted == r[3] for r in held_out]) > 0.95


def test_a_share_sends_four_bytes_a_number_whatever_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE", 40)
    docs = spark.range(100).selectExpr("id as doc_id", "concat('word', id) as text", "'en' as lang", "cast(id % 2 as int) as toxic")
    texts = toxicity.labelled_texts(docs.drop("toxic").repartition(7), docs.select("doc_id", "toxic"))
    sent = toxicity._results(texts, lambda documents, labels: np.ones(3200)).selectExpr("count(distinct task)", "sum(length(numbers))").first()
    shares = -(-texts.count() // 40)
    assert tuple(sent) == (shares, shares * 3200 * 4)

"""Removes passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is parsed against the texts of all documents with a smaller id.  The references are
indexed by their windows of a fixed number of words, in hash blocks that Spark spreads out.  A parse
takes the longest run of words whose windows all point to one reference as a factor.  At a factor's
end it also looks at the windows that straddle the boundary, since another reference may go on there.

Only windows with a chance are looked up.  Each window is represented by the smallest hash among the
shorter runs inside it, its seed.  Equal windows have equal seeds, so a window whose seed no other
document holds is unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.llm.packed import bucket_count, deal, pack_groups, unpack
from trialkit.llm.words import Words, chunks, mix, words_of

#: Records that a task gathers before it sends them on.
HELD_RECORDS = 1_000_000
_RECORDS = "bucket int, keys binary, docs binary, known_keys binary, known_docs binary, known_sources binary"

_FIELDS = [field.split()[0] for field in _RECORDS.split(", ")]


def windows_and_seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start words, hashes and seeds of all windows of `length` words."""
    short = max(1, length // 2)
    at, windows = words.ngrams(length)
    starts, runs = words.ngrams(short)
    full = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    full[starts] = runs
    seeds = full[at]
    for offset in range(1, length - short + 1):
        np.minimum(seeds, full[at + offset], out=seeds)
    return at, windows, seeds


def _records(keys: np.ndarray, docs: np.ndarray, buckets: int, everyone: bool) -> Iterator[pa.RecordBatch]:
    """Deals out (key, document) records after a first look at the keys that several documents share here.

    One record of such a key goes on to meet the other tasks' records.  The rest are settled: they
    repeat the smallest document, and travel as known results in buckets of their own documents.
    So a key that a third of all documents hold costs its bucket one record for each task, not for
    each document.  With `everyone`, the smallest document is to learn of the others too.
    """
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))
    keys, docs = keys[new], docs[new]
    head = np.append(True, keys[1:] != keys[:-1])
    first = np.flatnonzero(head)
    size = np.diff(np.append(first, len(keys)))
    source = np.repeat(docs[first], size)
    known = np.repeat(size > 1, size) if everyone else ~head
    main = deal(keys[head], {"keys": keys[head], "docs": docs[head]}, buckets)
    none = pa.array([None] * main.num_rows, pa.binary())
    yield pa.RecordBatch.from_arrays([*main.columns, none, none, none], _FIELDS)
    if known.any():
        found = {"keys": keys[known], "docs": docs[known], "sources": source[known]}
        side = deal(mix(docs[known].view(np.uint64)), found, buckets)
        none = pa.array([None] * side.num_rows, pa.binary())
        yield pa.RecordBatch.from_arrays([side.column(0), none, none, *side.columns[1:]], _FIELDS)


def _meet(records: DataFrame, buckets: int, everyone: bool) -> DataFrame:
    """For each document its keys that others hold too, with the smallest such document.

    Unless `everyone`, only keys that a smaller document holds count.
    """

    def meet(table: pa.Table) -> pa.Table:
        keys, docs = unpack(table["keys"], np.uint64), unpack(table["docs"], np.int64)
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        size = np.diff(np.append(first, len(keys)))
        source = np.repeat(docs[first], size)
        shared = np.repeat(size > 1, size) if everyone else docs != source
        keys = np.concatenate([keys[shared], unpack(table["known_keys"], np.uint64)])
        docs = np.concatenate([docs[shared], unpack(table["known_docs"], np.int64)])
        source = np.concatenate([source[shared], unpack(table["known_sources"], np.int64)])
        return pa.Table.from_batches([deal(mix(docs.view(np.uint64)), {"keys": keys, "docs": docs, "sources": source}, buckets)])

    def gather(table: pa.Table) -> pa.Table:
        keys, docs, sources = (unpack(table[c], t) for c, t in (("keys", np.uint64), ("docs", np.int64), ("sources", np.int64)))
        return pa.Table.from_batches([pack_groups(docs, {"keys": keys, "sources": sources}, "id")])

    met = records.groupBy("bucket").applyInArrow(meet, "bucket int, keys binary, docs binary, sources binary")
    return met.groupBy("bucket").applyInArrow(gather, "id long, keys binary, sources binary")


def _hashed(batches: Iterator[pa.RecordBatch], buckets: int, length: int, everyone: bool) -> Iterator[pa.RecordBatch]:
    """Records of the seeds of all texts or, given each text's shared seeds, of its windows with one."""
    keys, docs, held = [], [], 0
    for batch in batches:
        batch = batch.filter(batch.column(0 if everyone else 2).is_valid())
        ids = batch.column(0).cast(pa.int64()).to_numpy()
        for rows, data, offsets in chunks(batch.column(1)):
            words = words_of(data, offsets)
            at, windows, seeds = windows_and_seeds(words, length)
            bounds = np.searchsorted(at, words.first)
            if everyone:
                new = np.append(True, seeds[1:] != seeds[:-1])[: len(seeds)]
                new[bounds[:-1][np.diff(bounds) > 0]] = True
                keys.append(seeds[new])
                docs.append(np.repeat(ids[rows], np.diff(bounds))[new])
            else:
                for i in range(len(offsets) - 1):
                    shared = np.frombuffer(batch.column(2)[rows.start + i].as_buffer(), np.uint64)
                    found = windows[bounds[i] : bounds[i + 1]][np.isin(seeds[bounds[i] : bounds[i + 1]], shared)]
                    keys.append(found)
                    docs.append(np.full(len(found), ids[rows.start + i], np.int64))
            held += len(keys[-1])
            if held > HELD_RECORDS:
                yield from _records(np.concatenate(keys), np.concatenate(docs), buckets, everyone)
                keys, docs, held = [], [], 0
    if held:
        yield from _records(np.concatenate(keys), np.concatenate(docs), buckets, everyone)


def parse(at: np.ndarray, source: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Factors (first word, words, reference) from the starts of repeated windows and their references."""
    if not len(at):
        return []
    cut = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(source) != 0)))
    stop = np.append(cut[1:], len(at)) - 1
    return list(zip(at[cut].tolist(), (at[stop] - at[cut] + length).tolist(), source[cut].tolist(), strict=True))


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Each document's words without passages that documents with a smaller `doc_id` hold.

    A passage is a run of `length` words or more in which every window of `length` words also stands
    in one of those.  Documents are judged as they came, not by what is left of them.  Returns
    `n_words` and `n_removed`, the `factors` (start, words, reference) and the rest as `kept`, joined
    by single spaces.  Null texts have no words.  Rows without a `doc_id` are kept whole.
    """
    buckets = bucket_count(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    named = F.col("id").cast(kind).alias("doc_id")
    seeds = _meet(texts.mapInArrow(lambda b: _hashed(b, buckets, length, True), _RECORDS), buckets, True).select(named, "keys")
    # Both joins are outer ones of the same rows, so that Spark shuffles the texts once for the two.
    candidates = texts.join(seeds, "doc_id", "left").select("doc_id", "text", "keys")
    repeats = _meet(candidates.mapInArrow(lambda b: _hashed(b, buckets, length, False), _RECORDS), buckets, False).select(named, "keys", "sources")

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch.column(1)):
                words = words_of(data, offsets)
                at, windows = words.ngrams(length)
                bounds = np.searchsorted(at, words.first)
                counts, removed, factors, kept = np.diff(words.first), [], [], []
                for i in range(len(offsets) - 1):
                    text, held = data[offsets[i] : offsets[i + 1]].tobytes().split(), batch.column(2)[rows.start + i]
                    found = []
                    if held.is_valid:
                        keys = np.frombuffer(held.as_buffer(), np.uint64)
                        sources = np.frombuffer(batch.column(3)[rows.start + i].as_buffer(), np.int64)
                        order = np.argsort(keys)
                        own = windows[bounds[i] : bounds[i + 1]]
                        place = np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)
                        match = np.flatnonzero(keys[order[place]] == own)
                        found = parse(match, sources[order[place[match]]], length)
                        left = np.ones(len(text), bool)
                        for start, size, _ in found:
                            left[start : start + size] = False
                        text = [text[j] for j in np.flatnonzero(left).tolist()]
                    removed.append(int(counts[i]) - len(text))
                    factors.append([{"start": a, "words": n, "reference": s} for a, n, s in found])
                    kept.append(b" ".join(text))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("reference", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(factors, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "factors", "kept"],
                )

    return texts.join(repeats, "doc_id", "left").select("doc_id", "text", "keys", "sources").mapInArrow(
        factor, f"doc_id {kind}, n_words long, n_removed long, factors array<struct<start:int,words:int,reference:long>>, kept string"
    )

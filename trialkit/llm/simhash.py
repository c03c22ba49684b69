"""SimHash fingerprints of documents and the search for near ones."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialkit.llm.words import chunks, words_of

#: A term is a run of so many words.
TERM_WORDS = 2


def fingerprint(texts: pa.Array) -> np.ndarray:
    """64-bit SimHash of each text.  Every term's hash votes on each bit, with the term's length as weight.

    Long terms weigh more, because pairs of short words occur everywhere.  A text of one word has
    that word as its term; one without words has the fingerprint 0.
    """
    out = np.zeros(len(texts), np.uint64)
    for rows, data, offsets in chunks(texts):
        words = words_of(data, offsets)
        at, terms = words.ngrams(TERM_WORDS)
        counts = np.diff(words.first)
        single = words.first[:-1][counts == 1]
        order = np.argsort(np.concatenate([at, single]), kind="stable")
        at, terms = np.concatenate([at, single])[order], np.concatenate([terms, words.hashes[single]])[order]
        if not len(at):
            continue
        last = np.minimum(at + TERM_WORDS, words.first[1:][np.searchsorted(words.first, at, "right") - 1]) - 1
        weight = np.minimum(words.end[last] - words.start[at], 60).astype(np.uint8)
        bits = np.unpackbits(terms.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
        bits *= weight[:, None]
        some = np.flatnonzero(counts)
        starts = np.searchsorted(at, words.first[some])
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        half = np.add.reduceat(weight, starts, dtype=np.int64)
        signs = np.packbits(2 * votes > half[:, None], axis=1)
        out[rows.start + some] = signs.view("<u8").ravel()
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine similarity of the term vectors as estimated from two fingerprints, from 0 to 1."""
    distance = np.bitwise_count(a ^ b)
    return np.clip(np.cos(np.pi * distance / 64), 0, 1)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """`doc_id` and the fingerprint of each whole text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprint(texts).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of different fingerprints that differ in 1 to `radius` bits, the smaller one first.

    The 64 bits are cut into blocks.  Two fingerprints within the radius agree on at least
    `blocks - radius` whole ones, so each table keys on one choice of that many blocks and an equal
    key finds the pair.  Equal fingerprints are one row here; nothing is capped.
    """
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << cuts[b + 1]) - (1 << cuts[b])) for b in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    prints = prints.select("fingerprint").filter("fingerprint is not null").distinct()
    table = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("table", "key"))
    a, b = table.alias("a"), table.alias("b")
    pairs = a.join(b, ["table", "key"]).filter("a.fingerprint < b.fingerprint and bit_count(a.fingerprint ^ b.fingerprint) <= " + str(radius))
    return pairs.select(F.col("a.fingerprint").alias("fingerprint"), F.col("b.fingerprint").alias("near_fingerprint")).distinct()


def _parts(ids: Column, cuts: list[int], least: int | None) -> Column:
    """The part of the id order that a document belongs to and, for a first one, also the part before."""

    @F.arrow_udf("array<struct<part:int,ahead:boolean>>")
    def of(column: pa.Array) -> pa.Array:
        bounds, values = np.array(cuts, np.int64), column.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
        parts = np.searchsorted(bounds, values, "right")
        rows = []
        for value, part in zip(values.tolist(), parts.tolist(), strict=True):
            row = [{"part": part, "ahead": False}]
            if part and value == cuts[part - 1]:
                row.append({"part": part - 1, "ahead": True})
            if value == least:
                row.append({"part": len(cuts), "ahead": True})
            rows.append(row)
        return pa.array(rows, pa.list_(pa.struct([("part", pa.int32()), ("ahead", pa.bool_())])))

    return of(ids)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how near the edit and the next text are.

    The edit replaces the last quarter of the characters by as many from the start of the next
    document in `doc_id` order; the last document is followed by the first.  Documents are dealt
    out in ranges of ids, and the first one of a range also goes to the range before, so every task
    sees the next text of each of its documents.  A null text counts as empty.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    least, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10_000)).first()
    cuts = sorted(set(cuts or []) - {least})
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(_parts(docs["doc_id"], cuts, least)).alias("to"))
    ordered = dealt.select("to.part", "to.ahead", "doc_id", "text").repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("ahead", "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                table = pa.Table.from_batches([batch.slice(at, 1000)])
                table = pa.concat_tables([held, table]) if held is not None else table
                held = table.slice(table.num_rows - 1)
                if held["ahead"][0].as_py():  # only the first one after the range counts
                    table = table.slice(0, table["ahead"].index(True).as_py() + 1)
                yield compared(table)
                if held["ahead"][0].as_py():
                    return

    def compared(table: pa.Table) -> pa.RecordBatch:
        texts = table["text"].to_pylist()
        edited = []
        for text, following in zip(texts, texts[1:], strict=False):
            n = len(text) // 4
            edited.append((text[: len(text) - n] + following[:n]).encode())
        own, other = fingerprint(pa.array(texts, pa.large_string())), fingerprint(pa.array(edited, pa.large_binary()))
        hexed = lambda prints: pa.array([f"{x:016x}" for x in prints.tolist()], pa.string())
        return pa.RecordBatch.from_arrays(
            [
                table["doc_id"].slice(0, len(edited)).combine_chunks(), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()), hexed(own[:-1]), hexed(other),
                pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:])),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )

"""Packs tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.llm.tokens import word_ids

#: Pieces packed together.  Each group leaves about one sequence partly empty.
GROUP_PIECES = 20_000
#: The same where pieces bring their ids along, up to 16 KB each.
GROUP_SEQUENCE_PIECES = 4_000


def most_pieces(docs: DataFrame, length: int = 4096) -> int:
    """The number of pieces that the texts have at most: an id stands for a byte or more."""
    more = F.floor(F.octet_length("text") / length)
    return docs.agg(F.count("*") + F.coalesce(F.sum(more), F.lit(0))).first()[0]


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1) -> DataFrame:
    """Token ids of each whole text and `end`, cut into pieces of at most `length` ids.

    `start` is the number of the document's ids before the piece; `ids` are packed 32-bit integers,
    little-endian.  Null and empty texts are a piece that holds `end` alone.  A `copy` column stays.
    """
    keys = [c for c in ("doc_id", "copy") if c in docs.columns]
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, pieces, ids = [], [], []
                for row, text in enumerate(part.column(len(keys)).cast(pa.large_binary())):
                    found = ids_of.of(text.as_py() or b"") + last
                    for piece, start in enumerate(range(0, len(found), 4 * length)):
                        rows.append(row)
                        pieces.append(piece)
                        ids.append(found[start : start + 4 * length])
                pieces = pa.array(pieces, pa.int32())
                starts = pa.array(np.asarray(pieces, np.int64) * length)
                named = [part.column(i).take(pa.array(rows)) for i in range(len(keys))]
                yield pa.RecordBatch.from_arrays([*named, pieces, starts, pa.array(ids, pa.binary())], [*keys, "piece", "start", "ids"])
        ids_of.forget()

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keys)
    return docs.select(*keys, "text").mapInArrow(cut, f"{kinds}, piece int, start long, ids binary")


class _Pool:
    """Unpacked pieces by length.  Bit i of `present` is set while a piece of length i is left."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.rows = defaultdict(list)
        for row in np.argsort(-lengths, kind="stable")[::-1].tolist():
            self.rows[int(lengths[row])].append(row)
        self.present = self.mirrored = 0
        for n in self.rows:
            self._flip(n)

    def _flip(self, n: int) -> None:
        self.present ^= 1 << n
        self.mirrored ^= 1 << (self.capacity - n)

    def largest(self, most: int) -> int:
        """The greatest length left that is at most `most`; 0 if there is none."""
        return max((self.present & ((2 << most) - 1)).bit_length() - 1, 0)

    def take(self, n: int) -> int:
        row = self.rows[n].pop()
        if not self.rows[n]:
            self._flip(n)
        return row

    def put(self, n: int, row: int) -> None:
        if not self.rows[n]:
            self._flip(n)
        self.rows[n].append(row)

    def pair(self, most: int, more_than: int) -> tuple[int, int] | None:
        """Two lengths left whose sum is the greatest up to `most` and above `more_than`."""
        for total in range(most, more_than, -1):
            both = self.present & (self.mirrored >> (self.capacity - total))
            while both:
                a = both.bit_length() - 1
                b = total - a
                if a != b or len(self.rows[a]) > 1:
                    return a, b
                both ^= 1 << a
        return None


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for pieces of the given lengths, each from 1 to `capacity`.

    A bin takes the longest piece left and then, again and again, the longest one that fits.  If a
    gap remains, its smallest piece gives way to two others that fill its place and the gap better.
    """
    pool = _Pool(lengths, capacity)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while pool.present:
        held: list[tuple[int, int]] = []
        gap = capacity
        while n := pool.largest(gap):
            held.append((n, pool.take(n)))
            gap -= n
        while gap and len(held) > 1:
            small, row = held[-1]
            found = pool.pair(gap + small, small)
            if not found:
                break
            held.pop()
            held += [(n, pool.take(n)) for n in found]
            pool.put(small, row)
            gap += small - sum(found)
            held.sort(reverse=True)
        at = 0
        for n, row in held:
            bins[row], offsets[row] = number, at
            at += n
        number += 1
    return bins, offsets


def place(pieces: DataFrame, total: int, length: int = 4096) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces that have a `length` column.

    `total` is roughly the number of pieces; it sets how many groups they are packed in, so that no
    task holds more than a group however large the corpus is.
    """
    groups = max(1, round(total / GROUP_PIECES))
    names = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_two_fit(table["length"].to_numpy(), length)
        group = table["_group"].to_numpy().astype(np.int64)
        return table.select(names).append_column("sequence_id", pa.array(group << 32 | bins)).append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return grouped.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Each piece of each document with a checksum of its ids and its place in a sequence.

    Documents longer than `length` ids are cut; no sequence exceeds it.  The ids themselves stay
    out of the shuffle; `sequences` returns them.
    """
    pieces = tokenized_pieces(docs, tokenizer, length).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    return place(pieces, most_pieces(docs, length), length)


def sequences(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """The packed training sequences of all rows of `docs`; see `join_pieces`.

    A `copy` column tells rows with the same `doc_id` apart.
    """
    return join_pieces(tokenized_pieces(docs, tokenizer, length), most_pieces(docs, length), length)


def join_pieces(pieces: DataFrame, total: int, length: int = 4096) -> DataFrame:
    """Packs tokenized pieces into sequences: `sequence_id`, `ids` and the `parts` they come from.

    `ids` are packed 32-bit integers, little-endian.  Each part names its document, the copy if
    pieces have one, the `start` in the document's ids, and its `offset` and `length` in the
    sequence.  `total` is roughly the number of pieces.
    """
    groups = max(1, round(total / GROUP_SEQUENCE_PIECES))
    keys = [c for c in ("doc_id", "copy") if c in pieces.columns]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in [*keys, "piece"]])
        lengths = pc.binary_length(table["ids"]).to_numpy().astype(np.int64) // 4
        bins, offsets = best_two_fit(lengths, length)
        order = np.lexsort((offsets, bins))
        table, bins, lengths = table.take(pa.array(order)), bins[order], lengths[order]
        first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        ends = np.append(0, np.cumsum(4 * lengths))
        data = memoryview(b"".join(table["ids"].to_pylist()))
        bounds = [*ends[first].tolist(), len(data)]
        ids = pa.array([bytes(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
        columns = [*(table[c].combine_chunks() for c in [*keys, "start"]), pa.array(offsets[order]), pa.array(lengths)]
        parts = pa.StructArray.from_arrays(columns, [*keys, "start", "offset", "length"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(bins)), pa.int32()), parts)
        group = table["_group"][0].as_py()
        return pa.table({"sequence_id": pa.array(group << 32 | bins[first]), "ids": ids, "parts": lists})

    part = ",".join(f"{c}:{pieces.schema[c].dataType.simpleString()}" for c in keys)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys, "piece"), F.lit(groups)).cast("int"))
    return grouped.groupBy("_group").applyInArrow(pack, f"sequence_id long, ids binary, parts array<struct<{part},start:bigint,offset:bigint,length:bigint>>")

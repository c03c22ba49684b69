"""Finds passages of test sets in training documents, by suffix arrays of the documents.

Every run of documents that a task reads becomes a shard: an array of its word positions, sorted by
the words that follow.  All suffixes of the test items are then looked up in it by binary search.
Those that share at least a window of words are followed to their longest match.

A position can only match where an item has the same words, so words outside the items' vocabulary
end a suffix, and positions where no window can fit are never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialkit.llm.words import Words, chunks, words_of
from trialkit.session import scratch_path

#: Anything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

#: Bytes of test items that are searched for at once.  More items take further passes over the documents.
ITEM_BYTES = 16 << 20

MATCHES = "array<struct<item_id:string,start:int,words:int>>"
_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))


@dataclass
class Suffixes:
    """The words of some test items, and their windows in lexicographic order."""

    names: list[str | None]  # item ids
    vocabulary: np.ndarray  # sorted hashes of all words
    words: np.ndarray  # every item's words as places in the vocabulary, from 1, with a 0 after each item
    windows: np.ndarray  # first words of the windows, each distinct window once
    sizes: np.ndarray  # words of each window
    shared: np.ndarray  # for each start of a window: which distinct window it is
    owners: np.ndarray  # and which item it belongs to
    length: int

    def least(self) -> np.ndarray:
        """For each word of the vocabulary the words of the shortest window that begins with it."""
        least = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, self.words[self.windows], self.sizes)
        return least


def _keys(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int, filler: int = 0) -> np.ndarray:
    """The first `sizes` words from each start as byte strings that sort like the words."""
    steps = np.arange(length)
    inside = steps < sizes[:, None]
    found = words[np.minimum(starts[:, None] + steps, len(words) - 1)] if len(words) else np.empty((len(starts), length))
    return np.ascontiguousarray(np.where(inside, found, filler), ">u4").view(f"S{4 * length}").ravel()


def suffixes_of(names: list[str | None], texts: pa.Array, length: int) -> Suffixes:
    """Prepares test items for the search.  An item of fewer than `length` words is one window."""
    parts, counts = [], []
    for _, data, offsets in chunks(texts):
        found = words_of(data, offsets, fold_case=True, separators=SEPARATORS)
        parts.append(found.hashes)
        counts.append(np.diff(found.first))
    hashes = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    sizes = np.concatenate(counts) if counts else np.empty(0, np.int64)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    first = np.append(0, np.cumsum(sizes + 1))
    words = np.zeros(first[-1], np.int64)
    words[np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)] = places + 1
    number = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    owners = np.repeat(np.arange(len(sizes)), number)
    starts = np.arange(len(owners)) - np.repeat(np.cumsum(number) - number, number) + first[owners]
    widths = np.minimum(sizes[owners], length)
    _, one, shared = np.unique(_keys(words, starts, widths, length), return_index=True, return_inverse=True)
    return Suffixes(names, vocabulary, words, starts[one], widths[one], shared, owners, length)


class Search:
    """Looks up the suffixes of test items in shards of documents."""

    def __init__(self, items: Suffixes):
        self.items, self.least = items, items.least()
        self.low = _keys(items.words, items.windows, items.sizes, items.length)
        self.high = _keys(items.words, items.windows, items.sizes, items.length, 0xFFFFFFFF)
        order = np.argsort(items.shared, kind="stable")
        self.owners = items.owners[order]
        self.bounds = np.searchsorted(items.shared[order], np.arange(len(items.windows) + 1))

    def shard(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions of a shard at which a window occurs, and the window; a position may repeat."""
        items = self.items
        if not len(found.hashes) or not len(items.windows):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        place = np.minimum(np.searchsorted(items.vocabulary, found.hashes), len(items.vocabulary) - 1)
        self.words = np.where(items.vocabulary[place] == found.hashes, place + 1, 0)
        ends = np.union1d(np.flatnonzero(self.words == 0), np.append(found.first, len(self.words)))
        at = np.arange(len(self.words))
        self.run = ends[np.searchsorted(ends, at, "right")] - at
        at = np.flatnonzero(self.run >= self.least[self.words])
        keys = _keys(self.words, at, self.run[at], items.length)
        order = np.argsort(keys)
        at, keys = at[order], keys[order]
        low, high = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, "right")
        number = high - low
        window = np.repeat(np.arange(len(number)), number)
        return at[np.arange(len(window)) - np.repeat(np.cumsum(number) - number, number) + low[window]], window

    def longest(self, at: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Words that each position shares with the item that holds its window, from there on."""
        size, start = self.items.sizes[window].copy(), self.items.windows[window]
        open_ = np.flatnonzero(size == self.items.length)
        while len(open_):
            more = size[open_] < self.run[at[open_]]
            open_ = open_[more]
            open_ = open_[self.words[at[open_] + size[open_]] == self.items.words[start[open_] + size[open_]]]
            size[open_] += 1
        return size

    def matches(self, found: Words) -> list[tuple[list[dict], list[str]]]:
        """For each text its longest matches and the items that have a window in it."""
        at, window = self.shard(found)
        size = self.longest(at, window)
        text = np.searchsorted(found.first, at, "right") - 1
        order = np.lexsort((-size, at))
        at, window, size, text = at[order], window[order], size[order], text[order]
        result = [([], []) for _ in range(len(found.first) - 1)]
        names = self.items.names
        for i in np.unique(text).tolist():
            here = slice(*np.searchsorted(text, [i, i + 1]))
            end = np.append(-1, np.maximum.accumulate(at[here] + size[here]))
            new = np.flatnonzero(at[here] + size[here] > end[:-1]) + here.start
            first = self.owners[self.bounds[window[new]]].tolist()
            starts = (at[new] - found.first[i]).tolist()
            spans = [{"item_id": names[n], "start": s, "words": w} for n, s, w in zip(first, starts, size[new].tolist(), strict=True)]
            kinds = np.unique(window[here])
            owners = np.unique(np.concatenate([self.owners[self.bounds[k] : self.bounds[k + 1]] for k in kinds.tolist()]))
            result[i] = spans, sorted({names[n] for n in owners.tolist()} - {None})
        return result


def _overlaps(docs: DataFrame, key: str, items: Suffixes, all_rows: bool) -> DataFrame:
    """The matches of some items in each text; without `all_rows` only texts that have any."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Search(shared.value)
        for batch in batches:
            for rows, data, offsets in chunks(batch.column(1)):
                found = words_of(data, offsets, fold_case=True, separators=SEPARATORS)
                matches, names = zip(*finder.matches(found), strict=True)
                result = pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(np.diff(found.first), pa.int64()), pa.array(matches, _MATCHES), pa.array(names, pa.list_(pa.string()))],
                    [key, "n_words", "matches", "items"],
                )
                yield result if all_rows else result.filter(pa.array([bool(m) for m in matches]))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(search, f"{key} {kind}, n_words long, matches {MATCHES}, items array<string>")


def covered_words(matches: str) -> Column:
    """Words that lie in any of the matches, which may overlap."""
    end = lambda m: m["start"] + m["words"]
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["words"].alias("words"))))
    add = lambda seen, m: F.struct(
        (seen["n"] + F.greatest(F.lit(0), end(m) - F.greatest(seen["end"], m["start"]))).alias("n"), F.greatest(seen["end"], end(m)).alias("end")
    )
    return F.aggregate(ordered, empty, add)["n"].cast("long")


def find_test_items(docs: DataFrame, items: DataFrame, length: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """What every document shares with test items (`item_id`, `text`), at least `length` words at a time.

    Words are runs of letters, digits and characters beyond ASCII, in lower case (A-Z only).  An item
    of fewer words must occur whole; one without words, or with a null text, is never found.

    Returns for each row of `docs`: `doc_id`, `n_words`, `n_hit` (words inside shared windows), `items`
    (ids of all items with a window in the text, in order) and the `matches`: first word, words and an
    item for each longest match that lies in no longer one.  Null texts have no words.  An item
    without an id counts for `n_hit` and `matches` only.

    The items are searched for in groups of about `item_bytes`, one pass over the documents for each.
    """
    spark = docs.sparkSession
    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // item_bytes))
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))

    def prepared(i: int) -> Suffixes:
        rows = named.filter(group == i).toArrow()
        return suffixes_of(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), length)

    if groups == 1:
        found = _overlaps(docs, "doc_id", prepared(0), True)
    else:
        path = scratch_path(spark, "numbered-documents")
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").write.parquet(path)
        numbered = spark.read.parquet(path)
        parts = [_overlaps(numbered, "row", prepared(i), i == 0) for i in range(groups)]
        every = parts[0]
        for part in parts[1:]:
            every = every.unionAll(part)
        merged = every.groupBy("row").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        found = numbered.select("row", "doc_id").join(merged, "row")
    return found.select("doc_id", "n_words", covered_words("matches").alias("n_hit"), "items", "matches")


def without_test_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that share no window of words with a test item; see `find_test_items`.

    Rows without a `doc_id` can't be told apart and stay.
    """
    affected = find_test_items(docs, items, **options).filter("n_hit > 0").select("doc_id")
    return docs.join(affected, "doc_id", "left_anti")

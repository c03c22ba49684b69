"""Groups of near-duplicate documents: an exact similarity join on word shingles.

Sets whose Jaccard similarity reaches a threshold differ in a bounded number of shingles.  PartEnum
signatures turn that bound into equal keys.  The shingle domain is cut into groups of three
partitions, and a signature covers two partitions of a group.  A pair within the bound has at least
one group with at most one difference, so two of its partitions, and one signature, are equal.

Signatures only propose candidates.  Those that share fewer signatures than any link would take drop
out, and so do those with too many shingles that no other candidate has.  The others form clusters.
Signatures shared by chance chain many unlike sets into clusters that grow with the corpus.  Short
sketches, which bound the difference of two sets from below, therefore split the clusters first.
The shingle sets inside a cluster are then compared exactly, in blocks of bounded size, and a block
yields a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.llm.packed import bucket_count, deal, unpack
from trialkit.llm.rows import only, with_row_ids
from trialkit.llm.words import chunks, mix, words_of
from trialkit.operators.components import connected_components
from trialkit.session import ensure_checkpoint_dir

#: Sets of a cluster that are compared in one task with those of one other block.
BLOCK_SETS = 500
#: The same for sketches, which are much shorter than sets.
BLOCK_SKETCHES = 4000
#: Bits of a sketch.
SKETCH_BITS = 1024
#: Candidates up to this number (16 bytes each) are sent to all tasks, else joined.
BROADCAST_ROWS = 1_000_000
#: Shingles that are counted at once when the sets of a block are compared.
SLICE_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    for rows, data, offsets in chunks(texts):
        words = words_of(data, offsets, fold_case=True)
        at, grams = words.ngrams(size)
        bounds = np.searchsorted(at, words.first)
        for i in range(len(offsets) - 1):
            found = grams[bounds[i] : bounds[i + 1]]
            if not len(found) and words.first[i + 1] > words.first[i]:
                short = words.hashes[words.first[i] : words.first[i + 1]]
                found = mix(np.array([sum(int(h) * (2 * j + 3) for j, h in enumerate(short)) + len(short) & (1 << 64) - 1], np.uint64))
            yield rows.start + i, np.unique(found)


def set_id(shingles: np.ndarray) -> int:
    """A 63-bit name for a shingle set; equal sets have equal names."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))[0] >> np.uint64(1))


@dataclass(frozen=True)
class Band:
    """Set sizes that are compared with each other, and the most shingles in which two of them differ."""

    low: int
    high: int
    differences: int


class PartEnum:
    """Signatures of shingle sets for the similarity `percent` / 100."""

    def __init__(self, percent: int, width: float = 1.6, spare: float = 0.12):
        self.percent, self.width, self.spare = percent, width, spare
        self._bands: list[Band] = [self._band(1)]

    def _band(self, low: int) -> Band:
        high = max(low, int(low * self.width))
        return Band(low, high, 2 * high * (100 - self.percent) // (100 + self.percent))

    def bands(self, size: int) -> list[tuple[int, Band]]:
        """Bands that hold sets of `size`.  Two sizes whose ratio allows a link always share one."""
        while self._bands[-1].low <= size:
            top = self._bands[-1].high + 1
            self._bands.append(self._band(-(-top * self.percent // 100)))
        return [(i, b) for i, b in enumerate(self._bands) if b.low <= size <= b.high]

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Keys of which two linked but different sets share some, and how many a set shares at least.

        There are `spare` more groups than the bound needs, so a linked pair agrees on that many
        groups and one more.  Signatures that cover no shingle would match those of most sets.  They
        are left out, and their groups taken off the number, unless nothing would be left of it.
        """
        out, least = [], []
        for number, band in self.bands(len(shingles)):
            if not band.differences:
                continue  # only equal sets link, and these are one set already
            needed = band.differences // 2 + 1
            spare = int(needed * self.spare) + 1
            groups = needed + spare
            seed = np.uint64(number * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
            part = (mix(shingles + seed) >> np.uint64(32)) * np.uint64(3 * groups) >> np.uint64(32)
            part = part.astype(np.int64)
            count = np.bincount(part, minlength=3 * groups).reshape(-1, 3)
            halves = [np.bincount(part, (shingles >> np.uint64(s) & np.uint64(0xFFFFFFFF)).astype(np.float64), 3 * groups) for s in (0, 32)]
            total = (halves[0].astype(np.uint64) + (halves[1].astype(np.uint64) << np.uint64(32))).reshape(-1, 3)
            total = mix(total + np.arange(3 * groups, dtype=np.uint64).reshape(-1, 3) * np.uint64(0xD1B54A32D192ED03))
            covers = [(0, 1), (0, 2), (1, 2)]
            keys = np.stack([mix(total[:, a] + np.uint64(3) * total[:, b] + seed) for a, b in covers], axis=1)
            filled = np.stack([count[:, a] + count[:, b] > 0 for a, b in covers], axis=1)
            shared = spare + 1 - int((~filled.all(axis=1)).sum())
            out.append(keys[filled] if shared > 0 else keys.ravel())
            least.append(max(shared, 1))
        return (np.concatenate(out), min(least)) if out else (np.empty(0, np.uint64), 1)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sorted sets share.

    The counts are a product of incidence matrices over the shingles that at least two sets hold.
    The shingle domain is taken in slices, so that memory doesn't grow with the texts' length.
    """
    common = np.zeros((len(sets), len(sets)), np.float32)
    slices = sum(map(len, sets)) // SLICE_SHINGLES + 1
    bounds = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    cuts = [np.concatenate([[0], np.searchsorted(s, bounds), [len(s)]]).astype(np.int64) for s in sets]
    for i in range(slices):
        parts = [s[cut[i] : cut[i + 1]] for s, cut in zip(sets, cuts, strict=True)]
        _, column, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), [len(part) for part in parts])
        kept = count[column] > 1
        column, row = (np.cumsum(count > 1) - 1)[column[kept]], row[kept]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        total, width = int(column[-1]) + 1 if len(column) else 0, 1024
        for start in range(0, total, width):
            lo, hi = np.searchsorted(column, [start, start + width])
            matrix = np.zeros((len(sets), min(width, total - start)), np.float32)
            matrix[row[lo:hi], column[lo:hi] - start] = 1
            common += matrix @ matrix.T
    return common


def links(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among the sets `a`, or between `a` and `b`.

    Sets are numbered through both lists.
    """
    sets = a + (b or [])
    size = np.array([len(s) for s in sets], np.int64)
    if len(sets) == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (size.sum() - both) else []
    common = _common(sets)
    # (100 + percent) * common >= percent * (size + size), a row of sets at a time
    linked = np.empty(common.shape, bool)
    for i in range(len(sets)):
        linked[i] = (100 + percent) * common[i].astype(np.int64) >= percent * (size[i] + size)
    if b is not None:
        linked[: len(a), : len(a)] = False
        linked[len(a) :, len(a) :] = False
    return _forest(linked)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the graph with this symmetric matrix."""
    forest, left = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root] = False
        todo = [root]
        while todo:
            node = todo.pop()
            found = np.flatnonzero(linked[node] & left)
            left[found] = False
            forest += [(node, int(x)) for x in found]
            todo += found.tolist()
    return forest


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The size of a shingle set, and for each part of the shingle domain whether it holds an odd number.

    A shingle that only one of two sets has changes one bit at most, so the sets differ in at least
    as many shingles as their sketches do in bits.
    """
    part = (mix(shingles) >> np.uint64(32)) * np.uint64(SKETCH_BITS) >> np.uint64(32)
    odd = np.bincount(part.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.append(np.uint64(len(shingles)), np.packbits(odd.astype(np.uint8)).view(np.uint64))


def possible_links(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """As `links`, but from sketches: a forest of all pairs that these don't rule out."""

    def read(sketches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.stack(sketches)
        bits = np.unpackbits(np.ascontiguousarray(rows[:, 1:]).view(np.uint8), axis=1)
        return rows[:, 0].astype(np.int64), 1 - 2 * bits.astype(np.float32)

    if not a or b == []:
        return []
    size, signs = read(a)
    other_size, other = read(b) if b is not None else (size, signs)
    product = signs @ other.T
    near = np.empty(product.shape, bool)
    for i in range(len(a)):
        differences = np.maximum((SKETCH_BITS - product[i].astype(np.int64)) // 2, np.abs(size[i] - other_size))
        near[i] = (100 + percent) * differences <= (100 - percent) * (size[i] + other_size)
    if b is None:
        return _forest(near)
    both = np.zeros((len(a) + len(b),) * 2, bool)
    both[: len(a), len(a) :] = near
    both[len(a) :, : len(a)] = near.T
    return _forest(both)


def _signed(sets: Iterator[tuple[int, np.ndarray]], percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Deals out the signatures of named shingle sets, each set once a task, a million signatures at a time."""
    scheme, seen, held = PartEnum(percent), set(), 0
    fields: dict[str, list[np.ndarray]] = {"keys": [], "names": [], "least": []}
    for name, shingles in sets:
        if name not in seen:
            seen.add(name)
            keys, least = scheme.signatures(shingles)
            for field, values in zip(fields, (keys, np.full(len(keys), name, np.int64), np.full(len(keys), min(least, 255), np.uint8)), strict=True):
                fields[field].append(values)
            held += len(keys)
        if held > 1_000_000:
            packed = {field: np.concatenate(values) for field, values in fields.items()}
            yield deal(packed["keys"], packed, buckets)
            fields, held = {field: [] for field in fields}, 0
    if held:
        packed = {field: np.concatenate(values) for field, values in fields.items()}
        yield deal(packed["keys"], packed, buckets)


_SIGNED = "bucket int, keys binary, names binary, least binary"


def _sharing(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, thresholds and first holders of all signatures in a bucket that different sets share."""
    keys, names, least = (unpack(table[c], t) for c, t in (("keys", np.uint64), ("names", np.int64), ("least", np.uint8)))
    order = np.lexsort((names, keys))
    keys, names, least = keys[order], names[order], least[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))[: len(keys)]
    keys, names, least = keys[new], names[new], least[new]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    size = np.diff(np.append(first, len(keys)))
    several = np.repeat(size > 1, size)
    return names[several], least[several], np.repeat(names[first], size)[several]


def _candidates(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Sets (`node`) that share as many signatures with others as a link takes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ((set_id(s), s) for batch in batches for _, s in shingle_sets(batch.column(0), size) if len(s))
        yield from _signed(sets, percent, buckets)

    def count(table: pa.Table) -> pa.Table:
        names, least, _ = _sharing(table)
        nodes, at, shared = np.unique(names, return_index=True, return_counts=True)
        return pa.Table.from_batches([deal(mix(nodes.view(np.uint64)), {"names": nodes, "shared": shared.astype(np.int64), "least": least[at]}, buckets)])

    def enough(table: pa.Table) -> pa.Table:
        names, shared, least = (unpack(table[c], t) for c, t in (("names", np.int64), ("shared", np.int64), ("least", np.uint8)))
        nodes, at, place = np.unique(names, return_index=True, return_inverse=True)
        return pa.table({"node": nodes[np.bincount(place, shared, len(nodes)) >= least[at]]})

    shared = docs.select("text").mapInArrow(sign, _SIGNED).groupBy("bucket").applyInArrow(count, "bucket int, names binary, shared binary, least binary")
    return shared.groupBy("bucket").applyInArrow(enough, "node long")


def _without_loners(held: DataFrame, percent: int, buckets: int, part: int = 3) -> DataFrame:
    """Leaves out sets that hold too many shingles of their own to be linked with any other.

    A link takes `percent` / 100 of a set's shingles from the other set.  Only one shingle in `part`
    is looked at, which can but keep more sets: what is unique among those is a lower bound.
    """

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                slice_ = batch.slice(at, 2000)
                keys = unpack(pa.chunked_array([slice_.column(1)]), np.uint64)
                names = np.repeat(slice_.column(0).to_numpy(), np.array([len(x.as_buffer()) // 8 for x in slice_.column(1)], np.int64))
                chosen = keys % np.uint64(part) == 0
                yield deal(mix(keys[chosen]), {"keys": keys[chosen], "names": names[chosen]}, buckets)

    def own(table: pa.Table) -> pa.Table:
        keys, names = unpack(table["keys"], np.uint64), unpack(table["names"], np.int64)
        _, at, count = np.unique(keys, return_index=True, return_counts=True)
        nodes, own = np.unique(names[at[count == 1]], return_counts=True)
        return pa.Table.from_batches([deal(mix(nodes.view(np.uint64)), {"names": nodes, "own": own.astype(np.int64)}, buckets)])

    def total(table: pa.Table) -> pa.Table:
        nodes, place = np.unique(unpack(table["names"], np.int64), return_inverse=True)
        return pa.table({"node": nodes, "own": np.bincount(place, unpack(table["own"], np.int64), len(nodes)).astype(np.int64)})

    dealt = held.select("node", "shingles").mapInArrow(some, "bucket int, keys binary, names binary")
    counted = dealt.groupBy("bucket").applyInArrow(own, "bucket int, names binary, own binary").groupBy("bucket").applyInArrow(total, "node long, own long")
    loners = counted.join(held.select("node", (F.octet_length("shingles") / 8).alias("size")), "node")
    return held.join(loners.filter(100 * F.col("own") > (100 - percent) * F.col("size")).select("node"), "node", "left_anti")


def _distinct(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, sorted by `high` and then `low`."""
    order = np.lexsort((low, high))
    low, high = low[order], high[order]
    new = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: len(low)]
    return low[new], high[new]


def _clusters(held: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Each of the sets that shares signatures with others of them, and their cluster."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (
            (name.as_py(), np.frombuffer(packed.as_buffer(), np.uint64))
            for batch in batches
            for name, packed in zip(batch.column(0), batch.column(1), strict=True)
        )
        yield from _signed(sets, percent, buckets)

    def stars(table: pa.Table) -> pa.Table:
        """Links each set to the first one with the same signature."""
        names, _, head = _sharing(table)
        low, high = _distinct(head[head != names], names[head != names])
        return pa.Table.from_batches([deal(mix(high.view(np.uint64)), {"low": low, "high": high}, buckets)])

    def merged(table: pa.Table) -> pa.Table:
        """Links each set to its first neighbour only, and the other neighbours to that one too."""
        low, high = _distinct(unpack(table["low"], np.int64), unpack(table["high"], np.int64))
        first = np.append(True, high[1:] != high[:-1])[: len(high)]
        least = low[first][np.cumsum(first) - 1]
        low, high = _distinct(least, np.where(first, high, low))
        return pa.table({"a": low, "b": high})

    signed = held.select("node", "shingles").mapInArrow(sign, _SIGNED)
    edges = signed.groupBy("bucket").applyInArrow(stars, "bucket int, low binary, high binary").groupBy("bucket").applyInArrow(merged, "a long, b long")
    return _members(edges)


def _split(held: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """The clusters without the sets that no other one of theirs is near to by its sketch, and parted between such sets."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [sketch(np.frombuffer(packed.as_buffer(), np.uint64)).tobytes() for packed in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())], ["node", "sketch"])

    sketches = held.select("node", "shingles").mapInArrow(shorten, "node long, sketch binary")
    return _members(_compared(sketches, clusters, BLOCK_SKETCHES, possible_links, percent))


def _members(edges: DataFrame) -> DataFrame:
    """Each set that has an edge (`a`, `b`) to another one, and its cluster."""
    found = connected_components(edges, "a", "b")
    return found.unionAll(found.select("component", "component").distinct()).toDF("node", "cluster")


def _compared(held: DataFrame, clusters: DataFrame, size: int, find: Callable[..., list[tuple[int, int]]], percent: int) -> DataFrame:
    """Edges that `find` yields among the packed records (`node`, record) of each cluster, in blocks of `size`."""
    record = held.columns[1]
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    held = held.join(clusters.join(blocks, "cluster"), "node").select("node", "cluster", "blocks", record)
    # A set meets every other block of its cluster: it goes to the pairs of blocks that hold its own.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = held.select("node", "cluster", own.alias("own"), F.explode(pairs).alias("pair"), record).select("cluster", "pair.i", "pair.j", "own", "node", record)
    ordered = dealt.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "own", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(rows: list[tuple]) -> list[tuple[int, int]]:
            (_, i, j), unique = rows[0][0], {r[2]: r for r in rows}
            rows = list(unique.values())
            if len(rows) < 2:
                return []
            own, other = [r for r in rows if r[1] == i], [r for r in rows if r[1] != i]
            nodes = [r[2] for r in own + other]
            arrays = [[np.frombuffer(r[3], np.uint64) for r in part] for part in (own, other)]
            return [(nodes[a], nodes[b]) for a, b in find(arrays[0], arrays[1] if i != j else None, percent)]

        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([e[k] for e in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        rows: list[tuple] = []
        for batch in batches:
            found: list[tuple[int, int]] = []
            cluster, i, j, own, node, shingles = (c.to_pylist() for c in batch.columns)
            for key, *row in zip(zip(cluster, i, j, strict=True), own, node, shingles, strict=True):
                if rows and rows[0][0] != key:
                    found += edges(rows)
                    rows = []
                rows.append((key, *row))
            yield batch_of(found)
        if rows:
            yield batch_of(edges(rows))

    return ordered.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each document the size of its shingle set and the smallest `doc_id` it is linked to.

    Two documents link if their sets of `size`-word shingles, with A-Z in lower case, have a Jaccard
    similarity of `percent` / 100 or more; `component_id` also follows links through others.  Texts
    with fewer words are one shingle.  Null texts and those without words link with nothing.  The
    result has one row for each row of `docs`; rows without a `doc_id` get no component.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for _, s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([name for _, name in found], pa.int64())],
                ["doc_id", "n_shingles", "node"],
            )

    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = bucket_count(docs)
    candidates = _candidates(docs, size, percent, buckets).checkpoint()
    sets = docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, node long").checkpoint()
    first = sets.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = first.join(candidates, "node").select("doc_id", "node").checkpoint()
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for _, s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["node", "shingles"])

    held = docs.select("doc_id", "text").join(members, "doc_id").select("node", "text").mapInArrow(collect, "node long, shingles binary").checkpoint()
    sharing = _clusters(_without_loners(held, percent, max(16, buckets // 4)), percent, buckets).checkpoint()
    clusters = _split(held, sharing, percent).checkpoint()
    linked = connected_components(_compared(held, clusters, BLOCK_SETS, links, percent), "a", "b")
    # A component's id is its smallest document, so the smallest of each set comes first.
    named = first.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "doc_id")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(least, "component").select("node", "component_id")
    return sets.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group the one with the smallest `doc_id` stays.

    Ids may be null, which come last, or repeat.
    """
    rows = with_row_ids(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return only(rows, first.select("first._row"))

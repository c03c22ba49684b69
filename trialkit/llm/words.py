"""Words and word n-grams of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), or than the separators that the caller names.  A null text has no words.  Hashes depend on nothing but the
bytes, so they agree between executors and runs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for exponents below `n`."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > 16 * CHUNK_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


WHITE_SPACE = bytes([32, *range(9, 14)])


@functools.cache
def _byte_values(fold_case: bool, separators: bytes) -> np.ndarray:
    folded = np.arange(256)
    if fold_case:
        folded[65:91] += 32
    values = mix(folded.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)
    values[list(separators)] = 0
    return values


@dataclass
class Words:
    """The words of consecutive texts: `first[i]` is the index of text i's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of all n-grams that lie within one text."""
        words = len(self.hashes)
        if words < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        power, inverse = _power_tables(words + 1)
        sums = np.zeros(words + 1, np.uint64)
        np.cumsum(self.hashes * power[:words], out=sums[1:])
        last = np.repeat(self.first[1:], np.diff(self.first))[: words - n + 1]
        at = np.flatnonzero(np.arange(n, words + 1) <= last)
        return at, mix((sums[at + n] - sums[at]) * inverse[at])


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Splits the texts data[offsets[i]:offsets[i + 1]] into words; `fold_case` lower-cases A-Z."""
    values = _byte_values(fold_case, separators)[data]
    inside = values != 0
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    before[bounds] = False
    after[bounds - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, start, end, first, np.empty(0, np.uint64))
    power, inverse = _power_tables(len(data))
    values *= power[: len(data)]
    return Words(data, start, end, first, mix(np.add.reduceat(values, start) * inverse[start]))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cuts a column of texts into runs of whole texts: their rows, UTF-8 bytes and offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield slice(row, stop), data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop

"""Shuffling many small records as packed arrays.

Billions of hash records cost more as single rows than as data.  Each task therefore deals its
records out to buckets by hash and sends one row for each bucket, holding whole numpy arrays.
Spark groups the rows of a bucket again.  The number of buckets follows the size of the texts,
so a bucket stays within a task's memory at any scale.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text for each bucket of records.
BUCKET_TEXT_BYTES = 8 << 20


def bucket_count(texts: DataFrame, column: str = "text") -> int:
    """Buckets for the records of all texts: one for each 8 MiB of text, 16 at least."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(16, -(-total // BUCKET_TEXT_BYTES))


def deal(keys: np.ndarray, fields: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row for each bucket that gets records: `bucket` and every field as packed bytes."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    bounds = np.append(first, len(order)).astype(np.int32)
    arrays = [pa.array(present, pa.int32())]
    for values in fields.values():
        offsets = pa.py_buffer(bounds * np.int32(values.itemsize))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(present), [None, offsets, pa.py_buffer(values[order])]))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *fields])


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All packed values of a column, in row order."""
    parts = []
    for chunk in column.chunks:
        chunk = chunk.cast(pa.large_binary())
        if len(chunk):
            offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
            if offsets[-1] > offsets[0]:
                parts.append(np.frombuffer(chunk.buffers()[2][offsets[0] : offsets[-1]], np.uint8))
    return np.concatenate(parts).view(dtype) if parts else np.empty(0, dtype)


def pack_groups(keys: np.ndarray, fields: dict[str, np.ndarray], name: str) -> pa.RecordBatch:
    """One row for each distinct key: the key under `name`, and every field's values packed."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    bounds = np.append(first, len(order)).astype(np.int64)
    arrays = [pa.array(distinct)]
    for values in fields.values():
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(distinct), [None, offsets, pa.py_buffer(values[order])]))
    return pa.RecordBatch.from_arrays(arrays, [name, *fields])

"""Sorted id lists as short byte strings, for moving many of them between tasks.

The first id and the gaps between the others are written in groups of seven bits,
the lowest first; the top bit of a byte says that more of the number follows. An
array of BIGINT takes eight bytes an id, these lists mostly two or three.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """List ``k`` is ``values[ends[k]:ends[k + 1]]`` and sorted."""
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    first = ends[:-1][np.diff(ends) > 0]
    gaps[first] = ((values[first] << 1) ^ (values[first] >> 63)).astype(np.uint64)  # small also if negative
    size = np.ones(len(gaps), dtype=np.int64)
    for k in range(1, 10):
        size += gaps >= np.uint64(1 << 7 * k)
    after = np.concatenate(([0], np.cumsum(size)))
    data = np.empty(after[-1], dtype=np.uint8)
    for k in range(size.max(initial=0)):
        more = np.flatnonzero(size > k)
        data[after[more] + k] = ((gaps[more] >> np.uint64(7 * k)) & np.uint64(127)).astype(np.uint8) | ((size[more] > k + 1) * np.uint8(128))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(after[ends].astype(np.int32)), pa.py_buffer(data)])


def unpack(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``values`` and ``ends`` that :func:`pack` was given."""
    at = np.frombuffer(lists.buffers()[1], dtype=np.int32)[lists.offset:lists.offset + len(lists) + 1] if len(lists) else np.zeros(1, dtype=np.int32)
    whole = lists.buffers()[2]
    data = np.frombuffer(whole, dtype=np.uint8)[at[0]:at[-1]] if whole is not None else np.zeros(0, dtype=np.uint8)
    after = np.flatnonzero(data < 128) + 1
    begin = np.concatenate(([0], after))[:-1]
    size = after - begin
    gaps = np.zeros(len(after), dtype=np.uint64)
    for k in range(size.max(initial=0)):
        more = np.flatnonzero(size > k)
        gaps[more] |= (data[begin[more] + k] & np.uint8(127)).astype(np.uint64) << np.uint64(7 * k)
    ends = np.searchsorted(after, at - at[0], side="right")
    length = np.diff(ends)
    first = ends[:-1][length > 0]
    start = (gaps[first] >> np.uint64(1)) ^ (np.uint64(0) - (gaps[first] & np.uint64(1)))
    gaps[first] = 0
    total = np.cumsum(gaps, dtype=np.uint64)
    return (total + np.repeat(start - total[first], length[length > 0])).view(np.int64), ends


def with_packed(lists: DataFrame, column: str = "ids") -> DataFrame:
    """``lists`` with the arrays in ``column``, which hold no nulls, sorted and packed."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(column)
            ids = batch.column(place)
            ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            yield batch.set_column(place, column, pack(ids.flatten().to_numpy(), ends))

    schema = ", ".join(f"`{f.name}` {'binary' if f.name == column else f.dataType.simpleString()}" for f in lists.schema)
    return lists.withColumn(column, F.sort_array(column)).mapInArrow(each, schema)

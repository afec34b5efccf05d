"""Word positions and 64-bit word hashes of Arrow text columns, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Hashes ignore the case of A-Z. All words of a slice
of rows are found and hashed together, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_GRAM = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    data: np.ndarray    # the rows' bytes, one after another
    start: np.ndarray   # first byte of each word in ``data``
    end: np.ndarray     # one past its last byte
    row: np.ndarray     # row of each word
    first: np.ndarray   # number of words before each row, and the total at the end
    offset: np.ndarray  # first byte of each row, and the total at the end
    hash: np.ndarray    # uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate(([np.uint64(1)], np.full(n, b, dtype=np.uint64))).cumprod(dtype=np.uint64)
                 for b in (_BASE, inverse))


def find_words(texts: pa.Array, apart: np.ndarray = _SPACE) -> Words:
    """Words of a string column; a null text has none. ``apart`` says for each byte whether it parts words."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    n = len(texts)
    offset = (np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + n + 1].astype(np.int64)
              if n else np.zeros(1, dtype=np.int64))
    data = (np.frombuffer(data, dtype=np.uint8)[offset[0]:offset[-1]]
            if data is not None else np.zeros(0, dtype=np.uint8))
    offset = offset - offset[0]
    inside = ~apart[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a word starts or ends here at the latest
    edge[offset] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offset)
    row = np.repeat(np.arange(n), np.diff(first))
    power, inverse = _powers(max(SLICE_BYTES * 2, 1 << int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * power[:len(data)], out=total[1:])
    return Words(data, start, end, row, first, offset, mix((total[end] - total[start]) * inverse[start]))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           most: int = SLICE_BYTES, apart: np.ndarray = _SPACE) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Runs of rows with about ``most`` bytes of text (or one longer row), with their words."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = batch.slice(at, to - at)
            yield part, find_words(part.column(part.schema.get_field_index(text)), apart)
            at = to


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words inside one row, and the index of its first word."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    h = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        h = h * _GRAM + words.hash[k:k + count]
    at = np.flatnonzero(words.row[:count] == words.row[n - 1:])
    return mix(h[at]), at


def signed(h: np.ndarray) -> pa.Array:
    """As Spark's BIGINT."""
    return pa.array(h.view(np.int64))

"""Numpy views of Arrow string columns: byte buffers, word spans and word hashes.

Every function works on the one contiguous UTF-8 buffer that Arrow keeps for a
batch of texts, so a batch costs a handful of vectorised passes and no Python
object per word. Null texts count as empty.

A word is a maximal run of bytes other than ASCII white space (0x20 and
0x09-0x0D). A word's 64-bit hash sums random byte values, each times a power of
an odd multiplier that grows with the byte's place in the word, so equal words
have equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the ``n + 1`` offsets between them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def batches(column: pa.Array, most_bytes: int = 1 << 18):
    """``(first row, part)`` slices of a column that hold about ``most_bytes``
    of text each (one text at least), which bounds the memory of array work."""
    sizes = pc.binary_length(column.cast(pa.large_binary())).fill_null(0).to_pylist()
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if i > start and held + n > most_bytes:
            yield start, column.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(column):
        yield start, column.slice(start)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _sized(n: int) -> int:
    return 1 << max(16, int(n).bit_length())


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums whose differences hash any span of bytes (see ``span_hashes``)."""
    return running_sums(_byte_values(fold_case)[data])


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running sums whose differences hash any span of ``values``, such as the hashes of words."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_sized(len(values)), _MULTIPLIER)[:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``, the same for equal bytes."""
    inverse = _powers(_sized(len(sums) - 1), pow(_MULTIPLIER, -1, 1 << 64))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the buffer, and for each text the index
    of its first word (``n + 1`` values). Words never cross texts. ``between``
    marks the byte values that are part of no word."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(start, offsets)

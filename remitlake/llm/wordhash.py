"""Vectorised word and shingle hashes of UTF-8 text held in Arrow buffers.

A word is a run of bytes outside white space (``0x20`` and ``0x09``-``0x0D``);
A-Z count as a-z.  Hashes are 64 bits wide and depend only on the word's own
bytes, so they agree between batches, tasks and runs.  A batch is hashed with a
handful of numpy passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
BASE_INVERSE = U64(pow(int(BASE), -1, 1 << 64))
SHINGLE_BASE = U64(0xD6E8FEB86659FD93)
SLICE_BYTES = 250_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = values.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def _tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return mix(lower.astype(U64) + U64(1)), blank


BYTE_VALUE, IS_BLANK = _tables()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(BASE, 1), _powers(BASE_INVERSE, 1)


def _ladder(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(BASE, n), _powers(BASE_INVERSE, n)
    return _UP, _DOWN


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, last row + 1, bytes, offsets.

    A null text counts as empty; a text longer than the limit is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and each text's first word (one more entry at the end)."""
    solid = ~IS_BLANK[data]
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    after[cuts - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    up, down = _ladder(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``size``-word shingle and the text it belongs to.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(first)
    n = len(words)
    value = np.zeros(n, U64)
    left = np.repeat(first[1:], counts) - np.arange(n)  # words from here to the end of the text
    for k in range(min(size, n)):
        value[:n - k] = np.where(left[:n - k] > k, value[:n - k] * SHINGLE_BASE + words[k:], value[:n - k])
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(n) - first[:-1][owner]
    keep = (left >= size) | (at == 0)
    return mix(value[keep] + np.minimum(left[keep], size).astype(U64)), owner[keep]

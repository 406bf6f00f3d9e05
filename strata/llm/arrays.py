"""Vectorised text handling on Arrow batches: bytes, words and window hashes.

Everything here works on the UTF-8 buffer of a whole Arrow string column at
once, so a task handles millions of bytes per numpy call instead of looping
over characters or words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; bounds the memory of a task, whatever the batch.
SLICE_BYTES = 1 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII capitals to small letters, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20_250_101)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[SPACE] = 0  # spaces after a word add nothing to its hash
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 16, _BASE, np.uint64), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for an ordered pair of hashes."""
    return mix(left * _BASE + right)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset where each row starts (plus the end).

    A null row counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_string()).combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` text bytes, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of a text buffer: byte range of each, row of each, and row boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    bounds: np.ndarray  # the words of row r are bounds[r]:bounds[r + 1]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than ASCII white space; a word never crosses rows."""
    filled = ~SPACE[data]
    before = np.empty_like(filled)
    before[:1], before[1:] = False, filled[:-1]
    first = offsets[:-1]
    before[first[first < len(data)]] = False
    after = np.empty_like(filled)
    after[-1:], after[:-1] = False, filled[1:]
    last = offsets[1:]
    after[last[last > 0] - 1] = False
    starts = np.flatnonzero(filled & ~before)
    ends = np.flatnonzero(filled & ~after) + 1
    bounds = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(starts, ends, row, bounds)


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    start = words.starts[0]
    tail = data[start:]
    lengths = np.diff(words.starts, append=len(data))
    place = np.arange(start, len(data)) - np.repeat(words.starts, lengths)
    place &= len(_POWERS) - 1
    sums = np.add.reduceat(_BYTE[tail] * _POWERS[place], words.starts - start)
    return mix(sums + (words.ends - words.starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive items, built by doubling the window length."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    length, current = 1, hashes
    while length * 2 <= size:
        current = combine(current[:-length], current[length:])
        length *= 2
    if length < size:
        step = size - length
        current = combine(current[:-step], current[step:])
    return current


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    length, current = 1, values
    while length * 2 <= size:
        current = np.minimum(current[:-length], current[length:])
        length *= 2
    if length < size:
        step = size - length
        current = np.minimum(current[:-step], current[step:])
    return current

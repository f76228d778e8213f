"""Words, word hashes and shingles of whole Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Texts are cut and hashed with numpy
over many rows at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Rows are taken together until they hold about this many bytes, which bounds
# the memory of a task whatever the batch size (one longer text goes alone).
CHUNK_BYTES = 1 << 18

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_ODD))
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if len(table) <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table


@dataclass
class Words:
    """The words of some rows: row i has words rows[i] to rows[i + 1]."""

    first_row: int
    data: np.ndarray      # the rows' bytes, end to end
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    rows: np.ndarray      # word offsets of the rows

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64)
        sums = _BYTE_CODES[self.data]
        sums *= _power_table(_BASE, len(sums))[:len(sums)]
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(sums, dtype=np.uint64)])
        own = sums[self.ends] - sums[self.starts]
        own *= _power_table(_BASE_INVERSE, len(sums))[self.starts]
        return mix(own + (self.ends - self.starts).astype(np.uint64))

    def endings(self, groups: int) -> np.ndarray:
        """A group for each word, given by its last two bytes."""
        last, before = self.data[self.ends - 1], self.data[np.maximum(self.ends - 2, self.starts)]
        return ((_BYTE_CODES[last] * np.uint64(3) + _BYTE_CODES[before]) % np.uint64(groups)).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, end to end, and the offsets of its rows (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about `size` bytes each, one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def words(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of all rows, some rows at a time."""
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets, chunk_bytes):
        own, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        inside = ~_SPACES[own]
        # A word also begins where its row begins, whatever the last row ended with.
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        full = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[full] = inside[full]
        finishes[full[1:] - 1] = inside[full[1:] - 1]
        starts = np.flatnonzero(begins)
        yield Words(first, own, starts, np.flatnonzero(finishes) + 1,
                    np.searchsorted(starts, bounds))


def shingles(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """The distinct runs of `width` words as sorted 64-bit hashes.

    A shorter text gives one run of all its words; a text without words gives none.
    """
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = hashes[:len(hashes) - width + 1].copy()
    for k in range(1, width):
        runs = mix(runs * np.uint64(_ODD) + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(runs)

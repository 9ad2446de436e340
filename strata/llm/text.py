"""Whole texts of an Arrow batch as numpy arrays: bytes, words and rolling hashes.

Hashes are polynomials modulo 2^64 over random symbol values, taken from prefix
sums, so any window costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
# Text bytes handled at a time, which bounds a task's arrays; a longer text makes its own slice.
SLICE_BYTES = 2 << 20

# A word is a run of bytes other than space and \t \n \v \f \r.
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

_random = np.random.default_rng(0x5EED)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=U64)
BASES = {"byte": U64(0x9E3779B97F4A7C15), "word": U64(0xD6E8FEB86659FD93), "word2": U64(0xC2B2AE3D27D4EB4F)}


class _Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base = int(base)
        self.up = self.down = np.ones(1, U64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(10, (n - 1).bit_length())
            self.up, self.down = (self._table(b, size) for b in (self.base, pow(self.base, -1, 1 << 64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        steps = np.full(size, U64(base))
        steps[0] = 1
        return np.multiply.accumulate(steps)


_powers: dict[str, _Powers] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one-to-one)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: str) -> np.ndarray:
    """Hashes of values[start:end] for each range; equal sequences hash alike wherever they stand."""
    up, down = _powers.setdefault(base, _Powers(BASES[base])).get(len(values) + 1)
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each starts (one more for the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts fill about ``most`` bytes; no row is left out or cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word (one more for the end)."""
    inside = WORD_BYTE[data]
    head, tail = inside.copy(), inside.copy()
    head[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    head[first] = inside[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    tail[last] = inside[last]
    starts = np.flatnonzero(head)
    return starts, np.flatnonzero(tail) + 1, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_ranges(BYTE_VALUES[data], starts, ends, "byte")


def owner(first: np.ndarray) -> np.ndarray:
    """For items laid end to end, the row each belongs to, from where each row's items begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a window of ``width`` places that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(
        np.minimum(starts + width, total), minlength=total + 1
    )
    return np.cumsum(change[:total]) > 0


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """first[0], first[0]+1, ... (length[0] numbers), then the same for first[1], and so on."""
    total = np.cumsum(length)
    return np.arange(total[-1] if len(total) else 0) - np.repeat(total - length - first, length)

"""Words of whole text columns as numpy arrays.

A word is a run of bytes other than space and 0x09-0x0D.  ``Words`` finds the
words of every text in an Arrow string column at once and gives each a 64-bit
hash: the sum of its bytes' random values times powers of an odd number modulo
2**64, taken from a running sum, then mixed.  Hashes depend on the word alone,
never on its place, the batch or the machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        full = np.full(max(n, 1 << 16), base, np.uint64)
        full[0] = 1
        known = _powers[base] = np.multiply.accumulate(full)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span [start, end)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


class Words:
    """Words of a string column: byte spans, hashes, and where each text's words begin.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, column: pa.Array, lower: bool = True, separators: np.ndarray = SPACES):
        data, offsets = text_bytes(column)
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~separators[data]
        step = np.diff(inside)
        starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        # A text that begins right behind another's last word splits that run.
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        if len(cuts):
            starts = np.sort(np.concatenate([starts, cuts]))
            ends = np.sort(np.concatenate([ends, cuts]))
        self.data, self.offsets, self.starts, self.ends = data, offsets, starts, ends
        self.first = np.searchsorted(starts, offsets)
        self.hashes = span_hashes(data, starts, ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 19, max_rows: int = 1 << 14):
    """``batch`` in slices of about ``max_bytes`` of text, so that work arrays stay small.

    A text is never divided: one longer than ``max_bytes`` is a slice of its own.
    """
    text = batch.column(column)
    sizes = np.array([0 if n is None else n for n in pc.binary_length(text).to_pylist()], np.int64)
    begin, total = 0, 0
    for i, size in enumerate(sizes):
        if i > begin and (total + size > max_bytes or i - begin == max_rows):
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield batch.slice(begin)

"""Texts of an Arrow column as one byte buffer, so that numpy can work on many at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_ODD = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
# One random number for each byte; letters A-Z share those of a-z.
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64)


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts with at most ``limit`` bytes in all; a longer text is a run of its own.

    Yields the first row, the row after the last, the run's bytes and its offsets from 0.
    """
    data, offsets = buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every white-space separated word, and the first word of each text (n + 1)."""
    inside = _IS_WORD[data]
    filled = np.flatnonzero(np.diff(offsets))
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[offsets[filled]] = inside[offsets[filled]]
    ends[:-1] &= ~inside[1:]
    ends[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any range of bits works as a hash."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a buffer, from prefix sums of a polynomial in its bytes."""

    def __init__(self, fold_case: bool):
        self.codes = _BYTE_CODES[_LOWER] if fold_case else _BYTE_CODES
        self.powers = self.inverses = np.ones(0, np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.powers):
            size = max(len(data) + 1, GROUP_BYTES + 1)
            self.powers, self.inverses = _powers(_ODD, size), _powers(pow(_ODD, -1, 1 << 64), size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.inverses[starts])


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)

"""Vectorised work on the UTF-8 bytes of Arrow text columns.

The helpers run inside Spark's Arrow tasks. They look at many texts at once
as one byte array, so the cost per text is a few NumPy passes and memory is
bounded by the block size (or by one text, when that alone is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A block takes about a hundred times its size while it is worked on.
BLOCK_BYTES = 1 << 18

# ASCII upper case to lower case, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes between words: ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes between words: every ASCII byte but letters and digits.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks ``(first row, end row, bytes, offsets)``; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every maximal run of non-break bytes; runs end with their text."""
    inside = ~breaks[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, side="right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, pow(_MULTIPLIER, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class SpanHash:
    """64-bit hashes of any byte span of one block, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length()) + 1
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position that has them."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count]) if count > 0 else np.zeros(0, np.uint64)

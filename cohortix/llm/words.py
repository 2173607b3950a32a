"""Words of many texts at once, as hash arrays.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are read in place,
split at separator bytes and hashed with NumPy, so no Python object is made per
word.  All separators are ASCII, hence splitting bytes equals splitting
characters.  A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def separator_table(separators: bytes) -> np.ndarray:
    """A 256-entry mask that is true for separator bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


WHITESPACE = separator_table(b" \t\n\v\f\r")
NON_ALPHANUMERIC = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that any of their bits can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(n: int, base: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, dtype=np.uint64))])


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z read as a-z
_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) <= n:
        size = max(n, 2 * BLOCK_BYTES)
        _POWERS["up"] = _powers(size, _BASE)
        _POWERS["down"] = _powers(size, pow(_BASE, -1, 1 << 64))
    return _POWERS["up"], _POWERS["down"]


@dataclass
class WordBlock:
    """The words of rows ``first`` to ``first + len(bounds) - 2`` of a column.

    Words ``bounds[i]`` to ``bounds[i + 1]`` belong to row ``first + i``;
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one row, and the first word of each."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last_start = np.repeat(self.bounds[1:] - size, np.diff(self.bounds))[:n]
        at = np.flatnonzero(np.arange(n) <= last_start)
        return combine([self.hashes[at + j] for j in range(size)]), at


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash per position from the word hashes of a run, in order."""
    out = np.full(len(parts[0]), len(parts), dtype=np.uint64)
    for part in parts:
        out = mix(out * np.uint64(_BASE) + part)
    return out


def word_blocks(column: pa.Array, separators: np.ndarray = WHITESPACE) -> Iterator[WordBlock]:
    """Splits a string column into blocks of about a quarter of a megabyte, whole rows each; nulls have no words."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    text = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _hash_block(text[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, separators)
        first = last


def _hash_block(data: np.ndarray, row_offsets: np.ndarray, first: int, separators: np.ndarray) -> WordBlock:
    n = len(data)
    inside = ~separators[data]
    row_start = np.zeros(n + 1, dtype=bool)
    row_start[row_offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | row_start[1:n]
    finishes[:-1] &= ~inside[1:] | row_start[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    up, down = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return WordBlock(first, np.searchsorted(starts, row_offsets), hashes, starts, ends, data)

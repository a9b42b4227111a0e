"""Arrow text columns as flat numpy arrays: blocks of whole texts, words, word hashes.

Words are runs of ASCII letters and digits and of any non-ASCII bytes, compared
in lower case (ASCII and Latin-1 letters). Texts are never cut: a block holds
whole texts, at least one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_IS_WORD = np.zeros(256, bool)
_IS_WORD[128:] = True
for _first, _last in ("09", "az", "AZ"):
    _IS_WORD[ord(_first) : ord(_last) + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_HASH = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(19, n.bit_length())
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used alone."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: (first row, UTF-8 bytes, offsets of the texts in them); null is empty."""
    if not len(column):
        return
    column = pc.fill_null(column, "") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """Lower case of ASCII and Latin-1 letters in UTF-8 bytes; the length stays."""
    low = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    letters = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    low[letters] += 0x20
    return low


class ByteHashes:
    """Hashes of any byte ranges of a block, from one pass over it."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _base_powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_HASH[data] * powers[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


class Words:
    """The words of a block: byte ranges ``start``/``end``, and ``rows``, each text's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = _IS_WORD[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = offsets[:-1] < offsets[1:]
        before[offsets[:-1][filled]] = False
        after[offsets[1:][filled] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.rows = np.searchsorted(self.start, offsets)
        self._bytes = ByteHashes(lower_bytes(data))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return self._bytes(self.start, end)


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's range of them.

    A text of fewer words has one shingle, of all its words; a text without words has none.
    """
    counts = np.diff(rows)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    out_rows = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(rows[:-1] - out_rows[:-1], runs) + np.arange(out_rows[-1])
    left = np.repeat(rows[1:], runs) - first
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for i in range(size):
        word = padded[first + i]
        if i and len(left) and left.min() <= i:
            word = np.where(left > i, word, np.uint64(0))
        total = total * np.uint64(0xBF58476D1CE4E5B9) + word
    return mix(total), out_rows


def row_sums(values: np.ndarray, rows: np.ndarray, how: np.ufunc = np.add, empty: float = 0) -> np.ndarray:
    """``how`` over each text's range of ``values``; ``empty`` for texts without any."""
    out = np.full((len(rows) - 1, *values.shape[1:]), empty, values.dtype)
    filled = rows[:-1] < rows[1:]
    if filled.any():
        out[filled] = how.reduceat(values, rows[:-1][filled], axis=0)
    return out


def code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte position of a block (and its end): code points before it in the block."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

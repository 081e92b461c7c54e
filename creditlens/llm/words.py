"""Words and word n-grams of Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. These are single bytes in UTF-8 that occur
inside no other character, so words are found on the bytes. Hashes come from
prefix sums of a polynomial modulo 2**64: the hash of any stretch is the
difference of two sums, moved to position 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: ASCII characters other than letters and digits, for texts compared without punctuation.
_UNLETTERED = np.arange(256) < 128
_UNLETTERED[np.r_[48:58, 65:91, 97:123]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F

#: Bytes and texts handled at once; a longer text is handled on its own, whole.
SLICE_BYTES, SLICE_TEXTS = 1 << 20, 2048


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    up, down = np.full(n, base, dtype=np.uint64), np.full(n, pow(base, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every pair of bounds."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n of the given words."""
    starts = np.arange(max(0, len(word_hashes) - n + 1))
    return mix(stretch_hashes(word_hashes, starts, starts + n, _WORD_BASE))


class Words:
    """Words of consecutive texts. Text i of the slice has words first[i] up to first[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool, letters: bool = False):
        offsets = offsets - offsets[0]
        self.data, self.offsets = data, offsets
        solid = np.zeros(len(data) + 2, dtype=bool)
        solid[1:-1] = ~(_UNLETTERED if letters else _SPACE)[data]
        begins = solid[1:-1] & ~solid[:-2]
        finishes = solid[1:-1] & ~solid[2:]
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[inner] = solid[1:-1][inner]
        finishes[inner - 1] = solid[1:-1][inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        values = _BYTE_VALUE[_LOWER[data] if lower else data]
        self.hashes = mix(stretch_hashes(values, self.starts, self.ends, _BYTE_BASE))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of n words within one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        starts = np.flatnonzero(np.arange(len(self.starts)) + n <= last)
        return starts, mix(stretch_hashes(self.hashes, starts, starts + n, _WORD_BASE))

    def whole(self, texts: np.ndarray) -> np.ndarray:
        """Hash of each given text's whole word sequence."""
        return mix(stretch_hashes(self.hashes, self.first[texts], self.first[texts + 1], _WORD_BASE))


def word_slices(column: pa.Array, lower: bool = False, letters: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of a text column (null: empty), slice by slice, each with its first row.

    ``letters``: all ASCII characters but letters and digits separate words.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        to = min(to, row + SLICE_TEXTS, len(column))
        yield row, Words(data[offsets[row] : offsets[to]], offsets[row : to + 1], lower, letters)
        row = to

"""Word and byte sequences of whole texts inside Arrow batches, as numpy arrays.

A word is a run of characters other than the space and U+0009 to U+000D. All functions work on the
UTF-8 bytes of many rows at once; a sequence never crosses the end of its row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The word pattern in the syntax that Java, Python and DuckDB share.
WORD = r"[^\x20\x09-\x0D]+"

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters and digits: for comparing texts by their wording alone.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Sequence:
    """Codes in a row, any stretch of which has a 64-bit hash that depends on its content alone."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(20, int(len(codes)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], dtype=np.uint64, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch from a start to before its end."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of ``size`` codes from each position that has as many behind it."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n] + _U(size))


@dataclass
class Texts:
    """The bytes of several rows on end; row i has those from ``offsets[i]`` to before ``offsets[i + 1]``."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = 4 << 20) -> Iterator[Texts]:
    """A text or binary column in pieces of whole rows with about ``limit`` bytes; null counts as empty.

    The limit bounds the memory of what is computed from a piece. A row longer than it has its own piece.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Texts(at, offsets[at: to + 1] - offsets[at], data[offsets[at]: offsets[to]])
        at = to


@dataclass
class Words:
    """Byte positions of the words of some texts; the words of row i are those from ``rows[i]`` to before ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    inside = ~separators[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """The hash of each word, found in steps of about a megabyte of text to save memory."""
    out, at = np.empty(len(words.starts), np.uint64), 0
    while at < len(out):
        begin = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, begin + (1 << 20), side="left")))
        units = Sequence(BYTE_CODES[texts.data[begin: words.ends[to - 1]]])
        out[at:to] = units.hashes(words.starts[at:to] - begin, words.ends[at:to] - begin)
        at = to
    return out


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each item, given the first item of each row and, last, the number of items."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

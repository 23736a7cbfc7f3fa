"""Words, word hashes and shingles of Arrow text columns as flat numpy arrays.

Workers see texts as the UTF-8 bytes of an Arrow batch. Word characters are
chosen by a table over the 256 byte values, which is exact for any character
class whose non-ASCII part is all or nothing. All texts of a slice are handled
at once: ``Words`` holds every word's byte range, the row it belongs to and a
64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21  # texts handled at once; a longer text is a slice of its own
SLICE_ROWS = 2000  # at most so many of them
BLOCK_BYTES = 1 << 20  # bytes hashed at once, whatever a text's length

_BASE = 0x9E3779B97F4A7C15  # odd, so powers can be inverted modulo 2**64
_U = np.uint64


def word_table(separators: bytes) -> np.ndarray:
    """True for every byte value that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: ASCII letters and digits and every non-ASCII character.
ALNUM = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Everything but ASCII white space.
NON_SPACE = word_table(b" \t\n\v\f\r")

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a fixed bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the next call."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)]
    return _POWERS[0], _POWERS[1]


@dataclass
class Texts:
    """Consecutive texts: their bytes, and ``bounds[i]:bounds[i + 1]`` of text i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES,
           rows: int = SLICE_ROWS) -> Iterator[Texts]:
    """Cut a text column into slices of about ``size`` bytes; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        end = min(end, at + rows, len(column))
        yield Texts(at, raw[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        at = end


@dataclass
class Words:
    """All words of a slice in order: byte range, row in the slice and hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def per_row(self, rows: int) -> np.ndarray:
        return np.bincount(self.row, minlength=rows)


def find_words(texts: Texts, table: np.ndarray, fold: np.ndarray = SAME_CASE) -> Words:
    inside = table[texts.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = texts.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    row = np.searchsorted(texts.bounds, start, "right") - 1
    return Words(start, end, row, hash_ranges(texts.data, start, end, fold))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                fold: np.ndarray = SAME_CASE) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES, "right")))
        base = start[at]
        block = fold[data[base:end[stop - 1]]].astype(np.uint64)
        power, inverse = powers(max(len(block) + 1, BLOCK_BYTES + 1))
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block + _U(1)) * power[:len(block)], out=total[1:])
        s, e = start[at:stop] - base, end[at:stop] - base
        out[at:stop] = (total[e] - total[s]) * inverse[s]
        at = stop
    return mix(out)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of one text, and the first word's index."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        total = total * _U(_BASE) + words.hash[j:j + n]
    at = np.flatnonzero(words.row[:n] == words.row[k - 1:])
    return mix(total[at]), at


def winnow(hashes: np.ndarray, row: np.ndarray, window: int) -> np.ndarray:
    """Indexes of the least hash (the last of equal ones) in every ``window`` of a row.

    Two rows that share ``window`` consecutive hashes select the same one there.
    """
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least, at = hashes, np.arange(len(hashes))
    width = 1
    while width < window:  # least of 2, 4, ... neighbours, then of the window
        step = min(width, window - width)
        a, b = least[:-step], least[step:]
        later = b <= a
        least, at = np.where(later, b, a), np.where(later, at[step:], at[:-step])
        width += step
    inside = row[:n] == row[window - 1:]
    picked = at[inside]
    return picked[np.r_[True, picked[1:] != picked[:-1]]] if len(picked) else picked


def row_spans(row: np.ndarray, rows: int) -> np.ndarray:
    """``spans[i]:spans[i + 1]`` are the entries of row i in an array sorted by row."""
    return np.searchsorted(row, np.arange(rows + 1))

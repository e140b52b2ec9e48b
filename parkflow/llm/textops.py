"""Vectorized text primitives shared by the corpus operators.

Everything here works on the UTF-8 bytes of an Arrow text column, many documents at a
time, so no Python object is made per word. Documents are taken in chunks of bounded
size; a document is never cut, so one chunk holds at least one whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_ALL = (1 << 64) - 1

# The bytes that separate words: blank, and tab to carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# All of ASCII but digits and letters: what separates terms.
NO_TERM = np.zeros(256, bool)
NO_TERM[:0x80] = [not chr(b).isalnum() for b in range(0x80)]

# Lower-cases A to Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums and minima of them behave randomly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd multiplier modulo 2^64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:] = _MULTIPLIER
        steps[1, 1:] = pow(_MULTIPLIER, -1, _ALL + 1)
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers[0][:n], _powers[1][:n]


def running(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`stretch` reads the hash of any stretch of values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end); equal content gives equal hashes."""
    raw = (sums[end] - sums[start]) * powers(len(sums))[1][start]
    return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def text_array(column) -> pa.Array:
    """An Arrow text column as one large-string array in which null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def chunks(column, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of a text column: first row, row after the last, their bytes, and each text's bounds in them."""
    texts = text_array(column)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (one more at the end)."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = separator[data]
    inside = ~blank[1:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (blank[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (blank[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word."""
    return stretch(running(_BYTE_VALUES[data]), starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A scrambled 64-bit value per byte."""
    return _BYTE_VALUES[data]


def window_starts(firsts: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` symbols fits into its text; firsts bounds the texts."""
    total = int(firsts[-1])
    ends = np.repeat(firsts[1:], np.diff(firsts))
    return np.flatnonzero(np.arange(total) + size <= ends)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive values."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out

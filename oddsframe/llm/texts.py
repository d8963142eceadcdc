"""Word splitting and hashing of whole texts inside Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space and the control characters from tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

PIECE = 1 << 20
_random = np.random.Generator(np.random.PCG64(7))
BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUE[BLANK] = 0
RADIX = 0x9E3779B97F4A7C15


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the strings of one column take at most ``size``
    bytes, or are a single string."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: bytes, tables: dict = {}) -> np.ndarray:
    """A 64-bit hash of each blank-separated word of a UTF-8 text, in order.

    Works on pieces of about a megabyte cut between words, so memory does not
    follow the length of the text.
    """
    found, at = [], 0
    while at < len(text):
        end = min(len(text), at + PIECE)
        while end < len(text) and not BLANK[text[end]]:
            end += 1
        piece = np.frombuffer(text, np.uint8, end - at, at)
        if tables.get("size", 0) < len(piece) + 1:
            size = max(len(piece) + 1, PIECE + 4096)
            tables.update(size=size, up=_powers(RADIX, size), down=_powers(pow(RADIX, -1, 1 << 64), size))
        inside = np.empty(len(piece) + 2, np.int8)
        inside[0] = inside[-1] = 0
        inside[1:-1] = ~BLANK[piece]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[piece] * tables["up"][: len(piece)], out=sums[1:])
        found.append((sums[ends] - sums[starts]) * tables["down"][starts])
        at = end
    return scramble(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size if count else 0):
        out = out * np.uint64(RADIX) + words[k : k + count]
    return scramble(out)

"""Vectorised work on the bytes of many texts at once.

Arrow hands a column of texts to Python as one run of UTF-8 bytes with the
offsets of the texts in it.  The functions here find words and hash words,
word sequences and byte windows on that run with numpy, so no Python object is
made per word.  Texts never run into each other: every function takes the
offsets and treats a text's edge as a boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, which bounds memory.
CHUNK_BYTES = 2 << 20

#: True for the six ASCII white-space bytes: space and tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_power_cache: dict[str, np.ndarray] = {}


def powers(name: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``up``) or of its inverse (``down``)."""
    have = _power_cache.get(name)
    if have is None or len(have) < n:
        have = _powers(_BASE if name == "up" else _INVERSE, max(n, CHUNK_BYTES + 4096))
        if n <= 4 * CHUNK_BYTES:
            _power_cache[name] = have
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the ``n + 1`` offsets of its values."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    edges = edges[column.offset:column.offset + len(column) + 1].astype(np.int64)
    run = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return run[edges[0]:edges[-1]], edges - edges[0]


def in_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
              size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each, at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, edges = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(edges, edges[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the ``n + 1`` word numbers where texts begin."""
    inside = ~IS_SPACE[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(edges), np.int64)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = edges[(edges > 0) & (edges < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, edges)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers("down", len(data) + 1)[starts])


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` neighbouring words, and the bounds of each text in them.

    A text with fewer words, but at least one, gives its whole word sequence as
    its only shingle.
    """
    n = len(hashes)
    counts = np.diff(bounds)
    out = np.zeros(max(n - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        out = out * _BASE + hashes[k:n - width + 1 + k] if len(out) else out
    keep = np.zeros(n, dtype=bool)
    for_long = np.repeat(counts >= width, counts)
    place = np.arange(n) - np.repeat(bounds[:-1], counts)
    keep[:] = for_long & (place <= np.repeat(counts, counts) - width)
    full = np.zeros(n, dtype=np.uint64)
    full[:len(out)] = out
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for h in hashes[bounds[i]:bounds[i + 1]]:
                value = value * _BASE + h
        full[bounds[i]] = value
        keep[bounds[i]] = True
    numbers = np.concatenate([[0], np.cumsum(keep)])
    return mix(full[keep]), numbers[bounds]

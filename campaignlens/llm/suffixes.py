"""Suffix arrays by two-stage sorting, on numpy arrays.

Only suffixes that are smaller than their successor are sorted directly.  The
others follow from them: going through the array in order, the suffix one
position before each entry takes the next place among those with its first
symbol.  That scan runs bucket by bucket here, a whole bucket at a time.
"""

from __future__ import annotations

import numpy as np

#: Symbols are below 2^9, so seven of them fit one sortable number.
BITS, PACKED = 9, 7


def packed_prefixes(symbols: np.ndarray) -> np.ndarray:
    """The first seven symbols of every suffix as one number; PACKED zeros follow the end."""
    one = np.concatenate([symbols, np.zeros(2 * PACKED, symbols.dtype)]).astype(np.uint64)
    two = one[:-1] << np.uint64(BITS) | one[1:]
    four = two[:-2] << np.uint64(2 * BITS) | two[2:]
    return (four[:-4] << np.uint64(3 * BITS)
            | (four[4:] >> np.uint64(BITS)))[:len(symbols) + PACKED]


def _direct(starts: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at ``starts`` in the order of their first ``depth`` symbols."""
    order = np.argsort(keys[starts], kind="stable")
    starts = starts[order]
    key = keys[starts]
    new = np.append(True, key[1:] != key[:-1]) if len(key) else np.zeros(0, bool)
    for at in range(PACKED, depth, PACKED):
        tied = ~new
        tied[:-1] |= ~new[1:]
        place = np.flatnonzero(tied)
        if not len(place):
            break
        group = np.cumsum(new)[place]
        key = keys[np.minimum(starts[place] + at, len(keys) - 1)]
        order = np.lexsort((key, group))
        starts[place] = starts[place][order]
        key = key[order]
        new[place[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    return starts


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """All suffix starts, in the order of at least their first ``depth`` symbols."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    run_ends = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]), n - 1)
    rises = np.append(symbols[run_ends[:-1]] < symbols[run_ends[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(np.append(-1, run_ends)))
    direct = _direct(np.flatnonzero(smaller), packed_prefixes(symbols), depth)
    first = symbols[direct]
    used = np.unique(symbols)
    cuts = np.searchsorted(first, np.append(used, used[-1] + 1))
    waiting: dict[int, list[np.ndarray]] = {int(c): [] for c in used}
    # The empty suffix comes first of all and places the last one.
    waiting[int(symbols[-1])].append(np.array([n - 1]))
    result = []
    for k, c in enumerate(used):
        wave = np.concatenate(waiting.pop(int(c)) or [np.zeros(0, np.int64)])
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[symbols[before] == c]
        bucket.append(direct[cuts[k]:cuts[k + 1]])
        done = np.concatenate(bucket)
        result.append(done)
        before = done[done > 0] - 1
        symbol = symbols[before]
        before, symbol = before[symbol > c], symbol[symbol > c]
        order = np.argsort(symbol, kind="stable")
        before, symbol = before[order], symbol[order]
        edges = np.append(0, np.flatnonzero(symbol[1:] != symbol[:-1]) + 1)
        if len(symbol):
            for a, b in zip(edges, np.append(edges[1:], len(symbol))):
                waiting[int(symbol[a])].append(before[a:b])
    return np.concatenate(result)


def common_prefix(symbols: np.ndarray, left: np.ndarray, right: np.ndarray,
                  most: int) -> np.ndarray:
    """How many first symbols each pair of suffixes shares, counted up to ``most``."""
    padded = np.concatenate([symbols, np.full(1, -1, np.int32)]).astype(np.int32)
    keys = packed_prefixes(symbols)
    shared = np.zeros(len(left), np.int64)
    open_pairs = np.arange(len(left))
    while len(open_pairs):
        at = shared[open_pairs[0]]
        if at + PACKED > most:
            break
        a, b = left[open_pairs] + at, right[open_pairs] + at
        fits = np.maximum(a, b) + PACKED <= len(symbols)
        same = fits & (keys[np.minimum(a, len(keys) - 1)] == keys[np.minimum(b, len(keys) - 1)])
        rest = open_pairs[~same]
        _finish(padded, left, right, shared, rest, most)
        open_pairs = open_pairs[same]
        shared[open_pairs] += PACKED
    _finish(padded, left, right, shared, open_pairs, most)
    return shared


def _finish(padded, left, right, shared, pairs, most) -> None:
    """Count on symbol by symbol for pairs that differ within the next few."""
    for _ in range(PACKED):
        at = shared[pairs]
        a = np.minimum(left[pairs] + at, len(padded) - 1)
        b = np.minimum(right[pairs] + at, len(padded) - 1)
        same = (padded[a] == padded[b]) & (padded[a] >= 0) & (at < most)
        pairs = pairs[same]
        shared[pairs] += 1

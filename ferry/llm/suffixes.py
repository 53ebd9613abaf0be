"""Suffix arrays in numpy: construction, common prefixes and binary search.

Texts are arrays of symbols. ``packed[i]`` holds the symbols from i on, as
many as fit into 64 bits, first symbol in the highest bits, so comparing two
packed values compares several symbols at once.
"""

from __future__ import annotations

import numpy as np


def pack(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """``packed`` for symbols of ``bits`` bits, and how many symbols a value holds."""
    held = 64 // bits
    padded = np.concatenate((symbols.astype(np.uint64), np.zeros(held, np.uint64)))
    packed = np.zeros(len(symbols), np.uint64)
    for i in range(held):
        packed |= padded[i:i + len(symbols)] << np.uint64(bits * (held - 1 - i))
    return packed, held


def _heads(keys: np.ndarray) -> np.ndarray:
    """True at the first of every run of equal keys."""
    return np.concatenate(([True], keys[1:] != keys[:-1]))


def _shared(heads: np.ndarray) -> np.ndarray:
    """True where a run has more than one member."""
    return ~(heads & np.concatenate((heads[1:], [True])))


def suffix_order(packed: np.ndarray, held: int, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` symbols.

    Larsson-Sadakane refinement: after a round the order is right for the
    first h symbols. A suffix still tied is then sorted by the ranks of the
    suffixes h and 2h further on, which triples h; where three ranks exceed 63
    bits, by the first alone, which doubles it. Suffixes that already have a
    place of their own are left alone.
    """
    size = len(packed)
    order = np.argsort(packed)
    heads = _heads(packed[order]) if size else np.empty(0, bool)
    ranks = np.full(size + 1, -1, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(heads, np.arange(size), 0))
    tied = np.flatnonzero(_shared(heads)) if size else order
    steps = 2 if (size + 1) ** 3 < 1 << 63 else 1
    while held < depth and len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes]
        for step in range(1, steps + 1):
            keys = keys * (size + 1) + ranks[np.minimum(suffixes + step * held, size)] + 1
        by = np.argsort(keys)
        suffixes, heads = suffixes[by], _heads(keys[by])
        order[tied] = suffixes
        ranks[suffixes] = tied[np.maximum.accumulate(np.where(heads, np.arange(len(tied)), 0))]
        tied = tied[_shared(heads)]
        held *= steps + 1
    return order


def common_prefixes(packed: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For bytes: how many bytes each suffix in ``order``, sorted, shares with the one before it.

    Kasai's rule: when suffix i - 1 follows suffix j - 1 and suffix i follows
    suffix j, the second pair shares one byte less than the first, if that
    shares any. Only the pairs that do not continue such a chain are compared in the text.
    """
    size = len(packed)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    chained = np.zeros(size, bool)
    alike = packed >> np.uint64(56) == packed[before] >> np.uint64(56)
    chained[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & alike[:-1]
    starts = np.flatnonzero(~chained & (before >= 0))
    others = before[starts]
    reached = np.zeros(size, np.int64)
    going = np.arange(len(starts))
    shared = np.zeros(len(starts), np.int64)
    while len(going):
        a, b = starts[going] + shared[going], others[going] + shared[going]
        inside = np.maximum(a, b) < size
        going, a, b = going[inside], a[inside], b[inside]
        differ = packed[a] ^ packed[b]
        same = differ == 0
        part = going[~same]
        for byte in range(1, 8):
            shared[part] += differ[~same] >> np.uint64(64 - 8 * byte) == 0
        going = going[same]
        shared[going] += 8
    reached[starts] = starts + shared
    chain = np.maximum.accumulate(np.where(chained, 0, np.arange(size)))
    return np.maximum(reached[chain] - np.arange(size), 0)[order]


def search(packed: np.ndarray, held: int, order: np.ndarray, low: np.ndarray, high: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: the part of ``order`` whose suffixes lie between ``low`` and ``high``.

    ``low`` and ``high`` hold one row per query: the packed symbols at 0,
    ``held``, 2 * ``held`` and so on. Both ends count. Every suffix in
    ``order`` must reach as far as the queries do.
    """
    def bound(queries: np.ndarray, after_equal: bool) -> np.ndarray:
        first, last = np.zeros(len(queries), np.int64), np.full(len(queries), len(order), np.int64)
        while (open_ := first < last).any():
            middle = (first + last) // 2
            suffixes = order[np.minimum(middle, len(order) - 1)]
            less, equal = np.zeros(len(queries), bool), np.ones(len(queries), bool)
            for i in range(queries.shape[1]):
                symbols = packed[suffixes + i * held]
                less |= equal & (symbols < queries[:, i])
                equal &= symbols == queries[:, i]
            up = open_ & (less | (equal & after_equal))
            first = np.where(up, middle + 1, first)
            last = np.where(open_ & ~up, middle, last)
        return first

    return bound(low, False), bound(high, True)

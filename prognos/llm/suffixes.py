"""Equal substrings of a block of texts, from its suffixes in order and their Burrows-Wheeler transform.

Suffixes that begin alike stand next to each other in the sorted order.  How many
leading symbols two neighbours share is found by breadth-first search over the transform (Beller et al., 2013): starting
from the whole order, each interval of suffixes with a common beginning is extended by one symbol to the left, and every interval
border that is met for the first time separates neighbours that share exactly as many symbols as the search is deep.
The search stops at the wanted length; neighbours that it never separated share at least that much.
"""

from __future__ import annotations

import numpy as np

#: Most symbols in a block: a rank pair and a position are sorted as one 64-bit number.
MAX_SYMBOLS = 1 << 21
_POSITION = np.uint64(21)
END = 0


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first ``depth`` symbols or more (symbols are below 512)."""
    n = len(symbols)
    at = np.arange(n, dtype=np.uint64)
    mask = np.uint64(MAX_SYMBOLS - 1)
    padded = np.concatenate([symbols.astype(np.uint64), np.zeros(3, np.uint64)])
    keys = np.zeros(n, np.uint64)
    for i in range(4):
        keys = keys << np.uint64(9) | padded[i: i + n]
    known = 4
    while True:
        packed = np.sort(keys << _POSITION | at)
        order = (packed & mask).astype(np.int64)
        if known >= depth:
            return order
        ahead = packed >> _POSITION
        new = np.ones(n, dtype=np.uint64)
        new[1:] = ahead[1:] != ahead[:-1]
        rank = np.empty(n + known, np.uint64)
        rank[n:] = 0
        rank[order] = np.cumsum(new) - np.uint64(1)
        if new.all():
            return order
        keys = rank[:n] << _POSITION | rank[known: known + n]
        known *= 2


def shared_beginnings(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``, how many symbols it shares with the one before it; -1 stands for ``length`` or more.

    Texts end with the symbol ``END``, which is never part of a shared beginning.
    """
    n = len(order)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    before = symbols[order - 1]                        # the Burrows-Wheeler transform
    first = symbols[order]
    left = rank[order - 1]                             # where each suffix stands after one more symbol to its left
    right = rank[(order + 1) % n]                      # the way back
    shared = np.full(n + 1, -1, np.int16)
    shared[0] = shared[n] = 0
    low, high = np.array([0]), np.array([n - 1])
    for depth in range(length):
        size = high - low + 1
        begin = np.cumsum(size) - size
        rows = np.arange(size.sum()) - np.repeat(begin - low, size)
        lows, highs = np.repeat(low, size), np.repeat(high, size)
        if depth:                                      # an end symbol is extended to the left, but never put before others
            inside = before[rows] != END
            rows, lows, highs = rows[inside], lows[inside], highs[inside]
        longer = left[rows]

        def outside(at):
            """Whether the suffix at ``at`` doesn't belong to the same extended interval as ``longer``."""
            real = (at >= 0) & (at < n)
            at = np.where(real, at, 0)
            return ~real | (first[at] != first[longer]) | (right[at] < lows) | (right[at] > highs)

        low, high = np.sort(longer[outside(longer - 1)]), np.sort(longer[outside(longer + 1)])
        fresh = shared[high + 1] < 0
        low, high = low[fresh], high[fresh]
        if not len(high):
            break
        shared[high + 1] = depth
    return shared[:n]


def equal_windows(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, group) of all ``length``-byte windows of the texts in ``data`` that end at ``ends``; equal windows share a group.

    Windows come group by group, and groups are numbered from 0.
    """
    texts = len(ends)
    begins = np.concatenate([[0], ends[:-1]])
    symbols = np.insert(data.astype(np.int16) + 1, ends, END)
    order = sorted_suffixes(symbols, length)
    shared = shared_beginnings(symbols, order, length)
    text = np.repeat(np.arange(texts), ends - begins + 1)
    whole = (ends + np.arange(texts))[text] - np.arange(len(symbols)) >= length
    group = np.cumsum(shared >= 0)
    keep = whole[order]
    positions, group = order[keep], group[keep]
    return positions - text[positions], np.cumsum(np.diff(group, prepend=group[:1]) != 0)

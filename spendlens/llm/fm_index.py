"""An FM-index over word sequences: a wavelet tree of the Burrows-Wheeler transform.

All queries step backwards together, a word per step, as arrays. ``repeated_windows`` finds
which windows of a sequence occur in one with a smaller owner.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length they are sorted by; 0 ends a sequence and equals no other 0."""
    n = len(text)
    stops = np.cumsum(text == 0)
    rank = np.where(text == 0, stops, text.astype(np.int64) + stops[-1])
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] if width < n else 0
        key = rank * (rank.max() + 1) + following if width > 1 or n > 1 else rank
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(sorted_key[1:] != sorted_key[:-1]))) + 1
        if rank.max() == n or width >= n:
            return order
        width *= 2


class FMIndex:
    """Sequences of symbols from 1 on, each followed by a 0, with an owner for each position."""

    def __init__(self, text: np.ndarray, owner: np.ndarray):
        n = len(text)
        order = suffix_array(text)
        transformed = text[order - 1]
        symbols = int(text.max()) + 1
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))[:symbols]
        # Wavelet tree, a level per bit from the top: how many ones lie before each position.
        self.levels, values = [], transformed
        for bit in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.levels.append((bit, before, n - int(before[-1])))
            values = np.concatenate((values[ones == 0], values[ones == 1]))
        self.origin = np.zeros(symbols, np.int64)
        self.origin = self._down(np.arange(symbols), self.origin)
        # Smallest owner of any range of suffixes, from ranges of power-of-two length.
        self.least = [owner[order]]
        while 2 << (len(self.least) - 1) <= n:
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))
        self.log = np.zeros(n + 1, np.int8)
        for power in range(1, len(self.least)):
            self.log[1 << power :] = power

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self.levels:
            ones = before[at]
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with a symbol and go on as the given ranges do."""
        both = self._down(np.tile(symbol, 2), np.concatenate((low, high)))
        both += np.tile(self.smaller[symbol] - self.origin[symbol], 2)
        return both[: len(low)], both[len(low) :]

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner in each range; ranges aren't empty."""
        out, power = np.empty(len(low), self.least[0].dtype), self.log[high - low]
        for own in np.unique(power):
            here = power == own
            out[here] = np.minimum(self.least[own][low[here]], self.least[own][high[here] - (1 << int(own))])
        return out


def repeated_windows(index: FMIndex, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Marks where a window starts that also occurs in an indexed sequence with an owner smaller than the one given.

    Sequences lie in ``text``, which ``index`` holds, from ``starts`` on. Each query matches
    backwards from the end of the window it looks at. Where the match breaks off, all windows
    over that place are settled. After a hit it tries several windows as one longer match,
    twice as many each time.
    """
    n = len(text)
    marks = np.zeros(n + 1, np.int32)
    query = np.flatnonzero(sizes >= window)
    last = starts[query] + sizes[query] - window  # of the windows
    first, more = starts[query].copy(), np.zeros(len(query), np.int64)
    own = owner[query]
    at = first + window - 1
    low, high = np.zeros(len(query), np.int64), np.full(len(query), n)
    while len(first):
        low, high = index.step(text[at], low, high)
        alive = low < high
        alive[alive] = index.smallest_owner(low[alive], high[alive]) < own[alive]
        hit = alive & (at == first)
        miss = ~alive
        at = at - 1
        done = hit | miss
        if done.any():
            np.add.at(marks, first[hit], 1)
            np.add.at(marks, (first + more + 1)[hit], -1)
            single = miss & (more == 0)
            first = np.where(hit, first + more + 1, np.where(single, at + 2, first))
            more = np.where(hit, 2 * more + 1, np.where(miss, more // 2, more))
            more = np.where(done, np.minimum(more, last - first), more)
            at = np.where(done, first + more + window - 1, at)
            low, high = np.where(done, 0, low), np.where(done, n, high)
            going = first <= last
            if not going.all():
                first, last, more, own, at, low, high = (x[going] for x in (first, last, more, own, at, low, high))
    return np.cumsum(marks[:n]) > 0

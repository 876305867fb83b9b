"""Suffix arrays by induced sorting, a bucket at a time instead of a suffix at a time.

Strings are arrays of symbols from 0 to ``symbols`` - 1; the end counts as less than any symbol.
"""

from __future__ import annotations

import numpy as np

MOST_BUCKETS = 1024  # more numbers than so many are written with two digits, since each bucket is a few array operations


class SuffixRanks:
    """Suffix array over any number of symbols, made by doubling the symbols looked at.

    Several sequences may follow each other: ``left`` has the number of symbols from each place to the
    end of its own sequence. ``levels[k]`` has equal ranks where the next 2**k symbols are equal; in the
    last level all ranks differ, so it is the inverse of the suffix array ``order``.
    """

    def __init__(self, symbols: np.ndarray, left: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols)
        key, slots = symbols[self.order], np.arange(n)
        rank, self.levels, reach = np.full(n + 1, -1), [], 1
        while True:
            new = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.zeros(0, bool)
            group = slots[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            rank[self.order[slots]] = group
            self.levels.append(rank.astype(np.int32))
            tied = ~new | np.concatenate((~new[1:], [False])) if len(key) else new
            slots = slots[tied]
            if not len(slots):
                return
            at = self.order[slots]
            further = np.where(left[at] > reach, rank[np.minimum(at + reach, n)] + 1, 0)
            key = group[tied] * (n + 1) + further
            turn = np.argsort(key)
            self.order[slots], key = at[turn], key[turn]
            reach *= 2

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` (different places) have in common."""
        start, a, b = a, a.copy(), b.copy()
        for k in reversed(range(len(self.levels))):
            same = (self.levels[k][a] == self.levels[k][b]).astype(np.int64) << k
            a += same
            b += same
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, where ``a`` < ``b``."""
        end, a, b = a, a.copy(), b.copy()
        for k in reversed(range(len(self.levels))):
            same = (a >= 1 << k) & (self.levels[k][np.maximum(a - (1 << k), 0)] == self.levels[k][np.maximum(b - (1 << k), 0)])
            a -= same.astype(np.int64) << k
            b -= same.astype(np.int64) << k
        return end - a


def _spread(free: np.ndarray, found: np.ndarray, symbols: np.ndarray, order: np.ndarray, way: int) -> None:
    """Write the suffixes ``found``, in order, to the next free slots of the buckets that their first ``symbols`` name."""
    if len(found):
        counts = np.bincount(symbols, minlength=len(free))
        shift = (free - way * (counts.cumsum() - counts)).repeat(counts)
        order[shift + way * np.arange(len(found))] = found[symbols.argsort(kind="stable")]
        free += way * counts


def _induce(text: np.ndarray, rising: np.ndarray, sorted_lms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The order of all suffixes that the order of the leftmost rising ones gives."""
    order = np.empty(len(text), np.int32)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    first = text[sorted_lms]
    seed_ends = np.cumsum(np.bincount(first, minlength=len(sizes)))
    seeds = sorted_lms[first.argsort(kind="stable")]
    used = np.flatnonzero(sizes)
    # The symbol before each suffix, by the kind of the suffix that it begins; none where that is of the other kind.
    none = len(sizes)
    ahead = np.append(none, text[:-1]).astype(np.uint16)
    ahead_falls, ahead_rises = ahead.copy(), ahead
    ahead_falls[1:][rising[:-1]] = none
    ahead_rises[1:][~rising[:-1]] = none

    def grow(free: np.ndarray, suffixes: np.ndarray, ahead: np.ndarray, way: int) -> None:
        symbols = ahead[suffixes]
        known = symbols != none
        _spread(free, suffixes[known] - 1, symbols[known], order, way)

    # Falling suffixes, from the least bucket up: each is found from the suffix one symbol shorter.
    free = begins.copy()
    _spread(free, np.array([len(text) - 1]), text[-1:], order, 1)
    for c in used:
        done = begins[c]
        while done < free[c]:
            fresh = order[done : free[c]]
            done = free[c]
            grow(free, fresh, ahead_falls, 1)
        grow(free, seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]], ahead_falls, 1)
    # Rising suffixes, from the greatest bucket down.
    falling, free = free, ends - 1
    for c in used[::-1]:
        done = ends[c] - 1
        while done > free[c]:
            fresh = order[free[c] + 1 : done + 1][::-1]
            done = free[c]
            grow(free, fresh, ahead_rises, -1)
        grow(free, order[begins[c] : falling[c]][::-1], ahead_rises, -1)
    return order


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Where the suffixes of ``text`` start, in their order.

    A suffix rises when it is less than the one after it. The substrings between
    leftmost rising suffixes are sorted and numbered; the string of these
    numbers is sorted in the same way, each written with two digits if they are many.
    (Should that string not be clearly shorter than ``text``, it is sorted by doubling.)
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    step = np.sign(text[1:].astype(np.int32) - text[:-1])
    change = np.where(step != 0, np.arange(n - 1), n - 1)
    change = np.minimum.accumulate(change[::-1])[::-1]
    rising = np.append(np.append(step, -1)[change] > 0, False)
    lms = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    sizes = np.bincount(text, minlength=symbols)
    order = _induce(text, rising, lms, sizes)
    if len(lms) < 2:
        return order
    number = np.full(n, -1, np.int32)
    number[lms] = np.arange(len(lms))
    ranked = number[order]
    ranked = ranked[ranked >= 0]  # substrings in order
    length = np.append(np.diff(lms), n)
    a, b = ranked[:-1], ranked[1:]
    new = length[a] != length[b]
    same, at = np.flatnonzero(~new), 0
    while len(same):
        unlike = text[lms[a[same]] + at] != text[lms[b[same]] + at]
        new[same[unlike]] = True
        same, at = same[~unlike], at + 1
        same = same[length[a[same]] >= at]
    names = np.concatenate(([0], np.cumsum(new)))
    if names[-1] + 1 < len(lms):
        name = np.empty(len(lms), np.int64)
        name[ranked] = names
        if names[-1] < MOST_BUCKETS:
            ranked = suffix_array(name, names[-1] + 1)
        elif 2 * len(lms) < 0.9 * n:
            base = int(np.ceil(np.sqrt(names[-1] + 1)))
            order = suffix_array(np.stack((name // base, name % base), axis=1).ravel(), base)
            ranked = order[order % 2 == 0] // 2
        else:
            ranked = SuffixRanks(name, len(name) - np.arange(len(name))).order
    return _induce(text, rising, lms[ranked], sizes)


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, longest: int) -> np.ndarray:
    """For each place in ``text``, how much its suffix has in common with the one before it in ``order``.

    ``text`` consists of parts of at most ``longest`` symbols that begin at ``starts``; what is
    common beyond a part's end may be left out. Where the symbols before both suffixes agree, the
    value is one less than the place before has, so only the other places are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    compare = np.ones(n, bool)
    compare[1:] = (before[1:] < 1) | (text[:-1] != text[np.maximum(before[1:], 1) - 1])
    compare[starts] = True
    at = np.flatnonzero(compare)
    common = np.zeros(len(at), np.int64)
    active, k = np.flatnonzero(before[at] >= 0), 0
    a, b = at[active], before[at[active]]
    while len(active) and k < longest:
        inside = (a + k < n) & (b + k < n)
        same = inside & (text[np.minimum(a + k, n - 1)] == text[np.minimum(b + k, n - 1)])
        common[active[~same]] = k
        active, a, b, k = active[same], a[same], b[same], k + 1
    common[active] = k
    last = np.cumsum(compare) - 1
    return np.maximum(common[last] - (np.arange(n) - at[last]), 0)

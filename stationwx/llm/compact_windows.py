"""Compact windows: one row for all runs of a text's shingles that have the same least hashes.

Under a hash function, the place of the least hash in a range splits the range in
two, and so on: a Cartesian tree, in which every node stands for all runs
that have their least hash at its place.  Here two trees are walked together, so
that a row stands for all runs with the same two least hashes.  Only ranges that are
long enough are followed, which leaves a few rows for each such length of text.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
# Odd, so that multiplying by it scatters the places below 2**32 and can be undone.
SCATTER = 0x9E3779B1
GATHER = np.uint64(pow(SCATTER, -1, 1 << 32))
LOW = np.uint64((1 << 32) - 1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    found = (hashes ^ (hashes >> np.uint64(32))) * MIX
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


class LeastHashes:
    """Finds the place of the least hash in any range of at least ``width`` shingles, under one hash function."""

    def __init__(self, shingles: np.ndarray, function: int, width: int):
        # Scattered places tell equal shingles apart, so that a text of repeats doesn't make a tree as deep as it is long.
        places = np.arange(len(shingles), dtype=np.uint64) * np.uint64(SCATTER) & LOW
        least, size = mixed(shingles + mixed(np.array([function], np.uint64))) & ~LOW | places, 1
        while size < width:
            step = min(size, width - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        # The least hash of any longer range is also the least of some run of ``width``, so these few are enough.
        least = least[np.r_[True, least[1:] != least[:-1]]]
        self.places = (least & LOW) * GATHER & LOW
        self.least = np.zeros((len(least).bit_length(), len(least)), np.uint64)
        self.least[0] = least
        for level in range(1, len(self.least)):
            step = 1 << (level - 1)
            self.least[level] = self.least[level - 1]
            self.least[level, :-step] = np.minimum(self.least[level - 1, :-step], self.least[level - 1, step:])

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(self.places, starts.view(np.uint64)), np.searchsorted(self.places, ends.view(np.uint64))
        level = np.frexp(high - low)[1] - 1
        least = np.minimum(self.least[level, low], self.least[level, high - (1 << level)])
        return ((least & LOW) * GATHER & LOW).astype(np.int64)


def compact_windows(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, pairs: int) -> tuple[np.ndarray, ...]:
    """The windows of the texts whose shingles lie from ``starts`` to ``ends``, for several pairs of hash functions.

    Returns the hash of the two shingles, the first one's place, and the range in which every run of at
    least ``width`` that holds both places has them as its least.
    """
    found = []
    for pair in range(pairs if len(shingles) >= width else 0):
        one, two = (LeastHashes(shingles, 2 * pair + i, width) for i in (1, 2))
        low, high = starts.astype(np.int64), ends.astype(np.int64)
        latest = high
        while True:
            # Runs that begin after ``latest`` belong to another range, so that none is counted twice.
            left = (high - low >= width) & (low <= latest)
            if not left.any():
                break
            low, high, latest = low[left], high[left], latest[left]
            a, b = one.within(low, high), two.within(low, high)
            found.append((mixed(shingles[a] * MIX + mixed(shingles[b] + np.uint64(pair))), a, low, high))
            # All other runs begin behind the first of both places, or before it and end before the last.
            first = np.minimum(a, b)
            low, high, latest = np.r_[first + 1, low], np.r_[high, np.maximum(a, b)], np.r_[latest, np.minimum(latest, first)]
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))

import numpy as np
import pytest

from stationwx.llm.compact_windows import LeastHashes, compact_windows


@pytest.mark.parametrize("kinds", [1, 5, 10 ** 9])
def test_windows_stand_for_every_run_once(kinds):
    rnd, width, pairs = np.random.default_rng(kinds), 7, 2
    shingles = rnd.integers(0, kinds, 90).astype(np.uint64)
    starts, ends = np.array([0, 40, 40, 45]), np.array([40, 40, 45, 90])
    hashes, places, low, high = compact_windows(shingles, starts, ends, width, pairs)
    expected = set()
    for pair in range(pairs):
        # Ranges of one width are looked up in each tree; longer runs take the least of those.
        trees = [LeastHashes(shingles, 2 * pair + i, width) for i in (1, 2)]
        for start, end in zip(starts, ends, strict=True):
            for i in range(start, end):
                for j in range(i + width, end + 1):
                    a, b = (int(tree.within(np.array([i]), np.array([j]))[0]) for tree in trees)
                    assert i <= a < j and i <= b < j
                    expected.add((pair, a, b))
    assert len(hashes) == len(expected) and sorted(places) == sorted(a for _, a, _ in expected)
    assert ((low <= places) & (places < high) & (high - low >= width)).all()


def test_least_hash_of_a_range():
    shingles = np.random.default_rng(3).integers(0, 1 << 62, 300).astype(np.uint64)
    alone = LeastHashes(shingles, 1, 1)
    ranks = alone.least[0][np.argsort(alone.places)]
    for width in (1, 2, 9, 46):
        tree = LeastHashes(shingles, 1, width)
        for start in range(0, 250, 11):
            for end in (start + width, 300):
                assert tree.within(np.array([start]), np.array([end]))[0] == start + ranks[start:end].argmin()


def test_nothing_from_short_texts():
    assert not len(compact_windows(np.zeros(0, np.uint64), np.array([0]), np.array([0]), 5, 2)[0])
    assert not len(compact_windows(np.ones(9, np.uint64), np.array([0, 4]), np.array([4, 9]), 6, 2)[0])

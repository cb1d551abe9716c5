"""Hashes of a text's word shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case."""
    return text.encode().translate(LOWER).split()


def shingle_hashes(words: list[bytes], length: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``length`` words joined by spaces; of the whole text if it is shorter."""
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    length = min(length, len(words))
    spans = zip(starts[:len(words) - length + 1].tolist(), ends[length - 1:].tolist(), strict=True)
    return np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - length + 1)

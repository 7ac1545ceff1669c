"""Word shingles of texts and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS_PER_SHINGLE = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1024  # shingles hashed at a time; keeps the working set in the cache


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words than a shingle has is one shingle; one without words has
    none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(WORDS_PER_SHINGLE, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = found * _FACTOR + hashes[i : i + len(found)]
    return np.unique(mixed(found))


class MinHasher:
    """MinHash signatures of ``size`` values."""

    def __init__(self, size: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 2**31, (size, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = rng.integers(0, 2**32, (size, 1), np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest hash of a non-empty set under each hash function."""
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(short), _BLOCK):
            hashed = short[start : start + _BLOCK] * self.factors + self.offsets
            np.minimum(lowest, hashed.min(axis=1), out=lowest)
        return lowest

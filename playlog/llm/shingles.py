"""Hashed word shingles of texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 500_000
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mixed(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit permutation of the keys, another one for each seed."""
    x = keys + np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: the differences of running polynomial sums, a bounded stretch at a time."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        part = codes[base : ends[j - 1]]
        power = np.full(len(part), _BASE, np.uint64)
        power[0] = 1
        sums = np.r_[np.uint64(0), np.cumsum(_VALUES[part] * np.cumprod(power))]
        inverse = np.full(len(part), _INVERSE, np.uint64)
        inverse[0] = 1
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mixed((sums[b] - sums[a]) * np.cumprod(inverse)[a])
        i = j
    return out


def shingle_sets(texts: list[str], size: int = 4) -> list[np.ndarray]:
    """Each text's distinct shingles of `size` words as sorted 64-bit hashes.

    Words are separated by ASCII white space, and A-Z equal a-z. A text of fewer
    words has its whole sequence as the one shingle, a text without words none.
    """
    data = [t.encode() for t in texts]
    codes = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    space = _SPACE[codes]
    edges = np.flatnonzero(np.diff(np.r_[True, space]))
    starts, ends = edges[::2], edges[1::2]
    words = word_hashes(codes, starts, ends)
    begins = np.cumsum([0] + [len(d) + 1 for d in data])
    first = np.searchsorted(starts, begins)
    rolling = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolling += words[k : k + len(rolling)] * _FACTORS[k]
    rolling = mixed(rolling)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(rolling[a : b - size + 1]))
        else:
            short = (words[a:b] * _FACTORS[8 : 8 + b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([short] if b > a else [], np.uint64), 1))
    return sets

"""Lossless compact counters of n-grams: counting quotient filters over packed word ids."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

ROUNDS = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD))  # any odd numbers
LARGE = 255


def unsigned_bytes(values: np.ndarray, width: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def from_unsigned_bytes(data: bytes, width: int, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(count, width)
    return out.view("<u8").ravel()


Counts = tuple[np.ndarray, np.ndarray, np.ndarray]  # both halves of each key, in order, and its count


@dataclass
class GramKeys:
    """Keys of `size` word ids below 2**`bits`, in two halves that are scrambled invertibly.

    Each step replaces one half by its exclusive or with a hash of the other,
    so the steps in reverse order give the ids back. Scrambled keys spread
    evenly, whatever words are frequent.
    """

    size: int
    bits: int

    def __post_init__(self):
        self.first = (self.size + 1) // 2
        self.widths = self.first * self.bits, (self.size - self.first) * self.bits
        if not 2 <= self.size or max(self.widths) > 63:
            raise ValueError("keys need two ids or more, and halves of at most 63 bits")

    def hashed(self, half: np.ndarray, factor: int, width: int) -> np.ndarray:
        return ((half + np.uint64(1)) * np.uint64(factor)) >> np.uint64(64 - width)

    def scramble(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        halves = [np.zeros(len(ids[0]), np.uint64) for _ in range(2)]
        for i, column in enumerate(ids):
            halves[i >= self.first] = halves[i >= self.first] << np.uint64(self.bits) | column.astype(np.uint64)
        a, b = halves
        for left, right in ROUNDS:
            a = a ^ self.hashed(b, left, self.widths[0])
            b = b ^ self.hashed(a, right, self.widths[1])
        return a, b

    def ids(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ids of each key, one row per key."""
        for left, right in reversed(ROUNDS):
            b = b ^ self.hashed(a, right, self.widths[1])
            a = a ^ self.hashed(b, left, self.widths[0])
        mask, out = np.uint64((1 << self.bits) - 1), []
        for half, count in ((a, self.first), (b, self.size - self.first)):
            out += [half >> np.uint64(self.bits * (count - 1 - i)) & mask for i in range(count)]
        return np.stack(out, axis=1).astype(np.int64)

    def counted(self, ids: list[np.ndarray]) -> Counts:
        """The distinct keys of n-grams given by their columns of ids, and how often each occurs."""
        a, b = self.scramble(ids)
        if sum(self.widths) > 64:
            return self.merged([(a, b, np.ones(len(a), np.int64))])
        low = np.uint64(self.widths[1])
        found, n = np.unique(a << low | b, return_counts=True)
        return found >> low, found & np.uint64((1 << self.widths[1]) - 1), n

    def merged(self, parts: Iterable[Counts]) -> Counts:
        """The sums of several counts. Sorting is quick where each of them is in order."""
        a, b, n = map(np.concatenate, zip(*parts, strict=True))
        wide = sum(self.widths) > 64
        order = np.lexsort((b, a)) if wide else np.argsort(a << np.uint64(self.widths[1]) | b, kind="stable")
        a, b = a[order], b[order]
        first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)])
        return a[first], b[first], np.add.reduceat(n[order], first) if len(a) else n


@dataclass
class QuotientFilter:
    """Counts of the keys whose first half starts with the `fixed` bits that they share.

    The next `quotient` bits of a key choose its slot, and only the rest, its
    remainder, is stored. `runs` has a one for each key and a zero after each
    slot, so the place of a one tells the slot. Counters take one byte; those of
    LARGE or more are in `large`.
    """

    entries: int
    quotient: int
    runs: bytes
    remainders: bytes
    counts: bytes
    large: bytes

    @classmethod
    def encode(cls, keys: GramKeys, fixed: int, counts: Counts) -> QuotientFilter:
        a, b, n = counts
        free = keys.widths[0] - fixed
        quotient = min(free, max(1, len(a)).bit_length())
        rest = free - quotient
        slot = (a & np.uint64((1 << free) - 1)) >> np.uint64(rest)
        runs = np.zeros(len(a) + (1 << quotient), np.uint8)
        runs[slot.astype(np.int64) + np.arange(len(a))] = 1
        low = unsigned_bytes(a & np.uint64((1 << rest) - 1), -(-rest // 8))
        return cls(
            len(a), quotient, np.packbits(runs).tobytes(), low + unsigned_bytes(b, -(-keys.widths[1] // 8)),
            np.minimum(n, LARGE).astype(np.uint8).tobytes(), n[n >= LARGE].astype("<i8").tobytes(),
        )

    def decode(self, keys: GramKeys, fixed: int, prefix: int) -> Counts:
        free = keys.widths[0] - fixed
        rest = free - self.quotient
        cut = self.entries * -(-rest // 8)
        slot = np.flatnonzero(np.unpackbits(np.frombuffer(self.runs, np.uint8))) - np.arange(self.entries)
        a = from_unsigned_bytes(self.remainders[:cut], -(-rest // 8), self.entries)
        a |= slot.astype(np.uint64) << np.uint64(rest) | np.uint64(prefix << free)
        n = np.frombuffer(self.counts, np.uint8).astype(np.int64)
        n[n == LARGE] = np.frombuffer(self.large, "<i8")
        return a, from_unsigned_bytes(self.remainders[cut:], -(-keys.widths[1] // 8), self.entries), n

"""Encode texts piece by piece, each distinct piece once.

The byte-level split pattern starts a new match at every space that stands
before a non-space character, and no merge crosses a match. A text can
therefore be cut there, and the ids of the whole text are the ids of its pieces
in order. Running text repeats its words, so most pieces come from a cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_WORD_SPACE = re.compile(r" (?=\S)")
ENTRY_BYTES = 200  # what an entry takes besides its characters and ids
LIMIT = 300_000_000


class Remembered:
    """The ids of pieces that follow `before`, in about `limit` bytes.

    When half of them are in use, pieces that no text has held since the last
    time this happened are dropped.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], before: str, limit: int):
        self.encode, self.before, self.limit = encode, before, limit
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; none may be given twice."""
        if self.size > self.limit // 2:
            self.older, self.ids, self.size = self.ids, {}, 0
        found = list(map(self.ids.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.older.get(pieces[i])
        new = [i for i in missing if found[i] is None]
        for i, ids in zip(new, self.encode([self.before + pieces[i] for i in new]), strict=True):
            found[i] = ids
        for i in missing:
            self.ids[pieces[i]] = found[i]
            self.size += len(pieces[i]) + len(found[i]) + ENTRY_BYTES
        return found


class PieceEncoder:
    """`encode` turns new strings into little-endian unsigned 32-bit ids.

    Texts holding one of `whole` (special strings, which end a match early) are
    never cut.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], whole: tuple[str, ...] = (), limit: int = LIMIT):
        self.whole, self.first, self.later = whole, Remembered(encode, "", limit // 8), Remembered(encode, " ", limit)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Arrow finds the distinct pieces, so only those are looked up one by one."""
        if not texts:
            return []
        cut = self.cut(texts)
        bounds, pieces = cut.offsets.to_numpy(), cut.flatten()
        later = np.ones(len(pieces), bool)
        later[bounds[:-1]] = False
        first, starts = self.look_up(self.first, pieces.filter(~later))
        rest, stops = self.look_up(self.later, pieces.filter(later))
        starts, stops = starts.tolist(), stops[bounds - np.arange(len(bounds))].tolist()
        return [first[a:b] + rest[c:d] for a, b, c, d in zip(starts, starts[1:], stops, stops[1:])]

    @staticmethod
    def look_up(remembered: Remembered, pieces: pa.Array) -> tuple[bytes, np.ndarray]:
        """The ids of all pieces in a row, and where those of each piece start, with the end."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        _, offsets, data = pa.array(remembered(distinct), pa.large_binary()).take(coded.indices).buffers()
        return data.to_pybytes() if data else b"", np.frombuffer(offsets, np.int64)[: len(pieces) + 1]

    def cut(self, texts: list[str]) -> pa.ListArray:
        """The pieces of each text, without the space before all but the first."""
        special = [any(w in text for w in self.whole) for text in texts]
        odd = [i for i, text in enumerate(texts) if special[i] or _LOOSE_SPACE.search(text)]
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        if not odd:
            return cut
        by_hand = pa.array([[texts[i]] if special[i] else _WORD_SPACE.split(texts[i]) for i in odd], cut.type)
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(len(odd))
        return pa.concat_arrays([cut, by_hand]).take(pa.array(order))

"""Byte-level BPE by ranks: merges found through a segment tree, and decoding."""

from __future__ import annotations

import base64
import hashlib
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlog.llm.pieces import PieceEncoder
from playlog.llm.texts import Shared, column_type, map_texts

# The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NO_PAIR = 1 << 62
CACHE_BYTES = 80_000_000
FAN_OUT = 16  # children of a tree node
SHORT = 64  # bytes of a word that needs no tree


class Ranks:
    """A rank file: token bytes to ids, ids to bytes, and the id that each pair of ids merges into.

    The tables and the cached encoder are made when first used, on the worker.
    """

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def encoder(self) -> PieceEncoder:
        import regex

        self.build(self.data)
        split = regex.compile(SPLIT)
        return PieceEncoder(
            lambda texts: [np.array([i for w in split.findall(t) for i in self.merge(w.encode())], "<u4").tobytes() for t in texts], limit=CACHE_BYTES
        )

    def build(self, data: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        self.tokens = dict(zip(self.ids.values(), self.ids.keys(), strict=True))
        ranks = range(max(self.tokens) + 1)
        self.token_column = pa.array([self.tokens.get(rank, b"") for rank in ranks], pa.large_binary())
        self.number_column = pa.array([b"%d " % rank for rank in ranks], pa.large_binary())
        self.pairs = {
            (self.ids[token[:cut]], self.ids[token[cut:]]): rank
            for token, rank in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        }

    def merge(self, word: bytes) -> list[int]:
        """The ids of one split match: the lowest-ranked pair merges first, the leftmost of equals."""
        if word in self.ids:
            return [self.ids[word]]
        ids = [self.ids[bytes([b])] for b in word]
        return self.merge_short(ids) if len(ids) <= SHORT else self.merge_long(ids)

    def merge_short(self, ids: list[int]) -> list[int]:
        pair = self.pairs.get
        ranks = list(map(pair, zip(ids, ids[1:]), repeat(NO_PAIR)))
        while ranks and (rank := min(ranks)) != NO_PAIR:
            i = ranks.index(rank)
            ids[i] = rank
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = pair((ids[i - 1], rank), NO_PAIR)
            if i < len(ranks):
                ranks[i] = pair((rank, ids[i + 1]), NO_PAIR)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """Merges found through a tree, whose time does not grow with the square of the length.

        Leaf i of the tree holds rank * n + i for the pair that starts at byte i,
        and each node above the least of its FAN_OUT children, so the top names the
        pair to merge next. A merge changes three leaves: its own pair, the one
        before it and the one it swallows.
        """
        n, pair = len(ids), self.pairs.get
        leaves = [NO_PAIR if (r := pair(p)) is None else r * n + i for i, p in enumerate(zip(ids, ids[1:]))] + [NO_PAIR]
        levels = [leaves]
        while len(levels[-1]) > FAN_OUT:
            low = levels[-1]
            levels.append([min(low[i : i + FAN_OUT]) for i in range(0, len(low), FAN_OUT)])
        top, above = levels[-1], list(zip(levels, levels[1:]))
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (least := min(top)) != NO_PAIR:
            rank, i = divmod(least, n)
            j, p = after[i], before[i]
            k = after[i] = after[j]
            ids[i], ids[j] = rank, -1
            leaves[i] = leaves[j] = NO_PAIR
            if k < n:
                before[k] = i
                if (right := pair((rank, ids[k]))) is not None:
                    leaves[i] = right * n + i
            if p >= 0:
                left = pair((ids[p], rank))
                leaves[p] = NO_PAIR if left is None else left * n + p
            for leaf in (max(p, 0), i, j) if above else ():
                for low, high in above:
                    leaf //= FAN_OUT
                    high[leaf] = min(low[leaf * FAN_OUT : (leaf + 1) * FAN_OUT])
        return [i for i in ids if i >= 0]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def digests(column: pa.Array, ids: np.ndarray, bounds: np.ndarray, closing: int = 0) -> list[str]:
    """SHA-256 of what `column` holds for the ids of each text, without the last `closing` bytes."""
    _, offsets, data = column.take(pa.array(ids)).buffers()
    at, data = np.frombuffer(offsets, np.int64)[bounds].tolist(), memoryview(data or b"")
    return [hashlib.sha256(data[a : max(a, b - closing)]).hexdigest() for a, b in zip(at, at[1:])]


def bpe_round_trip(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    (id, n_tokens, ids_sha256, decoded_sha256), one row per input row, in any
    order, with the ids themselves as `ids` if `keep_ids`. `ids_sha256` is over
    the decimal ids joined by single spaces. Null and empty texts have no ids; repeated rows are
    encoded each for itself. Special strings are ordinary text.
    """

    shared = Shared(docs.sparkSession, ranks)

    def work(texts: list[str]) -> dict[str, pa.Array]:
        ranks = shared.value
        encoded = ranks.encoder(texts)
        ids = np.frombuffer(b"".join(encoded), "<u4")
        counts = np.array([len(data) // 4 for data in encoded], np.int64)
        bounds = np.r_[0, np.cumsum(counts)]
        made = {
            "n_tokens": pa.array(counts),
            "ids_sha256": pa.array(digests(ranks.number_column, ids, bounds, closing=1), pa.string()),
            "decoded_sha256": pa.array(digests(ranks.token_column, ids, bounds), pa.string()),
        }
        if keep_ids:
            made["ids"] = pa.array([np.frombuffer(d, "<i4") for d in encoded], pa.list_(pa.int32()))
        return made

    schema = f"`{id_col}` {column_type(docs, id_col)}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, [id_col], text_col, schema + ", ids array<int>" * keep_ids, work)

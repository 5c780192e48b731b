"""Corpora as word numbers: each row packs a run of documents with the words they use.

Numbers hold within one pack only. What is to be compared between packs is
joined by the words themselves or by their hashes, so no task needs the
vocabulary of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.texts import column_type, text_slices

PACK_WORDS = 2_000_000
SLICE_BYTES = 1_000_000
BREAK = b"\xff"  # a byte that no text holds


def planes(values: np.ndarray) -> bytes:
    """Unsigned numbers, first the lowest byte of all of them, then the next: high bytes that are 0 compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes | pa.Buffer, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


class Numbers(dict):
    """Numbers new keys from 0 in order of appearance."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class Pack:
    """The documents of one group that a task has read since the last row it gave."""

    def __init__(self):
        self.numbers, self.docs, self.parts = Numbers({BREAK: 0}), [], []

    def add(self, doc: object, words: list[bytes]) -> None:
        self.docs.append(doc)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))

    def row(self, pack: int, group: str | None) -> tuple:
        ids = np.concatenate(self.parts)
        words = ["", *(w.decode() for w in list(self.numbers)[1:])]
        counts = np.bincount(ids, minlength=len(words))
        return pack, group, self.docs, words, counts, len(ids), planes(ids.astype("<u4"))


def packed(
    docs: DataFrame, id_col: str, text_col: str, group: Column, split: Callable[[bytes], list[bytes]], pack_words: int = PACK_WORDS
) -> DataFrame:
    """(pack, group, docs, words, counts, n, ids): packs of documents that share `group`.

    `split` cuts a text, in UTF-8 with A-Z lower-cased and null as empty, into
    words, with BREAK as a word wherever it wants one. Word 0 of each pack is
    the break, written as ''. `ids` holds the `n` word numbers of all its
    documents in order: read them by `from_planes` as "<u4". A task holds
    about `pack_words` words, or one text, at a time.
    """
    fields: pa.Schema | None = None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal fields
        held: dict[str | None, Pack] = {}
        size, made = 0, TaskContext.get().partitionId() << 32

        def rows() -> Iterator[pa.RecordBatch]:
            for i, (name, found) in enumerate(held.items()):
                values = found.row(made + i, name)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, fields, strict=True)], schema=fields)

        for batch in batches:
            fields = fields or pa.schema(
                [("pack", pa.int64()), ("group", pa.string()), ("docs", pa.list_(batch.schema.field(0).type)), ("words", pa.list_(pa.string())),
                 ("counts", pa.list_(pa.int64())), ("n", pa.int64()), ("ids", pa.binary())]
            )
            texts = (text for *_, part in text_slices(batch.column(2), SLICE_BYTES) for text in part)
            for doc, name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
                words = split(text.encode().lower())
                held.setdefault(name, Pack()).add(doc, words)
                size += len(words)
                if size >= pack_words:
                    yield from rows()
                    made, size, held = made + len(held), 0, {}
        yield from rows()

    schema = f"pack long, group string, docs array<{column_type(docs, id_col)}>, words array<string>, counts array<long>, n long, ids binary"
    return docs.select(F.col(id_col), group.cast("string"), F.col(text_col)).mapInArrow(pack, schema)

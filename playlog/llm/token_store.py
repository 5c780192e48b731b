"""Token ids on disk: concatenated id arrays whose document boundaries are Elias-Fano encoded."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.texts import Shared, column_type, text_slices
from playlog.llm.tokens import LibraryTokenizer
from playlog.sources.scratch import ROW_GROUPS

BLOCK_IDS = 1 << 20
SAMPLE = 256  # one remembered select position for so many documents


class EliasFano:
    """A non-decreasing sequence of m numbers below 2**63 in about m * (2 + log2(last / m)) bits.

    The lower `width` bits of each number are packed side by side. The upper
    parts are a bit array with a one at (upper part + index) for each number, so
    the i-th number is found by selecting the i-th one. `select` starts from the
    nearest remembered position and counts ones byte by byte from there.
    """

    def __init__(self, width: int, count: int, lower: bytes, upper: bytes):
        self.width, self.count = width, count
        self.lower, self.upper = np.frombuffer(lower, np.uint8), np.frombuffer(upper, np.uint8)
        self.samples: np.ndarray | None = None

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count = len(values)
        width = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        low = (values[:, None] >> np.arange(width)) & 1
        high = np.zeros(int(values[-1] >> width) + count if count else 0, np.uint8)
        high[(values >> width) + np.arange(count)] = 1
        return cls(width, count, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes())

    def values(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(self.upper))[: self.count]
        bits = np.unpackbits(self.lower, count=self.count * self.width).reshape(self.count, self.width)
        low = (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1)
        return (ones - np.arange(self.count) << self.width) + low

    def select(self, i: int) -> int:
        """The i-th number, without decoding the others."""
        if self.samples is None:
            self.samples = np.flatnonzero(np.unpackbits(self.upper))[::SAMPLE].astype(np.uint32)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        left += int(self.upper[byte] >> (8 - at % 8)).bit_count() if at % 8 else 0
        while (ones := int(self.upper[byte]).bit_count()) <= left:
            left -= ones
            byte += 1
        one = byte * 8 + int(np.flatnonzero(np.unpackbits(self.upper[byte : byte + 1]))[left])
        first = i * self.width
        bits = np.unpackbits(self.lower[first // 8 : (first + self.width) // 8 + 1])[first % 8 :][: self.width]
        return (one - i << self.width) + int((bits.astype(np.int64) << np.arange(self.width)).sum())


def write_tokens(
    docs: DataFrame, path: str, tokenizer: LibraryTokenizer, end_id: int, id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS
) -> None:
    """Encode the texts and write their ids in ascending order of `id_col` as a table of blocks.

    A row of the table is a block: `shard` and `before` (ids of the shard before
    the block) give its place, `ids` holds the ids of whole documents as
    little-endian unsigned 32-bit numbers, each document closed by `end_id`,
    and `width`, `lower`, `upper` the Elias-Fano encoded ends of the documents,
    whose ids are in `docs`. Null and empty texts hold the end id alone. Rows
    with equal ids stay next to each other; null ids come first.

    Spark sorts the texts by ranges of ids and commits the files, so a task that
    is repeated on another executor leaves no second copy.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(id_col, text_col).repartitionByRange(n, id_col).sortWithinPartitions(id_col)
    shared = Shared(docs.sparkSession, tokenizer)
    closing = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, held = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        parts: list[bytes] = []

        def block() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(p) // 4 for p in parts]))
            row = (shard, before, held, keys, b"".join(parts), ends.width, ends.lower.tobytes(), ends.upper.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, fields, strict=True)], schema=fields)

        fields: pa.Schema | None = None
        for batch in batches:
            fields = fields or pa.schema(
                [("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("docs", pa.list_(batch.schema.field(0).type)),
                 ("ids", pa.binary()), ("width", pa.int32()), ("lower", pa.binary()), ("upper", pa.binary())]
            )
            names = batch.column(0).to_pylist()
            for start, stop, texts in text_slices(batch.column(1), block_ids):
                for name, data in zip(names[start:stop], shared.value.encoder(texts), strict=True):
                    keys.append(name)
                    parts.append(data + closing)
                    held += len(data) // 4 + 1
                if held >= block_ids:
                    yield block()
                    before, held, keys, parts = before + held, 0, [], []
        if keys:
            yield block()

    kind = column_type(docs, id_col)
    schema = f"shard int, before long, n_ids long, docs array<{kind}>, ids binary, width int, lower binary, upper binary"
    ordered.mapInArrow(encode, schema).write.options(**ROW_GROUPS).parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per document from the files that `write_tokens` wrote.

    `start` counts the ids of all documents before it. The driver sums up one
    row per shard, that is per task of the writer. `with_ids` adds the ids.
    """
    blocks = spark.read.parquet(path)
    shards = sorted(blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect())
    first = dict(zip([s for s, _ in shards], np.cumsum([0, *(n for _, n in shards)]).tolist(), strict=False))
    kind = blocks.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                names, ids = row["docs"].values, row["ids"].as_buffer()
                ends = EliasFano(row["width"].as_py(), len(names), row["lower"].as_py(), row["upper"].as_py()).values()
                starts = np.r_[0, ends[:-1]]
                made = {
                    id_col: names,
                    "start": pa.array(starts + (first[row["shard"].as_py()] + row["before"].as_py())),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.int64()),
                }
                if with_ids:
                    made["ids"] = pa.ListArray.from_arrays(pa.array(np.r_[starts, ends[-1]], pa.int32()), pa.array(np.frombuffer(ids, "<i4")))
                yield pa.RecordBatch.from_pydict(made)

    schema = f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return blocks.mapInArrow(decode, schema)

"""Benchmark passages inside documents, found by the q-gram lemma and a banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.bloom import without_rows
from playlog.llm.texts import Shared, column_type, named_texts, slices
from playlog.sources.scratch import stored

Q = 12
EDIT_SHARE = 0.06
BLOCK_CHARS = 4_000_000
HITS = 1_000_000
BATCH_CHARS = 1_000_000
CELLS = 1 << 22

# Letters and digits stay, in lower case; bytes of other scripts stay; the rest separates words.
_FOLD = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def folded(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with case and punctuation levelled, and where each of them stood.

    Every run of separators becomes one space. A zero byte stays what it is and
    so keeps neighbouring texts apart.
    """
    raw = np.frombuffer(text, np.uint8)
    codes = np.where(raw == 0, 0, _FOLD[raw]).astype(np.uint8)
    keep = np.flatnonzero((codes != 32) | (np.r_[np.uint8(0), codes[:-1]] != 32))
    return codes[keep], keep


def grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    padded = np.r_[codes, np.zeros(8, np.uint8)]
    eight = np.ndarray((len(codes),), "<u8", padded, strides=(1,))
    count = len(codes) - Q + 1
    return (eight[:count] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[Q - 8 : Q - 8 + count] * np.uint64(0xC2B2AE3D27D4EB4F))


def banded_distance(item: np.ndarray, text: np.ndarray, start: int, budget: int) -> tuple[int, int]:
    """The fewest edits that turn `item` into a part of `text` beginning within `budget` of `start`, and where it ends.

    Only cells up to 2 * `budget` off the diagonal from `start` are computed,
    row by row; the cost of skipping characters of the text runs along a row as
    a running minimum.
    """
    width = 4 * budget + 1
    offsets = np.arange(width)
    row = np.where(abs(offsets - 2 * budget) <= budget, 0, budget + 1)
    at = start - 2 * budget
    padded = np.r_[np.zeros(max(0, -at), np.uint8), text[max(0, at) : at + len(item) + width]]
    padded = np.r_[padded, np.zeros(max(0, len(item) + width - len(padded)), np.uint8)]
    for i, code in enumerate(item):
        step = np.minimum(row + (padded[i : i + width] != code), np.r_[row[1:], budget + 1] + 1)
        row = np.minimum.accumulate(step - offsets) + offsets
    best = int(row.argmin())
    return int(row[best]), at + len(item) + best


class PassageIndex:
    """The q-grams of a block of items and each item's edit budget.

    A text within k edits of an item of m characters shares at least
    m + 1 - Q * (k + 1) of its q-grams, all within k diagonals of each other.
    """

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(i, folded(t.encode())[0]) for i, t in items]
        texts = [(i, t[t.astype(bool)]) for i, t in texts if len(t) >= Q]
        self.items = [i for i, _ in texts]
        self.texts = [t for _, t in texts]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.minimum((sizes * EDIT_SHARE).astype(np.int64), sizes // Q - 1)
        self.needed = sizes + 1 - Q * (self.budget + 1)
        self.longest = int(sizes.max(initial=0))
        hashes = [grams(t) for t in self.texts]
        gram = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.arange(len(texts)), np.array([len(h) for h in hashes], np.int64))[order]
        self.at = np.concatenate([np.arange(len(h)) for h in hashes])[order] if hashes else order
        self.cells = np.zeros(CELLS, bool)
        self.cells[self.gram >> np.uint64(42)] = True

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every region of `codes` within an item's budget.

        Of places of one item that overlap, the first is its region.
        """
        gram = grams(codes)
        place = np.flatnonzero(self.cells[gram >> np.uint64(42)])
        low, high = (np.searchsorted(self.gram, gram[place], side) for side in ("left", "right"))
        times = high - low
        shift = 3 * self.longest  # keeps diagonals above zero
        most = len(codes) + shift + 2
        bands, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A text or item that repeats itself has far more hits than letters, so they are counted a part at a time.
        cuts = np.unique(np.searchsorted(np.cumsum(times), np.arange(HITS, times.sum() + HITS, HITS), "right"))
        for part in map(slice, [0, *cuts], [*cuts, len(times)]):
            n = times[part]
            hit = np.repeat(low[part], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item, diagonal = self.item[hit], np.repeat(place[part], n) - self.at[hit] + shift
            # Bands are two widths wide and overlap by one, so each region lies wholly in one of them.
            band = item * most + diagonal // (self.budget[item] + 1)
            found, n = np.unique(np.r_[band, band - 1], return_counts=True)
            bands, at = np.unique(np.r_[bands, found], return_inverse=True)
            counts = np.bincount(at, weights=np.r_[counts, n]).astype(np.int64)
        full = counts >= self.needed[bands // most]
        last: dict[int, int] = {}
        for band_id in bands[full].tolist():
            number, band_at = divmod(band_id, most)
            budget = int(self.budget[number])
            start = (band_at + 1) * (budget + 1) - shift
            if start + 2 * budget + 1 < last.get(number, 0):
                continue  # inside the region found before
            edits, end = banded_distance(self.texts[number], codes, start, budget + 1)
            if edits <= budget and end - len(self.texts[number]) + budget >= last.get(number, 0):
                last[number] = end
                yield number, max(0, end - len(self.texts[number])), end, edits


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, so that each block can be sent to every task."""
    block, size = [], 0
    for item, text in benchmark.select(item_col, text_col).dropna().toLocalIterator():
        if size and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Every place where a document repeats a benchmark item, up to 6 % of its characters edited.

    (id, item_id, first_byte, last_byte, edits); documents without one have no
    row. Case and punctuation do not count. Null and empty texts hold nothing,
    null items are skipped, and items of under 12 letters are no passages.
    Repeated documents are searched each for itself.

    All positions of all documents are searched against each block of the
    benchmark: count the shared character q-grams in overlapping diagonal bands,
    keep the bands that reach the bound of the q-gram lemma, and verify those by
    a banded alignment.
    """
    spark = docs.sparkSession
    schema = f"`{id_col}` {column_type(docs, id_col)}, `{item_col}` {column_type(benchmark, item_col)}, first_byte long, last_byte long, edits int"
    found = None
    for block in benchmark_blocks(benchmark, item_col, text_col, block_chars):
        index = Shared(spark, PassageIndex(block))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for start, stop in slices(texts, BATCH_CHARS):
                    data = [t.replace("\0", " ").encode() for t in texts[start:stop]]
                    codes, place = folded(b"\0".join(data) + b"\0")
                    begins = np.cumsum([0] + [len(d) + 1 for d in data])
                    rows = []
                    for item, first, end, edits in index.value.regions(codes):
                        a, b = int(place[first]), int(place[min(end, len(place)) - 1]) + 1
                        doc = int(np.searchsorted(begins, (a + b) // 2, "right")) - 1
                        rows.append((start + doc, index.value.items[item], max(0, a - int(begins[doc])), b - int(begins[doc]), edits))
                    if rows:
                        doc, item, a, b, edits = zip(*rows, strict=True)
                        yield pa.RecordBatch.from_pydict(
                            {id_col: batch.column(0).take(pa.array(doc)), item_col: pa.array(item), "first_byte": pa.array(a, pa.int64()),
                             "last_byte": pa.array(b, pa.int64()), "edits": pa.array(edits, pa.int32())}
                        )

        part = docs.select(id_col, text_col).mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the documents that repeat a benchmark item, columns unchanged."""
    leaks = benchmark_passages(named_texts(docs, id_col, text_col), benchmark, "row", "text")
    dropped = leaks.select("row", F.lit(False).alias("kept")).distinct()
    return without_rows(docs, stored(dropped, "leaks"), id_col, text_col)

"""Token counts of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.pieces import PieceEncoder
from playlog.llm.texts import Shared, column_type, map_texts

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
JOINED = 256  # pieces encoded as one text
CACHE_BYTES = 200_000_000


def read_file(name: str, folder: str | None = None) -> bytes:
    """The content of one tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class LibraryTokenizer:
    """A .json tokenizer and a cached encoder that gives the ids the tokenizers library gives.

    Special tokens are not added; their strings in a text count as the library's
    default has it. Both parts are made when first used, on the worker.
    """

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        return Tokenizer.from_str(self.data.decode())

    @cached_property
    def encoder(self) -> PieceEncoder:
        return PieceEncoder(self.encode, tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values()), CACHE_BYTES)

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The length of each token; the vocabulary writes every byte as one character."""
        vocabulary = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words with a space before them are encoded many at a time.

        No token crosses from one such piece to the next, so the bytes of the
        tokens tell where the ids of each piece end.
        """
        if not all(t[:1] == " " and t[1:2].strip() for t in texts):
            return self.encode_each(texts)
        groups = [texts[i : i + JOINED] for i in range(0, len(texts), JOINED)]
        out = []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum([len(t.encode()) for t in group])
            stops = (4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip([0, *stops], stops)]
        return out

    def encode_each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]


class ChunkCounter:
    """Counts the tokens of a huge text from overlapping chunks.

    A chunk's encoding gives the offsets where its pre-tokens start. The split
    pattern and the search for special strings only look forward, so two facts
    hold. A start found in a chunk is a start in the whole text if it lies at or
    after a proven start and at least `margin` characters before the chunk's
    end. And from a proven start on, any chunk that also has a start there
    splits the text the same way. Neighbouring chunks are therefore spliced at
    the last start they share within that range. If they share none (one long
    run of letters, say), the next chunk begins earlier and ends later, by twice
    as much each time, until it begins at the proven start itself.
    """

    def __init__(self, tokenizer, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer, self.size, self.overlap = tokenizer, size, overlap
        special = [len(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.margin = max([4, *special])

    def starts(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Offsets of the pre-tokens of text[begin:end], the tokens before each, and all its tokens."""
        encoding = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        words = np.array(encoding.word_ids)
        first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        offsets = np.array([o[0] for o in encoding.offsets])
        return offsets[first] + begin, first, len(words)

    def count(self, text: str) -> int:
        proven, end = 0, min(self.size, len(text))
        if not text:
            return 0
        at, before, tokens = self.starts(text, 0, end)
        total = 0
        while end < len(text):
            widened = self.overlap
            while True:
                begin = max(proven, end - widened)
                reach = min(len(text), end + max(self.size - self.overlap, widened))
                next_at, next_before, next_tokens = self.starts(text, begin, reach)
                usable = at[(at >= proven) & (at <= end - self.margin)]
                shared = np.intersect1d(usable, next_at)
                if begin == proven:
                    shared = np.union1d(shared, [proven])
                if len(shared):
                    break
                widened *= 2
            proven = int(shared[-1])
            total += int(before[np.searchsorted(at, proven)]) - int(next_before[np.searchsorted(next_at, proven)])
            at, before, tokens, end = next_at, next_before, next_tokens, reach
        return total + tokens


def token_counts(
    docs: DataFrame,
    tokenizer: LibraryTokenizer,
    limit: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit), one row per input row, in any order.

    Texts longer than
    `chunk_chars` are counted from overlapping chunks, so that no encoding of a
    huge text is held at once; shorter ones from their pieces. Null and empty
    texts have 0 bytes and 0 tokens. Repeated rows are counted each for itself;
    null ids and further columns do no harm.
    """

    shared = Shared(docs.sparkSession, tokenizer)

    def work(texts: list[str]) -> dict[str, pa.Array]:
        counter = ChunkCounter(shared.value.tokenizer, chunk_chars, overlap_chars)
        short = iter(shared.value.encoder([t for t in texts if len(t) <= chunk_chars]))
        counts = [counter.count(t) if len(t) > chunk_chars else len(next(short)) // 4 for t in texts]
        return {"n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()), "n_tokens": pa.array(counts, pa.int64())}

    schema = f"`{id_col}` {column_type(docs, id_col)}, n_bytes long, n_tokens long"
    return map_texts(docs, [id_col], text_col, schema, work).withColumn("over_limit", F.col("n_tokens") > limit)

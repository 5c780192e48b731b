import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from playlog.llm.bpe import SPLIT, Ranks, bpe_round_trip
from playlog.llm.pieces import PieceEncoder, Remembered
from playlog.llm.token_store import EliasFano, read_tokens, write_tokens
from playlog.llm.tokens import ChunkCounter, LibraryTokenizer, read_file, token_counts
from tests.llm.made import ODD_TEXTS, frame, texts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def rows():
    made = ODD_TEXTS + texts(60, 60)
    return [*enumerate(made), (3, made[3]), (None, "no id")]


def tokens_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_agree_with_the_library(spark, library, rows):
    tokenizer = LibraryTokenizer(read_file("byte_bpe_50k.json"))
    found = token_counts(frame(spark, rows), tokenizer, chunk_chars=120, overlap_chars=10)
    want = [(i, len((t or "").encode()), n := len(tokens_of(library, t)), n > 512) for i, t in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert token_counts(frame(spark, []), tokenizer).count() == 0


def test_chunks_splice_wherever_they_are_cut(library):
    for k, text in enumerate(texts(150, 80, seed=1)):
        for size, overlap in ((12, 3), (40, 6), (90, 30)):
            assert ChunkCounter(library, size, overlap).count(text) == len(tokens_of(library, text)), (k, size)


def test_token_files_round_trip(spark, library, rows, tmp_path):
    write_tokens(frame(spark, rows), str(tmp_path / "ids"), LibraryTokenizer(read_file("byte_bpe_50k.json")), 2, block_ids=500)
    found = read_tokens(spark, str(tmp_path / "ids"), with_ids=True).orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in found] == [i for i, _ in ordered]
    start = 0
    for row, (_, text) in zip(found, ordered, strict=True):
        ids = [*tokens_of(library, text), 2]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_repeated_words_are_looked_up_once():
    asked = []

    def encode(new):
        return [np.array([len(t)], "<u4").tobytes() for t in new]

    class Counting(Remembered):
        def __call__(self, pieces):
            asked.extend(pieces)
            return super().__call__(pieces)

    encoder = PieceEncoder(encode)
    encoder.later = Counting(encode, " ", 1000)
    assert encoder(["a bb bb", "bb bb", ""]) == [np.array(ids, "<u4").tobytes() for ids in ([1, 3, 3], [2, 3], [0])]
    assert asked == ["bb"]


def test_no_documents_leave_an_empty_token_table(spark, tmp_path):
    write_tokens(frame(spark, []), str(tmp_path / "ids"), LibraryTokenizer(read_file("byte_bpe_50k.json")), 2)
    assert read_tokens(spark, str(tmp_path / "ids")).count() == 0


def test_elias_fano_selects_what_it_encoded():
    draw = np.random.default_rng(3)
    for steps in ([0], [5], [0, 0, 0], draw.integers(0, 3, 2000), draw.integers(0, 9000, 1500), np.r_[np.ones(300, int), 1 << 40, np.ones(9, int)]):
        values = np.cumsum(steps)
        found = EliasFano.encode(values)
        assert found.values().tolist() == values.tolist()
        assert [found.select(i) for i in range(len(values))] == values.tolist()
        bound = len(values) * (3 + np.log2(max(1, values[-1] / len(values))))
        assert 8 * (len(found.lower) + len(found.upper)) <= bound + 16


def test_rank_encoding_agrees_with_the_library(spark, rows):
    ranks = Ranks(read_file("byte_bpe_50k.tiktoken"))
    assert ranks.encoder([""]) == [b""]  # builds the tables
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks.ids, special_tokens={})
    want = []
    for i, text in rows:
        ids = own.encode_ordinary(text or "")
        joined = " ".join(map(str, ids))
        want.append((i, len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    found = bpe_round_trip(frame(spark, rows), Ranks(read_file("byte_bpe_50k.tiktoken")))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert bpe_round_trip(frame(spark, []), ranks).count() == 0


def test_short_and_long_words_merge_alike():
    ranks = Ranks(read_file("byte_bpe_50k.tiktoken"))
    assert ranks.encoder([""]) == [b""]  # builds the tables
    for word in texts(40, 30, seed=4):
        ids = [ranks.ids[bytes([b])] for b in word.encode()]
        assert ranks.merge_short(list(ids)) == ranks.merge_long(list(ids))

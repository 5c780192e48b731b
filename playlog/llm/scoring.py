"""Scoring texts with a language model of word pairs, smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it occurs at all, and the same small chance for any word.
How much each counts depends on how often the word before was seen. These
weights are learned by expectation-maximisation on counts of documents that the
first two estimates had not seen.

Counts never gather in one place. Each pack of documents asks for the counts of
its own words and pairs, segment by segment of the key space; the task of a
segment adds up what all packs have and answers each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.packs import BREAK, from_planes, packed, planes
from playlog.llm.texts import Shared, column_type
from playlog.sources.scratch import stored

TRAIN, TUNE, HELD_OUT = "train", "tune", "held out"
TUNE_EVERY = 10
PACK_WORDS = 1_000_000
SEGMENT_KEYS = 500_000
WORDS, PAIRS = 1, 2
LEVELS = 4  # steps per doubling in which estimates are told apart while weights are learned
MOST_ROUNDS, SETTLED = 200, 1e-6


def words_and_end(text: bytes) -> list[bytes]:
    return [*text.split(), BREAK]


def pair_keys(words: np.ndarray, end: np.uint64) -> np.ndarray:
    """A 64-bit key for each word of a pack with the word before it; the first follows an end."""
    key = np.r_[end, words[:-1]] * np.uint64(0x9E3779B97F4A7C15)
    key = ((key ^ (key >> np.uint64(32))) + words) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


@dataclass
class PackCounts:
    """One pack with the corpus counts of its tokens, and of its distinct pairs."""

    ids: np.ndarray
    word: np.ndarray  # count of each numbered word
    pair: np.ndarray  # count of each distinct pair
    pair_at: np.ndarray  # which pair stands at each token
    before: np.ndarray  # number of the word before each token

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int, counts: str) -> PackCounts:
        hashes = batch.column("hashes")[row].values.to_numpy().view(np.uint64)
        ids = from_planes(batch.column("ids")[row].as_buffer(), "<u4")
        found: dict[int, list[bytes]] = {WORDS: [], PAIRS: []}
        for answer in sorted(batch.column("answers")[row].as_py(), key=lambda a: (a["size"], a["segment"])):
            found[answer["size"]].append(answer[counts])
        in_order, pair = (np.frombuffer(b"".join(found[size]), "<i8") for size in (WORDS, PAIRS))
        word = np.empty(len(hashes), np.int64)
        word[np.argsort(hashes)] = in_order
        pair_at = np.unique(pair_keys(hashes[ids], hashes[0]), return_inverse=True)[1]
        return cls(ids, word, pair, pair_at, np.r_[0, ids[:-1]])


def ask(packs: DataFrame, segment_bits: int) -> DataFrame:
    """(size, segment, pack, group, keys, counts): the keys of each pack in each segment, as steps from one to the next."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = batch.column("hashes")[row].values.to_numpy().view(np.uint64)
                ids = from_planes(batch.column("ids")[row].as_buffer(), "<u4")
                order = np.argsort(hashes)
                words = hashes[order], np.bincount(ids, minlength=len(hashes))[order]
                for size, (found, n) in ((WORDS, words), (PAIRS, np.unique(pair_keys(hashes[ids], hashes[0]), return_counts=True))):
                    cuts = np.searchsorted(found, np.arange(1, 1 << segment_bits, dtype=np.uint64) << np.uint64(64 - segment_bits)) if segment_bits else []
                    for segment, (start, stop) in enumerate(zip([0, *cuts], [*cuts, len(found)])):
                        if start < stop:
                            made = (size, segment, batch.column("pack")[row].as_py(), batch.column("group")[row].as_py(), planes(np.diff(found[start:stop], prepend=np.uint64(0))), n[start:stop].astype("<u4").tobytes())
                            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(made, asked, strict=True)], schema=asked)

    asked = pa.schema([("size", pa.int32()), ("segment", pa.int64()), ("pack", pa.int64()), ("group", pa.string()), ("keys", pa.binary()), ("counts", pa.binary())])
    return packs.select("pack", "group", "hashes", "ids").mapInArrow(keys, "size int, segment long, pack long, group string, keys binary, counts binary")


def answer(asked: DataFrame) -> DataFrame:
    """(pack, size, segment, learned, first, known): counts over all packs for the keys that each asked for.

    `learned` counts all documents that may be learned from, `first` those
    without the ones kept back for tuning, which alone are answered with it.
    `known` is the number of distinct keys learned in the segment.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = [batch.column(name) for name in ("size", "segment", "pack", "group", "keys", "counts")]
            yield from (tuple(column[i].as_py() for column in columns) for i in range(batch.num_rows))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (size, segment), found in groupby(rows(batches), key=lambda row: row[:2]):
            packs, groups, keys, counts = zip(*(row[2:] for row in found))
            ends = np.cumsum([len(k) // 8 for k in keys])[:-1]
            distinct, at = np.unique(np.concatenate([np.cumsum(from_planes(k, "<u8")) for k in keys]), return_inverse=True)
            parts, sums = list(zip(np.split(at, ends), (np.frombuffer(c, "<u4") for c in counts))), {}
            for group in (TRAIN, TUNE):
                sums[group] = np.zeros(len(distinct), np.int64)
                for name, (where, n) in zip(groups, parts):
                    if name == group:
                        sums[group][where] += n  # a pack's keys are distinct
            learned = sums[TRAIN] + sums[TUNE]
            known = int(np.count_nonzero(learned))
            for pack, group, (where, _) in zip(packs, groups, parts):
                first = sums[TRAIN][where].tobytes() if group == TUNE else b""
                yield pa.RecordBatch.from_pylist(
                    [{"pack": pack, "size": size, "segment": segment, "learned": learned[where].tobytes(), "first": first, "known": known}], schema=answers
                )

    answers = pa.schema([("pack", pa.int64()), ("size", pa.int32()), ("segment", pa.int64()), ("learned", pa.binary()), ("first", pa.binary()), ("known", pa.int64())])
    ordered = asked.repartition("size", "segment").sortWithinPartitions("size", "segment")
    return ordered.mapInArrow(add_up, "pack long, size int, segment long, learned binary, first binary, known long")


@dataclass
class Mixture:
    """Weights of the pair, word and uniform estimates for each bucket of how often the word before was seen."""

    tokens: int
    distinct: int
    weights: np.ndarray

    @staticmethod
    def bucket(seen: np.ndarray) -> np.ndarray:
        """0 for words never seen, then one bucket for each doubling."""
        return np.frexp(seen.astype(float))[1]

    def estimates(self, found: PackCounts) -> tuple[np.ndarray, np.ndarray]:
        """The pair and word estimates at each token."""
        pair = found.pair[found.pair_at] / np.maximum(found.word[found.before], 1)
        return pair, found.word[found.ids] / max(self.tokens, 1)

    def log10(self, found: PackCounts) -> np.ndarray:
        pair, word = self.estimates(found)
        weights = self.weights[self.bucket(found.word[found.before])]
        return np.log10(weights[:, 0] * pair + weights[:, 1] * word + weights[:, 2] / (self.distinct + 1))


def held_back_counts(packs: DataFrame, tokens: int) -> DataFrame:
    """(bucket, pair, word, n): tokens kept back for tuning, counted by their estimates.

    Estimates count in steps of a quarter of a doubling, null for 0, so there
    are no more rows than such steps, however many tokens there are.
    """
    model = Mixture(tokens, 0, np.zeros((0, 3)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = PackCounts.read(batch, row, "first")
                steps = [np.where(p > 0, np.rint(np.log2(np.maximum(p, 1e-300)) * LEVELS), 1) for p in model.estimates(found)]
                cells = np.stack([model.bucket(found.word[found.before]), *steps]).astype(np.int64)
                cells, n = np.unique(cells, axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(n)], names=["bucket", "pair", "word", "n"])

    return packs.mapInArrow(count, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))


def learn_weights(counts: np.ndarray, tokens: int, distinct: int) -> Mixture:
    """Weights by expectation-maximisation over rows of `held_back_counts`.

    One imagined token for each estimate that a bucket can have keeps every
    weight above 0, and sets the weights of buckets without tokens.
    """
    bucket, *steps, n = counts.astype(float).T
    bucket = bucket.astype(int)
    found = np.stack([*(np.where(s > 0, 0, 2 ** (s / LEVELS)) for s in steps), np.full(len(n), 1 / (distinct + 1))], axis=1)
    prior = np.ones((65, 3))
    prior[0, 0] = 0
    prior[:, :2] *= tokens > 0
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(MOST_ROUNDS):
        share = weights[bucket] * found
        share *= (n / share.sum(axis=1))[:, None]
        sums = prior.copy()
        np.add.at(sums, bucket, share)
        before, weights = weights, sums / sums.sum(axis=1, keepdims=True)
        if abs(weights - before).max() < SETTLED:
            break
    return Mixture(tokens, distinct, weights)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score), one row per input row, in any order.

    The model learns from rows where `held_out` is not true and scores all. A
    text's tokens are its words, A-Z lower-cased, and its end; null and empty
    texts have the end alone. `n_known` of them occur in the `train_tokens`
    learned from. Scores are log10 probabilities of the whole text: `base_score`
    by word counts plus one, `score` by the mixed estimates. With nothing to
    learn from, all words are equally likely. Repeated rows count each time.

    Words are compared by 64-bit hashes.
    """
    back = F.pmod(F.xxhash64(F.col(id_col)), F.lit(TUNE_EVERY)) == 0
    group = F.when(held_out, HELD_OUT).when(back, TUNE).otherwise(TRAIN)
    packs = stored(packed(docs, id_col, text_col, group, words_and_end, PACK_WORDS), "packs")
    hashed = packs.select("pack", "group", "docs", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), "n", "ids")
    size = packs.agg(F.sum("n").alias("all"), F.sum(F.when(F.col("group") != HELD_OUT, F.col("n"))).alias("learned")).first()
    tokens = size["learned"] or 0
    answers = stored(answer(ask(hashed, ((size["all"] or 0) // SEGMENT_KEYS).bit_length())), "counts")
    known = answers.where(F.col("size") == WORDS).groupBy("segment").agg(F.max("known").alias("known"))
    distinct = known.agg(F.sum("known")).first()[0] or 0

    def answered(rows: DataFrame, counts: str) -> DataFrame:
        found = answers.where(F.length(counts) > 0).groupBy("pack").agg(F.collect_list(F.struct("size", "segment", counts)).alias("answers"))
        return rows.join(found, "pack")

    first_tokens = packs.where(F.col("group") == TRAIN).agg(F.sum("n")).first()[0] or 0
    back_counts = held_back_counts(answered(hashed.where(F.col("group") == TUNE), "first"), first_tokens).toArrow()
    cells = np.stack([back_counts[name].to_numpy() for name in ("bucket", "pair", "word", "n")], axis=1)
    shared = Shared(docs.sparkSession, learn_weights(cells, tokens, distinct))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                found = PackCounts.read(batch, row, "learned")
                count = found.word[found.ids]
                ends = np.flatnonzero(found.ids == 0)
                starts = np.r_[0, ends[:-1] + 1]
                base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
                yield pa.RecordBatch.from_pydict(
                    {
                        id_col: batch.column("docs")[row].values,
                        "n_tokens": ends - starts + 1,
                        "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                        "train_tokens": np.full(len(ends), model.tokens, np.int64),
                        "base_score": np.add.reduceat(base, starts),
                        "score": np.add.reduceat(model.log10(found), starts),
                    }
                )

    schema = f"`{id_col}` {column_type(docs, id_col)}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return answered(hashed, "learned").mapInArrow(score, schema)

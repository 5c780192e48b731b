"""Language identification by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.llm.texts import Shared, column_type, map_texts, slices

BUCKETS = 1 << 16
BATCH_CHARS = 500_000


def trigram_rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as sparse rows: every trigram's bucket, and where each text's buckets begin.

    A text is lower-cased and stands between spaces, so that even one letter
    has a trigram. Trigrams across two texts get the bucket BUCKETS.
    """
    joined = "\0".join(f" {t.lower()} " for t in texts) + "\0\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    buckets = ((a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)
    buckets = (buckets >> np.uint32(16)).astype(np.int64)
    buckets[(a == 0) | (b == 0) | (c == 0)] = BUCKETS
    begins = np.cumsum([0] + [len(t.lower()) + 3 for t in texts[:-1]])
    return buckets, begins


class LanguageModel:
    """Log-probabilities of each bucket (rows) in each language (columns), with the languages' priors."""

    def __init__(self, languages: list[str], weights: np.ndarray, priors: np.ndarray):
        self.languages, self.weights, self.priors = languages, weights, priors

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its probability; 'und' and 0 for texts without a letter."""
        labels, scores = ["und"] * len(texts), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))] if self.languages else []
        if rows:
            buckets, begins = trigram_rows([texts[i] for i in rows])
            sums = np.stack([np.add.reduceat(w[buckets], begins) for w in self.weights.T], axis=1) + self.priors
            best = sums.argmax(axis=1)
            share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            for i, k, p in zip(rows, best, share, strict=True):
                labels[i], scores[i] = self.languages[k], p
        return labels, scores


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of all given texts by language; rows without text or language are left out.

    Tasks add up their texts before the shuffle, so a hot language costs one row
    per bucket and task. The driver gets at most BUCKETS rows per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (batch.column(i).to_pylist() for i in (0, 1))
            for start, stop in slices(texts, BATCH_CHARS):
                for lang in set(langs[start:stop]):
                    own = [t for g, t in zip(langs[start:stop], texts[start:stop], strict=True) if g == lang]
                    held = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    held += np.bincount(trigram_rows(own)[0], minlength=BUCKETS + 1)
        for lang, held in counts.items():
            used = np.flatnonzero(held[:BUCKETS])
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used), "n": pa.array(held[used])}
            )

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = labelled.mapInArrow(count, "lang string, bucket long, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    texts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(texts)
    weights = np.ones((BUCKETS + 1, len(languages)))
    column = np.searchsorted(languages, np.array(sums["lang"].to_pylist(), dtype=object)) if len(sums) else 0
    if len(sums):
        weights[sums["bucket"].to_numpy(), column] += sums["n"].to_numpy()
    weights = np.log(weights / weights[:BUCKETS].sum(axis=0)).astype(np.float32)
    weights[BUCKETS] = 0
    priors = np.log(np.array([texts[g] for g in languages], float) / max(1, sum(texts.values())))
    return LanguageModel(languages, weights, priors)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score), one row per input row, in any order.

    Null and empty texts, and texts without a letter, are 'und' with score 0, as
    is everything under a model that saw no labelled text. Ties go to the
    language first in alphabetical order.
    """
    shared = Shared(docs.sparkSession, model)

    def work(texts: list[str]) -> dict[str, pa.Array]:
        labels, scores = shared.value.predict(texts)
        return {"lang_pred": pa.array(labels, pa.string()), "score": pa.array(scores, pa.float64())}

    schema = f"`{id_col}` {column_type(docs, id_col)}, lang_pred string, score double"
    return map_texts(docs, [id_col], text_col, schema, work, BATCH_CHARS)


def has_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text `identify` does not call 'und', columns unchanged."""
    shared = Shared(docs.sparkSession, model)

    @F.arrow_udf(T.BooleanType())
    def known(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        return pa.array(
            [g != "und" for a, b in slices(texts, BATCH_CHARS) for g in shared.value.predict(texts[a:b])[0]], pa.bool_()
        )

    return docs.where(known(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """The third of all ids whose labels are never learned from; null ids count as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(True))

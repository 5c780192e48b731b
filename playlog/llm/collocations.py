"""Phrases whose words occur together far more often than by chance."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.packs import BREAK, from_planes, packed
from playlog.llm.quotients import Counts, GramKeys, QuotientFilter
from playlog.operators.ids import dense_ids
from playlog.sources.scratch import stored

SEGMENT_GRAMS = 2_000_000
RANKED_PARTS = 64
MILLION = 1_000_000

# Punctuation and line ends end a piece; words are what blanks and tabs leave of it.
_ENDS = re.compile(rb"[.,;:!?\n-\r]")


def piece_words(text: bytes) -> list[bytes]:
    return [w for w in _ENDS.sub(b" " + BREAK + b" ", text).replace(b"\t", b" ").split(b" ") if w] + [BREAK]


def frequent_words(vocabulary: DataFrame, least: int) -> DataFrame:
    """(group, word, f, id): words that occur `least` times in their group, numbered from 1 over all groups."""
    found = vocabulary.where("word != ''").groupBy("group", "word").agg(F.sum("count").alias("f"))
    return dense_ids(found.where(F.col("f") >= least), ["group", "word"], "id")


def gram_counts(packs: DataFrame, words: DataFrame, vocabulary: DataFrame, most_words: int, least: int) -> DataFrame:
    """(ids, f): phrases of 2 to `most_words` frequent words that occur `least` times or more.

    Each pack's phrases are counted in quotient filters, one for each length and
    segment of the key space. Those of a segment meet in one task, which merges
    them as they arrive. Segments grow in number with the corpus, not in size.
    """
    bits = int(words.count()).bit_length() or 1
    total = packs.agg(F.sum("n")).first()[0] or 0
    parts = (total * (most_words - 1) // SEGMENT_GRAMS).bit_length()
    keys = {size: GramKeys(size, bits) for size in range(2, most_words + 1)}
    fixed = {size: min(parts, k.widths[0]) for size, k in keys.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                known = batch.column("known")[i].values
                ids = np.zeros(batch.column("words")[i].as_py(), np.int64)
                ids[known.field("at").to_numpy()] = known.field("id").to_numpy()
                text = ids[from_planes(batch.column("ids")[i].as_buffer(), "<u4")]
                for size, k in keys.items():
                    columns = [text[j : len(text) - size + 1 + j] for j in range(size)]
                    whole = np.logical_and.reduce([c > 0 for c in columns])
                    found = k.counted([c[whole] for c in columns])
                    segments = (found[0] >> np.uint64(k.widths[0] - fixed[size])).astype(np.int64)
                    cuts = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1]][: len(segments)])
                    for start, stop in zip(cuts, [*cuts[1:], len(segments)]):
                        made = QuotientFilter.encode(k, fixed[size], tuple(x[start:stop] for x in found))
                        yield pa.RecordBatch.from_pylist([{"size": size, "segment": int(segments[start])} | vars(made)], schema=filters)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: tuple[int, int] | None = None
        held: list[Counts] = []

        def frequent() -> Iterator[pa.RecordBatch]:
            if at:
                *found, n = keys[at[0]].merged(held)
                ids = keys[at[0]].ids(*(half[n >= least] for half in found))
                ends = pa.array(np.arange(0, ids.size + 1, at[0]), pa.int32())
                yield pa.RecordBatch.from_pydict({"ids": pa.ListArray.from_arrays(ends, pa.array(ids.ravel())), "f": n[n >= least]})

        for batch in batches:
            for row in range(batch.num_rows):
                size, segment, *fields = (batch.column(name)[row].as_py() for name in filters.names)
                if at != (size, segment):
                    yield from frequent()
                    at, held = (size, segment), []
                held.append(QuotientFilter(*fields).decode(keys[size], fixed[size], segment))
                while len(held) > 1 and len(held[-2][0]) <= 2 * len(held[-1][0]):
                    held.append(keys[size].merged([held.pop(), held.pop()]))
        yield from frequent()

    filters = pa.schema(
        [("size", pa.int32()), ("segment", pa.int64()), ("entries", pa.int64()), ("quotient", pa.int32()), ("runs", pa.binary()),
         ("remainders", pa.binary()), ("counts", pa.binary()), ("large", pa.binary())]
    )
    known = vocabulary.join(words, ["group", "word"]).groupBy("pack").agg(F.collect_list(F.struct("at", "id")).alias("known"))
    counted = packs.select("pack", F.size("words").alias("words"), "ids").join(known, "pack").drop("pack").mapInArrow(
        count, "size int, segment long, entries long, quotient int, runs binary, remainders binary, counts binary, large binary"
    )
    return counted.repartition("size", "segment").sortWithinPartitions("size", "segment").mapInArrow(merge, "ids array<long>, f long")


def chance_score(whole: Column, left: Column, right: Column) -> Column:
    """Millionths of whole**2 / (left * right), rounded down; exact for counts below 10**15."""
    a = whole.cast("decimal(15,0)")
    return F.call_function("div", F.lit(MILLION).cast("decimal(7,0)") * a * a, left.cast("decimal(15,0)") * right.cast("decimal(15,0)"))


def weakest_cuts(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the cut into two parts that scores lowest: (ids, f, score, k, l, r)."""
    cuts = grams.select("ids", "f", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    left = counts.select(F.col("ids").alias("left"), F.col("f").alias("l"))
    right = counts.select(F.col("ids").alias("right"), F.col("f").alias("r"))
    parts = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn("right", F.slice("ids", F.col("k") + 1, F.size("ids")))
    scored = parts.join(left, "left").join(right, "right").withColumn("score", chance_score(F.col("f"), F.col("l"), F.col("r")))
    return scored.groupBy("ids", "f").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("ids", "f", "cut.*")


def inside_longer(grams: DataFrame, percent: int) -> DataFrame:
    """Ids of phrases that stand inside a longer one at `percent` of their occurrences or more."""
    size = F.size("ids")
    shorter = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("ids", i, n)))
    )
    most = grams.where(size > 2).select(F.explode(shorter).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("longer"))
    return grams.join(most, "ids").where(F.col("longer") * 100 >= F.col("f") * percent).select("ids")


def first_of_each(found: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first `most` rows of each group, with their `rank` from 1. Large groups are cut down in parts first."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    cut = found.withColumn("_part", part).withColumn("_rank", within).where(F.col("_rank") <= most).drop("_part", "_rank")
    return cut.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)


def collocations(
    docs: DataFrame,
    group_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    most_words: int = 3,
    least: int = 10,
    inside_percent: int = 50,
    most: int = 2000,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `most` best phrases of each group of documents.

    A phrase is 2 to `most_words` words in a row without punctuation or line
    ends between them. `a` counts its occurrences, `l` and `r` those of the two
    parts of its weakest cut and `n` all words of the group; `score` is a * a in
    millionths of l * r. Phrases seen fewer than `least` times are left out, as
    are those that mostly stand inside a longer one. Ties are broken by `a` and
    the phrase. A null group is `und`; null and empty texts have no words;
    repeated rows count each time. No documents, no rows.
    """
    packs = stored(packed(docs, id_col, text_col, F.coalesce(F.col(group_col).cast("string"), F.lit("und")), piece_words), "packs")
    vocabulary = packs.select("pack", "group", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "pack", "group", F.col("pos").alias("at"), F.col("col.words").alias("word"), F.col("col.counts").alias("count")
    )
    words = frequent_words(vocabulary, least)
    grams = stored(gram_counts(packs, words, vocabulary, most_words, least), "phrases")
    counts = grams.unionByName(words.select(F.array("id").alias("ids"), "f"))
    kept = weakest_cuts(grams, counts).join(inside_longer(grams, inside_percent), "ids", "left_anti")
    spelled = (
        kept.select("*", F.posexplode("ids").alias("at", "id"))
        .join(words.select("id", "group", "word"), "id")
        .groupBy("ids", "group", "f", "l", "r", "score")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    )
    best = first_of_each(spelled, "group", [F.desc("score"), F.desc("f"), F.asc("phrase")], most)
    sizes = vocabulary.where("word != ''").groupBy("group").agg(F.sum("count").alias("n"))
    return best.join(sizes, "group").select(F.col("group").alias("lang"), "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score")

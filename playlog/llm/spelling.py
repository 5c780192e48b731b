"""Spelling variants: words one edit apart, found by comparing tiles of padded code points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.texts import ascii_lower
from playlog.sources.scratch import discard, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
OPEN = 3  # code points left open in each tile, more for words of over OPEN * MOST_TILES letters
MOST_TILES = 10
TILE_WORDS = 4_000
BATCH_BYTES = 1_000_000


def word_counts(docs: DataFrame, text_col: str, min_length: int, least: int) -> DataFrame:
    """(word, n): runs of at least `min_length` letters, A-Z lower-cased, that occur `least` times or more."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))).alias("run"))
    return runs.groupBy(ascii_lower(F.col("run")).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def tile(word: Column, size: Column, longer: Column, start: Column, width: Column) -> Column:
    """The tile of `word` in which `width` code points from `start` on are open, or one more if it is the longer."""
    outside = F.concat(F.substring(word, F.lit(1), start), F.lit(" "), F.substring(word, start + width + longer.cast("int") + 1, F.length(word)))
    return F.struct(F.xxhash64(size, start, outside).alias("tile"), start.alias("start"), width.alias("width"), longer.alias("longer"))


def tiled(words: DataFrame) -> DataFrame:
    """(tile, start, width, longer, word, n): each word in every tile where a near word can be.

    Words of a tile agree outside its open code points. Two words of m letters,
    or one of m and one of m + 1, that are one edit apart share just one tile:
    that whose open part holds the edit. `longer` marks words that may be the
    longer of such a pair there.
    """

    def tiles(longer: bool) -> Column:
        size = F.length("word") - int(longer)
        step = F.greatest(F.lit(OPEN), F.ceil(size / MOST_TILES).cast("int"))
        return F.transform(F.sequence(F.lit(0), size - 1, step), lambda at: tile(F.col("word"), size, F.lit(longer), at, F.least(step, size - at)))

    return words.select(F.inline(F.concat(tiles(False), tiles(True))), "word", "n")


def bounded_tiles(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """`tiled`, with tiles of over `tile_words` words dealt out again by each of their open code points.

    One open code point leaves no more words in a tile than the alphabet has
    letters and pairs of letters.
    """
    tiles = tiled(words)
    crowded = tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > tile_words).select("tile")
    size = F.length("word") - F.col("longer").cast("int")
    points = F.transform(
        F.sequence("start", F.col("start") + F.col("width") - 1), lambda at: tile(F.col("word"), size, F.col("longer"), at, F.lit(1))
    )
    again = tiles.join(crowded, "tile", "left_semi").select(F.inline(points), "word", "n")
    return tiles.join(crowded, "tile", "left_anti").select(*again.columns).unionByName(again)


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(word, near, near_n), in both directions: pairs of distinct `words` (word, n) that are one edit apart.

    An edit inserts, deletes or replaces one code point. Whole tiles are
    compared at once as matrices of code points, padded at the end to count
    what two words begin with in common and at the front for what they end with.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            if held.nbytes >= BATCH_BYTES:
                done = np.flatnonzero(held["tile"].to_numpy() != held["tile"][-1].as_py())
                last = int(done[-1]) + 1 if len(done) else 0
                yield from pairs(held.slice(0, last))
                held = held.slice(last).combine_chunks()
        if held:
            yield from pairs(held)

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = rows["word"].to_numpy()
        sizes = np.array([len(t) for t in texts], int)
        spans = np.frexp(sizes - rows["longer"].to_numpy())[1]
        for span in np.unique(spans):
            alike = np.flatnonzero(spans == span)
            yield from compared(texts[alike], sizes[alike], *(rows[name].to_numpy()[alike] for name in ("tile", "start", "width", "longer", "n")))

    def compared(texts, sizes, tiles, start, width, longer, counts) -> Iterator[pa.RecordBatch]:
        """Each word against the next of its tile, then the one after that, until all tiles are through."""
        padded = f"<U{sizes.max()}"
        left = np.array(texts, padded).view(np.uint32).reshape(len(texts), -1)
        right = np.array([t[::-1] for t in texts], padded).view(np.uint32).reshape(len(texts), -1)
        last = np.flatnonzero(np.r_[tiles[1:] != tiles[:-1], True])
        end = last[np.searchsorted(last, np.arange(len(texts)))]
        a, step = np.flatnonzero(~longer), 1
        while len(a := a[end[a] >= a + step]):
            b = a + step
            prefix, suffix = common(left[a], left[b]), common(right[a], right[b])
            edit = np.minimum(prefix, sizes[a] - 1)
            near = (prefix + suffix >= sizes[b] - 1) & (sizes[b] - sizes[a] == longer[b])
            near &= (start[a] == start[b]) & (start[a] <= edit) & (edit < start[a] + width[a])
            one, other = np.r_[a[near], b[near]], np.r_[b[near], a[near]]
            yield pa.RecordBatch.from_pydict({"word": pa.array(texts[one], pa.string()), "near": pa.array(texts[other], pa.string()), "near_n": counts[other]})
            step += 1

    ordered = bounded_tiles(words, tile_words).repartition("tile").sortWithinPartitions("tile", "longer")
    return ordered.mapInArrow(compare, "word string, near string, near_n long")


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns agree in each row of two matrices whose rows differ."""
    return (a != b).argmax(axis=1)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following each word's form ends. Each round doubles the steps taken."""
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(onward, "root", "left"), "roots")
        discard(found)
        if moved.where("next is not null").isEmpty():
            return moved.select("word", "root")
        found = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")
        discard(moved)


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 7, least: int = 2, ratio: int = 10, tile_words: int = TILE_WORDS
) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row per word that occurs `least` times or more.

    Words are runs of Latin letters, at least `min_length` long, A-Z
    lower-cased. The form of a word is the most frequent word one edit away, the
    first in code-point order among equals, if it is at least `ratio` times as
    frequent; `root` is where forms lead in the end. Null and empty texts have no
    words; a repeated row counts each time. No words, no rows.
    """
    words = stored(word_counts(docs, text_col, min_length, least), "words")
    near = near_words(words, tile_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= F.col("n") * ratio
    judged = words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    judged = stored(judged, "forms")
    found = judged.join(roots(judged.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

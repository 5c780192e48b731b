"""Bloom filters over 64-bit keys, built by Spark and broadcast at a bounded size."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.llm.texts import Shared, row_name, unused

MAX_BITS = 1 << 28


def filter_bits(rows: int, most: int = MAX_BITS) -> int:
    """About sixteen bits a row, as a power of two between 2**16 and `most`."""
    return min(most, 1 << max(16, int(16 * rows).bit_length()))


class KeyFilter:
    """Bits of two cells per key. A key whose cells are not both set was not added."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mask = len(self.words) * 64 - 1
        found = np.ones(len(keys), bool)
        for cell in (keys & mask, (keys >> 32) & mask):
            found &= (self.words[cell >> 6] >> (cell & 63).astype(np.uint64)) & np.uint64(1) == 1
        return found


def build_filter(keys: DataFrame, bits: int, least: int = 1) -> KeyFilter:
    """The filter of the one long column of `keys`; cells count when `least` rows hit them.

    With `least` 2 it holds the keys that may be repeated: all repeated keys
    are in it, and few others. Only the words of the bit array reach the driver,
    at most bits / 64 rows however many keys there are. A filter too small for
    its keys lets more of them through but misses none.
    """
    key = F.col(keys.columns[0])
    mask = F.lit(bits - 1).cast("long")
    cells = keys.select(F.explode(F.array(key.bitwiseAND(mask), F.shiftright(key, 32).bitwiseAND(mask))).alias("cell"))
    if least > 1:
        cells = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    words = (
        cells.groupBy(F.shiftright("cell", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(bits // 64, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return KeyFilter(out)


def may_contain(spark: SparkSession, found: KeyFilter, key: Column) -> Column:
    """Whether the filter may hold the long `key`; null keys are never in it."""
    shared = Shared(spark, found)

    @F.arrow_udf(T.BooleanType())
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(shared.value.contains(keys.to_numpy(zero_copy_only=False)))

    return F.when(key.isNotNull(), test(F.coalesce(key, F.lit(0)))).otherwise(False)


def without_rows(docs: DataFrame, judged: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`docs` without the rows that `judged` does not keep, columns unchanged.

    `judged` is a stored table of distinct (row, kept), where `row` is what
    `row_name` makes of a document. Rows that a Bloom filter over it lets pass
    stay without a shuffle; only the others are joined, and those that nothing
    judged stay too. Of documents that repeat a kept row, one stays.
    """
    row, maybe = unused(docs, "row"), unused(docs, "maybe")
    key = F.xxhash64(F.col("row"))
    seen = build_filter(judged.select(key.alias("key")), filter_bits(judged.count()))
    named = docs.withColumn(row, row_name(id_col, text_col))
    tested = named.withColumn(maybe, may_contain(docs.sparkSession, seen, F.xxhash64(F.col(row))))
    unclear, verdicts = tested.where(F.col(maybe)), judged.select(F.col("row").alias(row), "kept")
    unjudged = unclear.join(verdicts.select(row), row, "left_anti")
    once = unclear.join(verdicts.where("kept").select(row), row, "left_semi").dropDuplicates([row])
    found = (part.select(*tested.columns) for part in (unjudged, once))
    return reduce(DataFrame.unionByName, found, tested.where(~F.col(maybe))).select(*docs.columns)

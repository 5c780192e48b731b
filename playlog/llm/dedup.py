"""Exact duplicates by two passes: a Bloom filter of repeated hashes, then a shuffle of those rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.bloom import build_filter, filter_bits, may_contain, without_rows
from playlog.llm.texts import ascii_lower, named_texts
from playlog.sources.scratch import stored


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of `rows` to one row per group, even if one group holds most rows.

    Groups of over a thousandth of all `total` rows number under a thousand and
    are broadcast; the others are joined by a shuffle in which no key is large.
    """
    hot = F.broadcast(groups.where(F.col(size) * 1000 > total))
    cold = groups.where(F.col(size) * 1000 <= total)
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(cold, key, "left"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row per input row, in any order.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest id stays. Rows that repeat this id are one document:
    each counts in `group_size`, and all have `kept`. A null id stays only where
    its group has no other.

    The first pass reads the texts once, stores their hashes and sets the cells
    of a Bloom filter that two or more rows hit. In the second, rows outside the
    filter are unique and pass straight through; only the others are grouped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(id_col, F.sha2(ascii_lower(text), 256).alias("text_sha256"))
    hashes = stored(hashed.withColumn("_key", F.xxhash64("text_sha256")), "text-hashes")
    total = hashes.count()
    repeated = build_filter(hashes.select("_key"), filter_bits(total), least=2)
    tested = hashes.withColumn("_maybe", may_contain(docs.sparkSession, repeated, F.col("_key"))).drop("_key")

    unique = tested.where("not _maybe").select(
        id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    suspects = tested.where("_maybe").drop("_maybe")
    groups = suspects.groupBy("text_sha256").agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    found = join_groups(suspects, groups, "text_sha256", "group_size", total)
    return unique.unionByName(found).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, that with the largest id; columns unchanged."""
    found = exact_duplicates(named_texts(docs, id_col, text_col), "row", "text")
    judged = stored(found.where("group_size > 1").select("row", "kept").distinct(), "copies")
    return without_rows(docs, judged, id_col, text_col)

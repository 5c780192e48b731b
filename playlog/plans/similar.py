"""Near-duplicate catalogue titles of the same artist.

Similarity is the Jaccard index of the sets of character 3-grams of the
lower-cased titles. Pairs at or above a threshold are found exactly by prefix
filtering: with each artist's 3-grams ordered rarest first, two sets with
Jaccard >= t share a 3-gram among the first |x| - ceil(t * |x|) + 1 of each.
Only songs meeting in such a prefix become candidates, and every candidate is
scored exactly, so no pair is missed and none below the threshold is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.plans.reports import artist_songs
from playlog.sources.store import Store


def trigrams(title):
    """Distinct 3-character substrings of a lower-cased title (none below 3 characters)."""
    lowered = F.lower(title)
    starts = F.sequence(F.lit(1), F.length(lowered) - 2)
    return F.when(F.length(lowered) >= 3, F.array_distinct(F.transform(starts, lambda i: F.substring(lowered, i, 3)))).otherwise(
        F.array().cast("array<string>")
    )


def near_duplicate_songs(store: Store, threshold: float = 0.8) -> DataFrame:
    songs = (
        artist_songs(store)
        .where(F.col("song_name").isNotNull() & F.col("band_name").isNotNull())
        .withColumn("grams", trigrams(F.col("song_name")))
        .where(F.size("grams") > 0)
        .select("song_id", "band_id", "band_name", "song_name", "grams")
    )
    per_gram = songs.select("band_id", "song_id", F.explode("grams").alias("gram"))
    freq = per_gram.groupBy("band_id", "gram").agg(F.count(F.lit(1)).alias("freq"))
    ordered = (
        per_gram.join(freq, ["band_id", "gram"])
        .groupBy("band_id", "song_id")
        .agg(F.array_sort(F.collect_list(F.struct("freq", "gram"))).alias("_ordered"))
    )
    size = F.size("_ordered")
    prefix_len = size - F.ceil(size * F.lit(threshold)) + 1
    prefixes = ordered.select(
        "band_id", "song_id", F.explode(F.slice("_ordered", 1, prefix_len)).alias("_g")
    ).select("band_id", "song_id", F.col("_g.gram").alias("gram"))
    a = prefixes.withColumnRenamed("song_id", "song_id_a")
    b = prefixes.withColumnRenamed("song_id", "song_id_b")
    candidates = (
        a.join(b, ["band_id", "gram"])
        .where(F.col("song_id_a") < F.col("song_id_b"))
        .select("band_id", "song_id_a", "song_id_b")
        .distinct()
    )
    left = songs.select(F.col("song_id").alias("song_id_a"), "band_name", F.col("song_name").alias("_ta"), F.col("grams").alias("_ga"))
    right = songs.select(F.col("song_id").alias("song_id_b"), F.col("song_name").alias("_tb"), F.col("grams").alias("_gb"))
    scored = candidates.join(left, "song_id_a").join(right, "song_id_b").withColumn(
        "similarity",
        F.size(F.array_intersect("_ga", "_gb")) / F.size(F.array_union("_ga", "_gb")),
    )
    return scored.where((F.col("similarity") >= threshold) & (F.col("_ta") != F.col("_tb"))).select(
        "band_name", "song_id_a", "song_id_b", "similarity"
    )


"""Graphs of what stations air one after another.

Two distinct airings of a station are consecutive when no airing lies between
them in (broadcast_datetime, band_name, song_name) order; they are a
transition when the later one starts at most ten minutes after the earlier.
The predecessor of each airing comes from bucketed windows (one day per
bucket), so a busy station is not sorted in one task. Iterative algorithms
cut their lineage with reliable checkpoints between rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.ids import dense_ids
from playlog.operators.sequence import day_bucket, previous_in_group
from playlog.plans.feed import SONG, airings
from playlog.session import checkpoint_dir
from playlog.sources.scratch import discard, stored

TRANSITION_SECONDS = 600


def transitions(plays: DataFrame, within: int = TRANSITION_SECONDS) -> DataFrame:
    """(from_band, from_song, to_band, to_song) for every consecutive pair within `within` seconds."""
    aired = airings(plays)
    order = F.struct("broadcast_datetime", "band_name", "song_name")
    paired = previous_in_group(aired, ["station"], order, day_bucket("broadcast_datetime"), "prev")
    return paired.where(
        F.col("prev").isNotNull() & (F.col("broadcast_datetime") - F.col("prev.broadcast_datetime") <= within)
    ).select(
        F.col("prev.band_name").alias("from_band"),
        F.col("prev.song_name").alias("from_song"),
        F.col("band_name").alias("to_band"),
        F.col("song_name").alias("to_song"),
    )


def artist_transition_components(plays: DataFrame) -> DataFrame:
    """Connected groups of artists linked by transitions, labelled by their smallest name.

    Every artist starts with its own name as label and repeatedly takes the
    smallest label among itself and its neighbours until no label changes.
    """
    spark = plays.sparkSession
    checkpoint_dir(spark)
    steps = transitions(plays).select(F.col("from_band").alias("a"), F.col("to_band").alias("b")).where(
        F.col("a") != F.col("b")
    )
    edges = steps.unionByName(steps.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = airings(plays).select("band_name").distinct().select(
        F.col("band_name").alias("node"), F.col("band_name").alias("label")
    ).checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("offer")
        )
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old")
        ).checkpoint()
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("band_name"), F.col("label").alias("component"), "size"
    )


def song_transition_rank(
    plays: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, check_every: int = 5
) -> DataFrame:
    """PageRank of songs over weighted transitions; songs without out-edges jump uniformly.

    Each round: rank(v) = (1 - d) / N + d * (sum of rank(u) * w(u, v) / W(u)
    + rank held by dangling songs / N). The dangling mass is a one-row
    aggregate broadcast to the round. Rounds work on song numbers, as short rows
    let Spark send the ranks to the edges instead of moving both. Each round is
    stored once, as the next one reads it three times, and deleted after that, so
    the disk holds two rounds whatever their number. Stops when the L1 change of
    a round falls below `tolerance`.
    """
    songs = stored(dense_ids(airings(plays).select(*SONG).distinct(), SONG, "id"), "songs")
    n = songs.count()
    if n == 0:
        return songs.select(*SONG, F.lit(None).cast("double").alias("rank"))
    weights = transitions(plays).groupBy("from_band", "from_song", "to_band", "to_song").agg(F.count(F.lit(1)).alias("w"))
    for end, number in (("from", "src"), ("to", "dst")):
        named = songs.select(F.col("band_name").alias(f"{end}_band"), F.col("song_name").alias(f"{end}_song"), F.col("id").alias(number))
        weights = weights.join(named, [f"{end}_band", f"{end}_song"])
    weights = stored(weights.select("src", "dst", "w"), "transitions")
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = stored(weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "edges")
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = stored(songs.select("id", F.lit(1.0 / n).alias("rank")).join(has_out, "id", "left"), "ranks")
    for round_no in count(1):
        dangling = ranks.where(F.col("has_out").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling"))
        flow = edges.join(ranks.select(F.col("id").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("flow")
        )
        share = F.coalesce("flow", F.lit(0.0)) + F.col("dangling") / F.lit(n)
        updated = stored(
            ranks.select("id", "has_out", F.col("rank").alias("before"))
            .join(flow, "id", "left")
            .crossJoin(F.broadcast(dangling))
            .select("id", "has_out", "before", (F.lit((1 - damping) / n) + F.lit(damping) * share).alias("rank")),
            "ranks",
        )
        discard(ranks)
        ranks = updated
        if round_no % check_every == 0:
            change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
            if change < tolerance:
                break
    return songs.join(ranks, "id").select(*SONG, "rank")

"""Checks and repairs of the store's declared rules.

Parquet tables enforce no keys, so the declared rules - unique ids, unique
names and pairs, not-null columns, references between tables, one song per
claimed minute - are checked by these plans. Each rule yields the offending
rows themselves, so they can be written out and inspected; the audit counts
them. Repeated-key rules count every row of a repeated key; null keys are
left to the not-null rules, as SQL uniqueness treats nulls as distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.sources.store import Store

AUDIT_RULES = (
    "band_id_repeated",
    "band_name_null",
    "band_name_repeated",
    "song_id_repeated",
    "song_name_null",
    "song_band_null",
    "song_pair_repeated",
    "song_band_orphan",
    "broadcast_id_repeated",
    "broadcast_minute_repeated",
    "link_repeated",
    "link_song_orphan",
    "link_broadcast_orphan",
    "broadcast_many_songs",
    "broadcast_unlinked",
)


def _repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-null key occurs more than once."""
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    present = df.where(cond)
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return present.join(counts.drop("_n"), keys, "left_semi")


def _tag(df: DataFrame, rule: str, table: str) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        F.to_json(F.struct(*df.columns)).alias("row"),
    )


def store_violations(store: Store) -> DataFrame:
    """Every offending row: rule, table_name and the row as JSON."""
    band, song, broadcast, links = store.band, store.song, store.broadcast, store.song_broadcast
    band_ids = band.select("band_id").where(F.col("band_id").isNotNull())
    parts = [
        _tag(_repeated(band, ["band_id"]), "band_id_repeated", "band"),
        _tag(band.where(F.col("band_name").isNull()), "band_name_null", "band"),
        _tag(_repeated(band, ["band_name"]), "band_name_repeated", "band"),
        _tag(_repeated(song, ["song_id"]), "song_id_repeated", "song"),
        _tag(song.where(F.col("song_name").isNull()), "song_name_null", "song"),
        _tag(song.where(F.col("band_id").isNull()), "song_band_null", "song"),
        _tag(_repeated(song, ["song_name", "band_id"]), "song_pair_repeated", "song"),
        _tag(
            song.where(F.col("band_id").isNotNull()).join(band_ids, "band_id", "left_anti"),
            "song_band_orphan",
            "song",
        ),
        _tag(_repeated(broadcast, ["broadcast_id"]), "broadcast_id_repeated", "broadcast"),
        _tag(
            _repeated(broadcast, ["station", "broadcast_datetime"]),
            "broadcast_minute_repeated",
            "broadcast",
        ),
        _tag(_repeated(links, ["song_id", "broadcast_id"]), "link_repeated", "song_broadcast"),
        _tag(links.join(song.select("song_id"), "song_id", "left_anti"), "link_song_orphan", "song_broadcast"),
        _tag(
            links.join(broadcast.select("broadcast_id"), "broadcast_id", "left_anti"),
            "link_broadcast_orphan",
            "song_broadcast",
        ),
        _tag(
            links.groupBy("broadcast_id")
            .agg(F.countDistinct("song_id").alias("songs"))
            .where(F.col("songs") > 1),
            "broadcast_many_songs",
            "song_broadcast",
        ),
        _tag(
            broadcast.join(links.select("broadcast_id"), "broadcast_id", "left_anti"),
            "broadcast_unlinked",
            "broadcast",
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def audit_counts(violations: DataFrame) -> DataFrame:
    """Violations per rule, every rule listed even when it has none."""
    spark = violations.sparkSession
    rules = spark.createDataFrame([(r,) for r in AUDIT_RULES], "rule string")
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    return F.broadcast(rules).join(counts, "rule", "left").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )


def store_audit(store: Store) -> DataFrame:
    return audit_counts(store_violations(store))


def repair_store(store: Store) -> dict[str, DataFrame]:
    """Repaired tables and the id mappings used to build them.

    band keeps the lowest id per exact non-null name; song rows are moved to
    the kept artist id, rows with a null name, a null or unknown artist are
    dropped and the lowest id per (song_name, band_id) kept; broadcast keeps
    the lowest id per station minute; links are mapped to kept ids, dangling
    ones dropped, and each minute keeps its link with the lowest song id.
    """
    named = store.band.where(F.col("band_name").isNotNull())
    band_map = named.groupBy("band_name").agg(F.min("band_id").alias("band_id"))
    band_ids = named.select(F.col("band_id").alias("old_band_id"), "band_name").join(
        band_map, "band_name"
    ).select("old_band_id", "band_id")

    songs = (
        store.song.where(F.col("song_name").isNotNull() & F.col("band_id").isNotNull())
        .withColumnRenamed("band_id", "old_band_id")
        .join(band_ids, "old_band_id")
    )
    song_keep = songs.groupBy("song_name", "band_id").agg(F.min("song_id").alias("song_id"))
    song_ids = songs.select(F.col("song_id").alias("old_song_id"), "song_name", "band_id").join(
        song_keep, ["song_name", "band_id"]
    ).select("old_song_id", "song_id")

    minute_keep = store.broadcast.groupBy("station", "broadcast_datetime").agg(
        F.min("broadcast_id").alias("broadcast_id")
    )
    broadcast_ids = store.broadcast.select(
        F.col("broadcast_id").alias("old_broadcast_id"), "station", "broadcast_datetime"
    ).join(minute_keep, ["station", "broadcast_datetime"]).select("old_broadcast_id", "broadcast_id")

    links = (
        store.song_broadcast.withColumnRenamed("song_id", "old_song_id")
        .withColumnRenamed("broadcast_id", "old_broadcast_id")
        .join(song_ids.distinct(), "old_song_id")
        .join(broadcast_ids.distinct(), "old_broadcast_id")
        .groupBy("broadcast_id")
        .agg(F.min("song_id").alias("song_id"))
    )
    return {
        "band": band_map.select("band_id", "band_name"),
        "song": song_keep.select("song_id", "song_name", "band_id"),
        "broadcast": minute_keep.select("broadcast_id", "station", "broadcast_datetime"),
        "song_broadcast": links.select("song_id", "broadcast_id"),
        "band_ids": band_ids.distinct(),
        "song_ids": song_ids.distinct(),
        "broadcast_ids": broadcast_ids.distinct(),
    }


def slot_conflicts(valid: DataFrame, store: Store) -> DataFrame:
    """Station minutes with two or more songs in the feed, or another song than stored.

    Reported and stored songs of a minute are brought together once and compared there.
    """
    minute, song = ["station", "broadcast_datetime"], ["band_name", "song_name"]
    linked = store.song_broadcast.join(store.song.join(store.band, "band_id"), "song_id").select("broadcast_id", *song)
    held = store.broadcast.join(linked, "broadcast_id", "left").select(*minute, *song, F.lit(0).alias("play"))
    both = valid.select(*minute, *song, F.lit(1).alias("play")).unionByName(held).repartition(*minute)
    songs = both.groupBy(*minute, *song).agg(F.sum("play").alias("plays"), (F.min("play") == 0).alias("stored"))
    reported = F.col("plays") > 0
    minutes = songs.groupBy(*minute).agg(
        F.sum("plays").alias("plays"),
        F.count(F.when(reported, 1)).alias("play_songs"),
        F.max("stored").alias("stored"),
        F.max(reported & ~F.col("stored")).alias("_other"),
    )
    return minutes.where(reported & ((F.col("play_songs") >= 2) | (F.col("stored") & F.col("_other")))).drop("_other")

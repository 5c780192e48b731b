"""Insert-if-absent loading of plays into the four-table store.

A batch of plays is normalised into new artists, new songs, newly claimed
station minutes and one link per claimed minute. The rules:

* a play needs a band name, a song name and a time; others are quarantined;
* names compare exactly (case, inner spaces and Unicode as stored);
* artists and songs of every valid play are catalogued, even when the play
  loses its minute;
* a station minute already stored is never claimed again; among the batch's
  plays for a free minute the lowest `seq` wins, whatever song the others carry;
* new ids continue after the stored maximum, densely, in order of first `seq`.

`seq` may be any orderable column: a long for an extracted feed, or a struct
such as (fetched_at, day_offset, url, page_id, row_pos) for plays read from
pages, or (load position, seq) to load several batches in one pass.

Everything is expressed over distinct keys: plays are pre-aggregated to one
row per artist, per song and per station minute before any join, so a hot
artist or song costs no more than any other key after the map-side combine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.ids import dense_ids, max_id
from playlog.sources.scratch import stored

PLAY_FIELDS = ("band_name", "song_name", "broadcast_datetime")


def valid_plays(plays: DataFrame) -> DataFrame:
    """Plays with a band name, a song name and a time; empty names are valid."""
    cond = F.lit(True)
    for name in PLAY_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return plays.where(cond)


def invalid_plays(plays: DataFrame) -> DataFrame:
    """Plays that cannot be loaded, with the reason, for the quarantine table."""
    cond = F.lit(False)
    for name in PLAY_FIELDS:
        cond = cond | F.col(name).isNull()
    return plays.where(cond).withColumn("reason", F.lit("null_field"))


def stored_band_ids(band: DataFrame) -> DataFrame:
    """Each stored artist name with its lowest id (names may be stored twice)."""
    return (
        band.where(F.col("band_name").isNotNull())
        .groupBy("band_name")
        .agg(F.min("band_id").alias("band_id"))
    )


def stored_song_ids(song: DataFrame) -> DataFrame:
    """Each stored (song_name, band_id) with its lowest song id."""
    return (
        song.where(F.col("song_name").isNotNull() & F.col("band_id").isNotNull())
        .groupBy("song_name", "band_id")
        .agg(F.min("song_id").alias("song_id"))
    )


def new_bands(valid: DataFrame, band: DataFrame) -> DataFrame:
    """Artists of the batch with no stored row of that exact name, with new ids."""
    batch = valid.groupBy("band_name").agg(F.min("seq").alias("first_seq"))
    unseen = batch.join(stored_band_ids(band), "band_name", "left_anti")
    return dense_ids(unseen, ["first_seq"], "band_id", max_id(band, "band_id")).select(
        "band_id", "band_name", "first_seq"
    )


def band_keys(band: DataFrame, added_bands: DataFrame) -> DataFrame:
    """Name to id for every artist after the load: stored first, then new."""
    return stored_band_ids(band).unionByName(added_bands.select("band_name", "band_id"))


def batch_songs(valid: DataFrame, bands: DataFrame) -> DataFrame:
    """Distinct (band_name, song_name) of the batch with the artist id and first seq."""
    pairs = valid.groupBy("band_name", "song_name").agg(F.min("seq").alias("first_seq"))
    return pairs.join(bands, "band_name")


def new_songs(pairs: DataFrame, song: DataFrame) -> DataFrame:
    """Songs of the batch with no stored row of that name and artist id, with new ids."""
    unseen = pairs.join(stored_song_ids(song), ["song_name", "band_id"], "left_anti")
    return dense_ids(unseen, ["first_seq"], "song_id", max_id(song, "song_id")).select(
        "song_id", "song_name", "band_id", "first_seq", "band_name"
    )


def song_keys(pairs: DataFrame, song: DataFrame, added_songs: DataFrame) -> DataFrame:
    """(band_name, song_name) of the batch with its band_id and song_id."""
    stored = pairs.join(stored_song_ids(song), ["song_name", "band_id"])
    added = added_songs.select("band_name", "song_name", "band_id", "song_id")
    return stored.select("band_name", "song_name", "band_id", "song_id").unionByName(added)


def slot_winners(valid: DataFrame) -> DataFrame:
    """Per station minute of the batch, the play with the lowest seq."""
    return (
        valid.groupBy("station", "broadcast_datetime")
        .agg(F.min(F.struct("seq", "band_name", "song_name")).alias("w"))
        .select(
            "station",
            "broadcast_datetime",
            F.col("w.seq").alias("seq"),
            F.col("w.band_name").alias("band_name"),
            F.col("w.song_name").alias("song_name"),
        )
    )


def stored_minutes(broadcast: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored station minutes that could collide with the batch.

    The stored side is bounded by the batch's time range, a filter Parquet
    statistics turn into skipped row groups once the store is large.
    """
    bounds = valid.agg(
        F.min("broadcast_datetime").alias("lo"), F.max("broadcast_datetime").alias("hi")
    ).first()
    stored = broadcast.select("station", "broadcast_datetime")
    if bounds["lo"] is None:
        return stored.where(F.lit(False))
    return stored.where(F.col("broadcast_datetime").between(bounds["lo"], bounds["hi"]))


def claim_slots(valid: DataFrame, broadcast: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Station minutes the batch claims first, with new broadcast ids by winner seq.

    `winners` is what `slot_winners` gives for the batch, where that is at hand.
    """
    free = (slot_winners(valid) if winners is None else winners).join(
        stored_minutes(broadcast, valid), ["station", "broadcast_datetime"], "left_anti"
    )
    return dense_ids(free, ["seq"], "broadcast_id", max_id(broadcast, "broadcast_id"))


def link_plays(claimed: DataFrame, keys: DataFrame) -> DataFrame:
    """One link per newly claimed minute to the song of its winning play."""
    return claimed.join(keys, ["band_name", "song_name"]).select(
        "song_id", "broadcast_id"
    )


@dataclass
class LoadResult:
    """The rows one load adds to the store, and what it set aside."""

    rejects: DataFrame
    new_bands: DataFrame
    new_songs: DataFrame
    keys: DataFrame
    claimed: DataFrame
    links: DataFrame

    def store_rows(self) -> dict[str, DataFrame]:
        """The rows to append to each store table, in write order (links last)."""
        return {
            "band": self.new_bands.select("band_id", "band_name"),
            "song": self.new_songs.select("song_id", "song_name", "band_id"),
            "broadcast": self.claimed.select("broadcast_id", "station", "broadcast_datetime"),
            "song_broadcast": self.links,
        }


def load_plays(
    plays: DataFrame, band: DataFrame, song: DataFrame, broadcast: DataFrame, winners: DataFrame | None = None
) -> LoadResult:
    """Plan one load of `plays` against the stored band, song and broadcast tables."""
    valid = valid_plays(plays)
    # Artists and songs are looked up in many steps, which read this short list instead of all plays.
    named = stored(valid.groupBy("band_name", "song_name").agg(F.min("seq").alias("seq")), "songs")
    added_bands = new_bands(named, band)
    pairs = batch_songs(named, band_keys(band, added_bands))
    added_songs = new_songs(pairs, song)
    keys = song_keys(pairs, song, added_songs)
    claimed = claim_slots(valid, broadcast, winners)
    return LoadResult(
        rejects=invalid_plays(plays),
        new_bands=added_bands,
        new_songs=added_songs,
        keys=keys,
        claimed=claimed,
        links=link_plays(claimed, keys),
    )


def resolve_keys(plays: DataFrame, result: LoadResult) -> DataFrame:
    """Every valid play with its artist id and song id, stored ids first."""
    return valid_plays(plays).join(result.keys, ["band_name", "song_name"]).select(
        "seq", "band_id", "song_id"
    )


def assign_ids(plays: DataFrame) -> DataFrame:
    """Distinct (band_name, song_name) numbered densely from 1 by first appearance."""
    songs = (
        plays.where(F.col("band_name").isNotNull() & F.col("song_name").isNotNull())
        .groupBy("band_name", "song_name")
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("plays"))
    )
    return dense_ids(songs, ["first_seq"], "song_key").select(
        "song_key", "band_name", "song_name", "first_seq", "plays"
    )

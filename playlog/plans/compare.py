"""Comparisons: the report before and after a load, pages against the feed, stations against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.operators.load import valid_plays
from playlog.plans import reports
from playlog.plans.feed import AIRING, SONG, airings, with_zone
from playlog.plans.rankings import ranked
from playlog.sources.store import Store


def added_counts(store: Store, after: int) -> tuple[DataFrame, DataFrame]:
    """What batches above `after` added to plays per song and to songs per artist.

    A play is new if its link, song or artist is. Old links meet new songs only,
    so they are not shuffled where those are few.
    """
    songs = store.song.withColumnRenamed("batch_id", "_song").join(store.band.withColumnRenamed("batch_id", "_band"), "band_id")
    songs = songs.withColumn("_new", F.greatest("_song", "_band") > after)
    new_link = F.col("batch_id") > after
    plays = store.song_broadcast.where(new_link).join(songs, "song_id").select("song_name", "band_name")
    plays = plays.unionByName(store.song_broadcast.where(~new_link).join(songs.where("_new"), "song_id").select("song_name", "band_name"))
    return (
        plays.groupBy("song_name", "band_name").agg(F.count(F.lit(1)).alias("play_count")),
        songs.where("_new").groupBy("band_name").agg(F.count(F.lit(1)).alias("song_count")),
    )


def ranking_changes(old: DataFrame, added: DataFrame, count: str, order: list[Column], limit: int) -> DataFrame:
    """Entries of the old or the new top `limit` with both positions and counts. Null names are values."""
    names = [c for c in old.columns if c != count]
    new = old.unionByName(added).groupBy(*names).agg(F.sum(count).alias(count))
    parts = {
        "old_count": old.withColumnRenamed(count, "value"),
        "new_count": new.withColumnRenamed(count, "value"),
        "old_position": ranked(old, order, limit).withColumnRenamed("rank", "value"),
        "new_position": ranked(new, order, limit).withColumnRenamed("rank", "value"),
    }
    rows = None
    for kind, part in parts.items():
        part = part.select(*names, F.lit(kind).alias("kind"), F.col("value").cast("long"))
        rows = part if rows is None else rows.unionByName(part)
    values = [F.max(F.when(F.col("kind") == kind, F.col("value"))).alias(kind) for kind in parts]
    return rows.groupBy(*names).agg(*values).where("old_position is not null or new_position is not null")


def report_changes(before: Store, after: Store, last_batch: int) -> DataFrame:
    """Entries that came, went or moved in the four rankings of the report.

    `after` is `before` with the batches above `last_batch`, and keeps its batch
    ids. Old counts are taken once and brought up to date by what was added.
    """
    new_plays, new_songs = added_counts(after, last_batch)
    songs, artists = reports.song_play_counts(before), reports.artist_song_counts(before)
    sections = [
        (songs, new_plays, "play_count", reports.song_order(True), 12),
        (songs, new_plays, "play_count", reports.song_order(False), 10),
        (artists, new_songs, "song_count", reports.artist_order(True), 12),
        (artists, new_songs, "song_count", reports.artist_order(False), 10),
    ]
    out = None
    for number, section in enumerate(sections, 1):
        found = ranking_changes(*section)
        title = F.col("song_name") if number <= 2 else F.lit(None).cast("string").alias("song_name")
        found = found.select(
            F.lit(number).alias("section"), title, "band_name", F.col("old_position").cast("int"), F.col("new_position").cast("int"), "old_count", "new_count"
        )
        out = found if out is None else out.unionByName(found)
    return out


def source_agreement(page_plays: DataFrame, feed_plays: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and local day, the airings that pages and feed share and those that only one has.

    A conflict is a minute that both sources fill, but never with the same song.
    The plays of a minute come to one partition, where copies are dropped, songs
    matched and the minute summed up.
    """
    tagged = valid_plays(page_plays).select(*AIRING, F.lit(1).alias("on_pages"), F.lit(0).alias("in_feed"))
    tagged = tagged.unionByName(valid_plays(feed_plays).select(*AIRING, F.lit(0).alias("on_pages"), F.lit(1).alias("in_feed")))
    together = tagged.repartition("station", "broadcast_datetime")
    found = together.groupBy(*AIRING).agg(F.max("on_pages").alias("p"), F.max("in_feed").alias("f"))
    minutes = found.groupBy("station", "broadcast_datetime").agg(
        F.sum(F.col("p") * F.col("f")).alias("in_both"),
        F.sum(F.col("p") * (1 - F.col("f"))).alias("only_pages"),
        F.sum(F.col("f") * (1 - F.col("p"))).alias("only_feed"),
    )
    conflict = (F.col("in_both") == 0) & (F.col("only_pages") > 0) & (F.col("only_feed") > 0)
    day = F.to_date(F.from_utc_timestamp(F.timestamp_seconds("broadcast_datetime"), F.col("tz")))
    return with_zone(minutes, stations).groupBy("station", day.alias("day")).agg(
        *(F.sum(name).alias(name) for name in ("in_both", "only_pages", "only_feed")), F.count(F.when(conflict, 1)).alias("conflict_minutes")
    )


def station_lead(plays: DataFrame, since: int = reports.NEW_SONGS_SINCE) -> DataFrame:
    """Per station: new songs it aired, those it aired first, and how many days it lags on average.

    Songs count if first aired at or after `since` and by two stations or more;
    stations that share the first minute are all first.
    """
    firsts = airings(plays).groupBy(*SONG, "station").agg(F.min("broadcast_datetime").alias("aired"))
    songs = firsts.groupBy(*SONG).agg(F.min("aired").alias("earliest"), F.count(F.lit(1)).alias("stations"))
    lag = F.col("aired") - F.col("earliest")
    return firsts.join(songs.where((F.col("earliest") >= since) & (F.col("stations") >= 2)), SONG).groupBy("station").agg(
        F.count(F.lit(1)).alias("songs"), F.count(F.when(lag == 0, 1)).alias("firsts"), (F.avg(lag) / 86400).alias("mean_lag_days")
    )


STATION_LEAD_SQL = """
WITH firsts AS (
  SELECT station, band_name, song_name, min(broadcast_datetime) AS aired FROM plays
  WHERE band_name IS NOT NULL AND song_name IS NOT NULL AND broadcast_datetime IS NOT NULL GROUP BY ALL),
lags AS (
  SELECT station, aired - min(aired) OVER song AS lag, min(aired) OVER song AS earliest, count(*) OVER song AS stations
  FROM firsts WINDOW song AS (PARTITION BY band_name, song_name))
SELECT station, count(*) AS songs, count(*) FILTER (lag = 0) AS firsts, avg(lag) / 86400 AS mean_lag_days
FROM lags WHERE earliest >= 1706054400 AND stations >= 2 GROUP BY station
"""

"""Reports over the store: plays per song, songs per artist and the rankings.

Song reports count links (one per recorded play) and never read the broadcast
table; artist reports count catalogue songs and never read the play tables.
Ties are broken by name in code point order, nulls first, so every ranking is
reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.plans.rankings import ranked
from playlog.sources.store import Store


def song_plays(store: Store) -> DataFrame:
    """One row per recorded play (link) with the song's title and artist name."""
    return (
        store.song_broadcast.join(store.song, "song_id")
        .join(store.band, "band_id")
        .select("song_id", "broadcast_id", "song_name", "band_name")
    )


def artist_songs(store: Store) -> DataFrame:
    """One row per catalogue song with its artist's name."""
    return store.band.join(store.song, "band_id").select(
        "band_id", "band_name", "song_id", "song_name"
    )


def song_play_counts(store: Store) -> DataFrame:
    """Recorded plays per (song_name, band_name); songs without a link are absent."""
    return song_plays(store).groupBy("song_name", "band_name").agg(
        F.count(F.lit(1)).alias("play_count")
    )


def artist_song_counts(store: Store) -> DataFrame:
    """Catalogue songs per artist name, played or not."""
    return artist_songs(store).groupBy("band_name").agg(F.count(F.lit(1)).alias("song_count"))


def artist_play_counts(store: Store) -> DataFrame:
    """Recorded plays per artist name and how many of its songs were played."""
    return song_plays(store).groupBy("band_name").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("song_id").alias("played_songs")
    )


def song_order(most: bool):
    """Plays descending (or ascending), then title and artist in code point order, nulls first."""
    count = F.col("play_count").desc() if most else F.col("play_count").asc()
    return [count, F.col("song_name").asc_nulls_first(), F.col("band_name").asc_nulls_first()]


def artist_order(most: bool):
    """Songs descending (or ascending), then artist name in code point order, nulls first."""
    count = F.col("song_count").desc() if most else F.col("song_count").asc()
    return [count, F.col("band_name").asc_nulls_first()]


def most_common_songs(store: Store, limit: int = 12) -> DataFrame:
    return ranked(song_play_counts(store), song_order(True), limit).select(
        "rank", "song_name", "band_name", "play_count"
    )


def least_common_songs(store: Store, limit: int = 10) -> DataFrame:
    return ranked(song_play_counts(store), song_order(False), limit).select(
        "rank", "song_name", "band_name", "play_count"
    )


def most_common_artists(store: Store, limit: int = 12) -> DataFrame:
    return ranked(artist_song_counts(store), artist_order(True), limit).select(
        "rank", "band_name", "song_count"
    )


def least_common_artists(store: Store, limit: int = 10) -> DataFrame:
    return ranked(artist_song_counts(store), artist_order(False), limit).select(
        "rank", "band_name", "song_count"
    )


def _printable(name: str):
    return F.coalesce(F.col(name), F.lit("None"))


def song_line(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("rank").alias("position"),
        F.format_string('\tSong "%s" by "%s" played %d', _printable("song_name"), _printable("band_name"), F.col("play_count")).alias("line"),
    )


def artist_line(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("rank").alias("position"),
        F.format_string('\tArtist "%s" songs %d', _printable("band_name"), F.col("song_count")).alias("line"),
    )


def results_report(store: Store) -> DataFrame:
    """The four rankings as printed text lines, in sections 1 to 4."""
    sections = [
        song_line(most_common_songs(store)),
        song_line(least_common_songs(store)),
        artist_line(most_common_artists(store)),
        artist_line(least_common_artists(store)),
    ]
    out = None
    for number, lines in enumerate(sections, start=1):
        lines = lines.select(F.lit(number).alias("section"), F.col("position").cast("int"), "line")
        out = lines if out is None else out.unionByName(lines)
    return out


# 2024-01-24 00:00 UTC, the default cutoff for songs counted as new.
NEW_SONGS_SINCE = 1706054400


def new_songs(store: Store, since: int = NEW_SONGS_SINCE) -> DataFrame:
    """Songs whose first recorded play is at or after `since` (Unix seconds)."""
    plays = song_plays(store).join(store.broadcast, "broadcast_id")
    return (
        plays.groupBy("song_name", "band_name")
        .agg(
            F.min("broadcast_datetime").alias("first_played"),
            F.count(F.lit(1)).alias("play_count"),
            F.countDistinct("station").alias("stations"),
        )
        .where(F.col("first_played") >= F.lit(since))
    )


SONG_PLAYS_SQL = """
SELECT sb.song_id, sb.broadcast_id, s.song_name, b.band_name
FROM song_broadcast sb JOIN song s ON s.song_id = sb.song_id JOIN band b ON b.band_id = s.band_id
"""

ARTIST_SONGS_SQL = """
SELECT b.band_id, b.band_name, s.song_id, s.song_name
FROM band b JOIN song s ON s.band_id = b.band_id
"""

SONG_PLAY_COUNTS_SQL = f"""
SELECT song_name, band_name, count(*) AS play_count FROM ({SONG_PLAYS_SQL}) GROUP BY song_name, band_name
"""

ARTIST_SONG_COUNTS_SQL = f"""
SELECT band_name, count(*) AS song_count FROM ({ARTIST_SONGS_SQL}) GROUP BY band_name
"""

ARTIST_PLAY_COUNTS_SQL = f"""
SELECT band_name, count(*) AS plays, count(DISTINCT song_id) AS played_songs
FROM ({SONG_PLAYS_SQL}) GROUP BY band_name
"""


def _ranking_sql(source: str, columns: str, order: str, limit: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {columns}
FROM ({source}) ORDER BY rank LIMIT {limit}
"""


MOST_COMMON_SONGS_SQL = _ranking_sql(
    SONG_PLAY_COUNTS_SQL, "song_name, band_name, play_count",
    "play_count DESC, song_name ASC NULLS FIRST, band_name ASC NULLS FIRST", 12)
LEAST_COMMON_SONGS_SQL = _ranking_sql(
    SONG_PLAY_COUNTS_SQL, "song_name, band_name, play_count",
    "play_count ASC, song_name ASC NULLS FIRST, band_name ASC NULLS FIRST", 10)
MOST_COMMON_ARTISTS_SQL = _ranking_sql(
    ARTIST_SONG_COUNTS_SQL, "band_name, song_count",
    "song_count DESC, band_name ASC NULLS FIRST", 12)
LEAST_COMMON_ARTISTS_SQL = _ranking_sql(
    ARTIST_SONG_COUNTS_SQL, "band_name, song_count",
    "song_count ASC, band_name ASC NULLS FIRST", 10)

RESULTS_REPORT_SQL = f"""
SELECT 1 AS section, rank AS position,
       concat(chr(9), 'Song "', coalesce(song_name, 'None'), '" by "', coalesce(band_name, 'None'), '" played ', play_count) AS line
FROM ({MOST_COMMON_SONGS_SQL})
UNION ALL
SELECT 2, rank, concat(chr(9), 'Song "', coalesce(song_name, 'None'), '" by "', coalesce(band_name, 'None'), '" played ', play_count)
FROM ({LEAST_COMMON_SONGS_SQL})
UNION ALL
SELECT 3, rank, concat(chr(9), 'Artist "', coalesce(band_name, 'None'), '" songs ', song_count)
FROM ({MOST_COMMON_ARTISTS_SQL})
UNION ALL
SELECT 4, rank, concat(chr(9), 'Artist "', coalesce(band_name, 'None'), '" songs ', song_count)
FROM ({LEAST_COMMON_ARTISTS_SQL})
"""

NEW_SONGS_SQL = f"""
SELECT p.song_name, p.band_name, min(br.broadcast_datetime) AS first_played,
       count(*) AS play_count, count(DISTINCT br.station) AS stations
FROM ({SONG_PLAYS_SQL}) p JOIN broadcast br ON br.broadcast_id = p.broadcast_id
GROUP BY p.song_name, p.band_name
HAVING min(br.broadcast_datetime) >= {NEW_SONGS_SINCE}
"""

# An ad hoc query over the four store tables opened as SQL views.
STORE_OVERVIEW_SQL = """
SELECT 'band' AS table_name, count(*) AS rows FROM band
UNION ALL SELECT 'song', count(*) FROM song
UNION ALL SELECT 'broadcast', count(*) FROM broadcast
UNION ALL SELECT 'song_broadcast', count(*) FROM song_broadcast
"""

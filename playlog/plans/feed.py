"""Analyses of the play feed: charts, profiles, lifespans, gaps and feed quality.

An airing is a distinct (station, broadcast_datetime, band_name, song_name)
among valid plays: a replayed row counts once, two songs in one minute are two
airings. Names compare exactly. Aggregations are partial before their
shuffle; per-station and per-song sequences use the bucketed windows of
`operators.sequence`, so no station's or song's whole history sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.load import valid_plays
from playlog.operators.sequence import day_bucket, exact_median, previous_in_group, running_max, seq_bucket

SONG = ["band_name", "song_name"]
AIRING = ["station", "broadcast_datetime", "band_name", "song_name"]


def airings(plays: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Distinct airings, with any further columns of `near`.

    Those alike in the `near` columns come to one partition, so whatever is then
    grouped by them, or by more, needs no second shuffle of all airings.
    """
    rows = valid_plays(plays).select(*dict.fromkeys([*AIRING, *near]))
    return (rows.repartition(*near) if near else rows).distinct()


def _song_rank_order():
    return [F.col("airings").desc(), F.col("song_name").asc(), F.col("band_name").asc()]


def station_top_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """Each station's `k` most aired songs."""
    counts = airings(plays).groupBy("station", *SONG).agg(F.count(F.lit(1)).alias("airings"))
    rank = F.row_number().over(Window.partitionBy("station").orderBy(*_song_rank_order()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "station", F.col("rank").cast("int"), *SONG, "airings"
    )


def week_start(seconds: str = "broadcast_datetime"):
    """The Monday (UTC) on or before a Unix time."""
    return F.to_date(F.date_trunc("week", F.timestamp_seconds(F.col(seconds))))


def weekly_chart(plays: DataFrame, size: int = 20) -> DataFrame:
    """Top songs of each week across all stations, with the song's rank the week before."""
    counts = (
        airings(plays.withColumn("week_start", week_start()), ["week_start", *SONG])
        .groupBy("week_start", *SONG)
        .agg(F.count(F.lit(1)).alias("airings"))
    )
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(*_song_rank_order()))
    chart = counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= size)
    # The charts are short; joined with themselves they would be made twice.
    before = F.lag(F.struct("week_start", "rank")).over(Window.partitionBy(*SONG).orderBy("week_start"))
    return chart.withColumn("_before", before).select(
        "week_start", "rank", *SONG, "airings",
        F.when(F.date_add("_before.week_start", 7) == F.col("week_start"), F.col("_before.rank")).alias("prev_rank"),
    )


def with_zone(df: DataFrame, stations: DataFrame) -> DataFrame:
    zones = stations.select("station", F.col("tz").alias("_tz"))
    return df.join(zones, "station", "left").withColumn(
        "tz", F.coalesce("_tz", F.lit("UTC"))
    ).drop("_tz")


def _local(seconds: str = "broadcast_datetime"):
    return F.from_utc_timestamp(F.timestamp_seconds(F.col(seconds)), F.col("tz"))


def hourly_play_profile(plays: DataFrame, stations: DataFrame) -> DataFrame:
    """Airings, songs and minutes per station and local hour of the day."""
    local = with_zone(airings(plays), stations).withColumn("hour", F.hour(_local()))
    return local.groupBy("station", "hour").agg(
        F.count(F.lit(1)).alias("airings"),
        F.countDistinct(*SONG).alias("songs"),
        F.countDistinct("broadcast_datetime").alias("minutes"),
    )


def station_day_summary(plays: DataFrame, stations: DataFrame) -> DataFrame:
    """A daily log per station in its local days.

    A day has few minutes, so its distinct values are collected; several distinct
    counts would shuffle each airing once for every one of them.
    """
    local = with_zone(valid_plays(plays), stations).withColumn("day", F.to_date(_local()))

    def distinct(value):
        return F.size(F.collect_set(value)).cast("long")

    return airings(local, ["station", "day"]).groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("airings"),
        distinct("broadcast_datetime").alias("minutes"),
        distinct(F.struct(*SONG)).alias("songs"),
        distinct("band_name").alias("artists"),
        F.min("broadcast_datetime").alias("first_minute"),
        F.max("broadcast_datetime").alias("last_minute"),
    )


def song_lifespan(plays: DataFrame) -> DataFrame:
    """First and last airing, airings and stations of every song in the feed."""
    return airings(plays).groupBy(*SONG).agg(
        F.min("broadcast_datetime").alias("first_aired"),
        F.max("broadcast_datetime").alias("last_aired"),
        F.count(F.lit(1)).alias("airings"),
        F.countDistinct("station").alias("stations"),
    )


def station_exclusives(plays: DataFrame) -> DataFrame:
    """Songs aired by exactly one station, with that station's airings of them."""
    per_station = airings(plays).groupBy(*SONG, "station").agg(F.count(F.lit(1)).alias("airings"))
    single = per_station.groupBy(*SONG).agg(
        F.count(F.lit(1)).alias("_stations"),
        F.first("station").alias("station"),
        F.sum("airings").alias("airings"),
    )
    return single.where(F.col("_stations") == 1).select(*SONG, "station", "airings")


def daily_song_plays(plays: DataFrame) -> DataFrame:
    """Daily airings per song and the total over that day and the six before."""
    daily = (
        airings(plays)
        .withColumn("day", F.to_date(F.timestamp_seconds("broadcast_datetime")))
        .groupBy("day", *SONG)
        .agg(F.count(F.lit(1)).alias("airings"))
        .withColumn("_day", F.unix_date("day"))
    )
    trailing = Window.partitionBy(*SONG).orderBy("_day").rangeBetween(-6, 0)
    return daily.withColumn("week_total", F.sum("airings").over(trailing)).select(
        "day", *SONG, "airings", "week_total"
    )


def feed_health(plays: DataFrame) -> DataFrame:
    """Per station: rows, invalid rows, airings, repeats, conflicting minutes and late rows."""
    valid = valid_plays(plays)
    counts = plays.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(
            (F.col("band_name").isNull() | F.col("song_name").isNull() | F.col("broadcast_datetime").isNull()).cast("long")
        ).alias("invalid"),
    )
    aired = airings(plays).groupBy("station").agg(F.count(F.lit(1)).alias("airings"))
    conflicts = (
        valid.groupBy("station", "broadcast_datetime")
        .agg(F.countDistinct(*SONG).alias("_songs"))
        .where(F.col("_songs") >= 2)
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("conflict_minutes"))
    )
    bucket = seq_bucket(valid)
    latest = running_max(
        valid.select("station", "seq", "broadcast_datetime"),
        ["station"], "seq", F.col("broadcast_datetime"), bucket, "_latest_before", include_current=False,
    )
    late = latest.groupBy("station").agg(
        F.sum((F.col("broadcast_datetime") < F.col("_latest_before")).cast("long")).alias("late")
    )
    return (
        counts.join(aired, "station", "left")
        .join(conflicts, "station", "left")
        .join(late, "station", "left")
        .select(
            "station",
            "rows",
            F.coalesce("invalid", F.lit(0)).alias("invalid"),
            F.coalesce("airings", F.lit(0)).alias("airings"),
            (F.col("rows") - F.coalesce("invalid", F.lit(0)) - F.coalesce("airings", F.lit(0))).alias("repeats"),
            F.coalesce("conflict_minutes", F.lit(0)).alias("conflict_minutes"),
            F.coalesce("late", F.lit(0)).alias("late"),
        )
    )


def airtime_gaps(plays: DataFrame, threshold: int = 30) -> DataFrame:
    """Stretches longer than `threshold` minutes with no airing on a station."""
    minutes = valid_plays(plays).select("station", "broadcast_datetime").distinct()
    paired = previous_in_group(
        minutes, ["station"], F.col("broadcast_datetime"), day_bucket("broadcast_datetime"), "gap_start"
    )
    return paired.where(
        F.col("gap_start").isNotNull() & (F.col("broadcast_datetime") - F.col("gap_start") > threshold * 60)
    ).select(
        "station",
        "gap_start",
        F.col("broadcast_datetime").alias("gap_end"),
        ((F.col("broadcast_datetime") - F.col("gap_start")) / 60).cast("long").alias("minutes"),
    )


def _song_times(plays: DataFrame) -> DataFrame:
    """Distinct airing times per (station, band_name, song_name) with the previous one.

    A station airs a song once a minute at most, so its times fit into one task.
    Copies of an airing are told by the time before them, which is their own: the
    sort brings them together, and no table of all airings is held beside it.
    """
    before = F.lag("broadcast_datetime").over(Window.partitionBy("station", *SONG).orderBy("broadcast_datetime"))
    timed = valid_plays(plays).select(*AIRING).withColumn("prev_time", before)
    return timed.where(F.col("prev_time").isNull() | (F.col("prev_time") < F.col("broadcast_datetime")))


def back_to_back_repeats(plays: DataFrame, window: int = 60) -> DataFrame:
    """Consecutive airings of the same song on a station at most `window` minutes apart."""
    paired = _song_times(plays)
    return paired.where(
        F.col("prev_time").isNotNull() & (F.col("broadcast_datetime") - F.col("prev_time") <= window * 60)
    ).select(
        "station", *SONG, F.col("prev_time").alias("first_time"), F.col("broadcast_datetime").alias("second_time")
    )


def repeat_interval(plays: DataFrame) -> DataFrame:
    """Per station and song: distinct airings, median and smallest gap between them, in minutes."""
    paired = _song_times(plays)
    keys = ["station", *SONG]
    gaps = paired.where(F.col("prev_time").isNotNull()).select(
        *keys, ((F.col("broadcast_datetime") - F.col("prev_time")) / 60).cast("long").alias("gap")
    )
    stats = gaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("_gaps"), F.min("gap").alias("min_gap"))
    return stats.join(exact_median(gaps, keys, "gap"), keys).select(
        *keys,
        (F.col("_gaps") + 1).alias("airings"),
        F.col("median").cast("double").alias("median_gap"),
        "min_gap",
    )


def station_sessions(plays: DataFrame, gap: int = 30) -> DataFrame:
    """Maximal on-air runs per station whose consecutive minutes are at most `gap` minutes apart."""
    minutes = valid_plays(plays).select("station", "broadcast_datetime").distinct()
    bucket = day_bucket("broadcast_datetime")
    paired = previous_in_group(minutes, ["station"], F.col("broadcast_datetime"), bucket, "_prev")
    starts = F.when(
        F.col("_prev").isNull() | (F.col("broadcast_datetime") - F.col("_prev") > gap * 60),
        F.col("broadcast_datetime"),
    )
    marked = running_max(
        paired.withColumn("_start", starts).drop("_prev"),
        ["station"], "broadcast_datetime", F.col("_start"), bucket, "session_start", include_current=True,
    )
    aired = airings(plays).groupBy("station", "broadcast_datetime").agg(F.count(F.lit(1)).alias("_airings"))
    return (
        marked.join(aired, ["station", "broadcast_datetime"])
        .groupBy("station", "session_start")
        .agg(F.max("broadcast_datetime").alias("session_end"), F.sum("_airings").alias("airings"))
    )


def new_songs_by_week(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Songs and artists first aired in each week, and new songs missing from the store.

    `catalogue` holds the stored (band_name, song_name) pairs.
    """
    valid = valid_plays(plays)
    weeks = valid.select(week_start().alias("week_start")).distinct()
    first_song = valid.groupBy(*SONG).agg(F.min("broadcast_datetime").alias("_first"))
    first_song = first_song.join(
        catalogue.select(*SONG).distinct().withColumn("_stored", F.lit(True)), SONG, "left"
    )
    songs = first_song.groupBy(week_start("_first").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_songs"),
        F.sum(F.col("_stored").isNull().cast("long")).alias("uncatalogued"),
    )
    artists = (
        valid.groupBy("band_name")
        .agg(F.min("broadcast_datetime").alias("_first"))
        .groupBy(week_start("_first").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_artists"))
    )
    return weeks.join(songs, "week_start", "left").join(artists, "week_start", "left").select(
        "week_start",
        F.coalesce("new_songs", F.lit(0)).alias("new_songs"),
        F.coalesce("new_artists", F.lit(0)).alias("new_artists"),
        F.coalesce("uncatalogued", F.lit(0)).alias("uncatalogued"),
    )


def normal_name(name):
    """Lower case (Unicode default mapping), trimmed, inner whitespace runs as one space."""
    trimmed = F.regexp_replace(F.lower(name), r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")
    return F.regexp_replace(trimmed, r"(?U)[\s\x1c-\x1f]+", " ")


def name_variants(band: DataFrame, plays: DataFrame) -> DataFrame:
    """Artist names that only differ in case or spacing, with their plays."""
    stored = band.select("band_name").where(F.col("band_name").isNotNull()).distinct()
    played = plays.where(F.col("band_name").isNotNull()).groupBy("band_name").agg(F.count(F.lit(1)).alias("_plays"))
    names = stored.join(played, "band_name", "full_outer").withColumn("norm_name", normal_name(F.col("band_name")))
    groups = names.groupBy("norm_name").agg(
        F.array_sort(F.collect_set("band_name")).alias("variants"),
        F.coalesce(F.sum("_plays"), F.lit(0)).alias("plays"),
    )
    return groups.where(F.size("variants") >= 2)


def sample_plays(plays: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability `fraction`; the same seed keeps the same rows.

    The draw is a hash of the row's seq and the seed, so it depends neither on
    partitioning nor on the order rows are read in.
    """
    draw = F.xxhash64(F.col("seq"), F.lit(seed))
    threshold = int(fraction * (1 << 63))
    keep = F.when(draw >= 0, draw).otherwise(-(draw + 1)) < F.lit(threshold)
    return plays.where(keep)


AIRINGS_CTE = """
WITH valid AS (
  SELECT * FROM plays WHERE band_name IS NOT NULL AND song_name IS NOT NULL AND broadcast_datetime IS NOT NULL),
airings AS (SELECT DISTINCT station, broadcast_datetime, band_name, song_name FROM valid)
"""

STATION_TOP_SONGS_SQL = AIRINGS_CTE + """,
counts AS (SELECT station, band_name, song_name, count(*) AS airings FROM airings GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY airings DESC, song_name, band_name) AS rank FROM counts)
SELECT station, CAST(rank AS INTEGER) AS rank, band_name, song_name, airings FROM ranked WHERE rank <= 10
"""

WEEKLY_CHART_SQL = AIRINGS_CTE + """,
counts AS (
  SELECT CAST(date_trunc('week', to_timestamp(broadcast_datetime)) AS DATE) AS week_start,
         band_name, song_name, count(*) AS airings
  FROM airings GROUP BY ALL),
chart AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY airings DESC, song_name, band_name) AS INTEGER) AS rank
    FROM counts) WHERE rank <= 20)
SELECT c.week_start, c.rank, c.band_name, c.song_name, c.airings, p.rank AS prev_rank
FROM chart c LEFT JOIN chart p
  ON p.week_start = c.week_start - INTERVAL 7 DAYS AND p.band_name = c.band_name AND p.song_name = c.song_name
"""

HOURLY_PLAY_PROFILE_SQL = AIRINGS_CTE + """
SELECT a.station, CAST(hour(timezone(coalesce(s.tz, 'UTC'), to_timestamp(a.broadcast_datetime))) AS INTEGER) AS hour,
       count(*) AS airings, count(DISTINCT (a.band_name, a.song_name)) AS songs,
       count(DISTINCT a.broadcast_datetime) AS minutes
FROM airings a LEFT JOIN stations s ON s.station = a.station
GROUP BY ALL
"""

STATION_DAY_SUMMARY_SQL = AIRINGS_CTE + """
SELECT a.station, CAST(timezone(coalesce(s.tz, 'UTC'), to_timestamp(a.broadcast_datetime)) AS DATE) AS day,
       count(*) AS airings, count(DISTINCT a.broadcast_datetime) AS minutes,
       count(DISTINCT (a.band_name, a.song_name)) AS songs, count(DISTINCT a.band_name) AS artists,
       min(a.broadcast_datetime) AS first_minute, max(a.broadcast_datetime) AS last_minute
FROM airings a LEFT JOIN stations s ON s.station = a.station
GROUP BY ALL
"""

SONG_LIFESPAN_SQL = AIRINGS_CTE + """
SELECT band_name, song_name, min(broadcast_datetime) AS first_aired, max(broadcast_datetime) AS last_aired,
       count(*) AS airings, count(DISTINCT station) AS stations
FROM airings GROUP BY ALL
"""

STATION_EXCLUSIVES_SQL = AIRINGS_CTE + """
SELECT band_name, song_name, min(station) AS station, count(*) AS airings
FROM airings GROUP BY band_name, song_name HAVING count(DISTINCT station) = 1
"""

DAILY_SONG_PLAYS_SQL = AIRINGS_CTE + """,
daily AS (
  SELECT CAST(to_timestamp(broadcast_datetime) AS DATE) AS day, band_name, song_name, count(*) AS airings
  FROM airings GROUP BY ALL)
SELECT day, band_name, song_name, airings,
       sum(airings) OVER (PARTITION BY band_name, song_name ORDER BY day
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week_total
FROM daily
"""

FEED_HEALTH_SQL = AIRINGS_CTE + """,
late AS (
  SELECT station, count(*) AS late FROM (
    SELECT station, broadcast_datetime,
           max(broadcast_datetime) OVER (PARTITION BY station ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM valid) WHERE broadcast_datetime < latest GROUP BY station),
conflicts AS (
  SELECT station, count(*) AS conflict_minutes FROM (
    SELECT station, broadcast_datetime FROM valid GROUP BY ALL HAVING count(DISTINCT (band_name, song_name)) >= 2)
  GROUP BY station),
aired AS (SELECT station, count(*) AS airings FROM airings GROUP BY station),
counts AS (
  SELECT station, count(*) AS rows,
         count(*) FILTER (WHERE band_name IS NULL OR song_name IS NULL OR broadcast_datetime IS NULL) AS invalid
  FROM plays GROUP BY station)
SELECT c.station, c.rows, c.invalid, coalesce(a.airings, 0) AS airings,
       c.rows - c.invalid - coalesce(a.airings, 0) AS repeats,
       coalesce(f.conflict_minutes, 0) AS conflict_minutes, coalesce(l.late, 0) AS late
FROM counts c LEFT JOIN aired a USING (station) LEFT JOIN conflicts f USING (station) LEFT JOIN late l USING (station)
"""

AIRTIME_GAPS_SQL = AIRINGS_CTE + """
SELECT station, gap_start, gap_end, (gap_end - gap_start) // 60 AS minutes FROM (
  SELECT station, lag(broadcast_datetime) OVER (PARTITION BY station ORDER BY broadcast_datetime) AS gap_start,
         broadcast_datetime AS gap_end
  FROM (SELECT DISTINCT station, broadcast_datetime FROM valid))
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 30 * 60
"""

SONG_TIMES_CTE = AIRINGS_CTE + """,
times AS (
  SELECT station, band_name, song_name, broadcast_datetime,
         lag(broadcast_datetime) OVER (PARTITION BY station, band_name, song_name ORDER BY broadcast_datetime) AS prev_time
  FROM (SELECT DISTINCT station, band_name, song_name, broadcast_datetime FROM valid))
"""

BACK_TO_BACK_REPEATS_SQL = SONG_TIMES_CTE + """
SELECT station, band_name, song_name, prev_time AS first_time, broadcast_datetime AS second_time
FROM times WHERE prev_time IS NOT NULL AND broadcast_datetime - prev_time <= 60 * 60
"""

REPEAT_INTERVAL_SQL = SONG_TIMES_CTE + """
SELECT station, band_name, song_name, count(*) + 1 AS airings,
       CAST(median((broadcast_datetime - prev_time) // 60) AS DOUBLE) AS median_gap,
       min((broadcast_datetime - prev_time) // 60) AS min_gap
FROM times WHERE prev_time IS NOT NULL GROUP BY ALL
"""

STATION_SESSIONS_SQL = AIRINGS_CTE + """,
minutes AS (
  SELECT station, broadcast_datetime,
         CASE WHEN lag(broadcast_datetime) OVER w IS NULL OR broadcast_datetime - lag(broadcast_datetime) OVER w > 30 * 60
              THEN 1 ELSE 0 END AS starts
  FROM (SELECT DISTINCT station, broadcast_datetime FROM valid)
  WINDOW w AS (PARTITION BY station ORDER BY broadcast_datetime)),
numbered AS (
  SELECT station, broadcast_datetime,
         sum(starts) OVER (PARTITION BY station ORDER BY broadcast_datetime) AS session FROM minutes),
per_minute AS (SELECT station, broadcast_datetime, count(*) AS airings FROM airings GROUP BY ALL)
SELECT n.station, min(n.broadcast_datetime) AS session_start, max(n.broadcast_datetime) AS session_end,
       sum(p.airings) AS airings
FROM numbered n JOIN per_minute p USING (station, broadcast_datetime)
GROUP BY n.station, n.session
"""

NEW_SONGS_BY_WEEK_SQL = AIRINGS_CTE + """,
catalogue AS (SELECT DISTINCT b.band_name, s.song_name FROM band b JOIN song s ON s.band_id = b.band_id),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', to_timestamp(broadcast_datetime)) AS DATE) AS week_start FROM valid),
songs AS (
  SELECT CAST(date_trunc('week', to_timestamp(first)) AS DATE) AS week_start, count(*) AS new_songs,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM catalogue c WHERE c.band_name = f.band_name AND c.song_name = f.song_name)) AS uncatalogued
  FROM (SELECT band_name, song_name, min(broadcast_datetime) AS first FROM valid GROUP BY ALL) f GROUP BY 1),
artists AS (
  SELECT CAST(date_trunc('week', to_timestamp(first)) AS DATE) AS week_start, count(*) AS new_artists
  FROM (SELECT band_name, min(broadcast_datetime) AS first FROM valid GROUP BY ALL) GROUP BY 1)
SELECT w.week_start, coalesce(s.new_songs, 0) AS new_songs, coalesce(a.new_artists, 0) AS new_artists,
       coalesce(s.uncatalogued, 0) AS uncatalogued
FROM weeks w LEFT JOIN songs s USING (week_start) LEFT JOIN artists a USING (week_start)
"""

NAME_VARIANTS_SQL = r"""
WITH names AS (
  SELECT band_name FROM band WHERE band_name IS NOT NULL
  UNION SELECT band_name FROM plays WHERE band_name IS NOT NULL),
played AS (SELECT band_name, count(*) AS plays FROM plays WHERE band_name IS NOT NULL GROUP BY ALL),
normal AS (
  SELECT n.band_name, coalesce(p.plays, 0) AS plays,
         regexp_replace(
           regexp_replace(lower(n.band_name), '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'),
           '[\s\p{Z}\x{85}\x{1c}-\x{1f}]+', ' ', 'g') AS norm_name
  FROM names n LEFT JOIN played p USING (band_name))
SELECT norm_name, list_sort(list(band_name)) AS variants, sum(plays) AS plays
FROM normal GROUP BY norm_name HAVING count(*) >= 2
"""

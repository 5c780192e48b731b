"""Fixed schemas of every table the jobs read or write.

Tables are always read with these schemas so that no job depends on schema
inference, and so that an empty or missing folder still yields a typed,
empty DataFrame.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


STATIONS = _struct(
    ("station", StringType()),
    ("playlist_url", StringType()),
    ("tz", StringType()),
    ("active_from", DateType()),
    ("active_to", DateType()),
)

PLAYLIST_PAGES = _struct(
    ("page_id", LongType()),
    ("station", StringType()),
    ("url", StringType()),
    ("day_offset", IntegerType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

PLAYS = _struct(
    ("station", StringType()),
    ("seq", LongType()),
    ("band_name", StringType()),
    ("song_name", StringType()),
    ("broadcast_datetime", LongType()),
)

BAND = _struct(("band_id", LongType()), ("band_name", StringType()))

SONG = _struct(
    ("song_id", LongType()),
    ("song_name", StringType()),
    ("band_id", LongType()),
)

BROADCAST = _struct(
    ("broadcast_id", LongType()),
    ("station", StringType()),
    ("broadcast_datetime", LongType()),
)

SONG_BROADCAST = _struct(("song_id", LongType()), ("broadcast_id", LongType()))

HEARD = _struct(
    ("listener_id", LongType()),
    ("band_name", StringType()),
    ("song_name", StringType()),
    ("heard_at", TimestampType()),
)

SEQ_FROM_PAGES = StructType(
    [
        StructField("fetched_at", TimestampType(), True),
        StructField("day_offset", IntegerType(), True),
        StructField("url", StringType(), True),
        StructField("page_id", LongType(), True),
        StructField("row_pos", IntegerType(), True),
    ]
)

TABLES = {
    "stations": STATIONS,
    "playlist_pages": PLAYLIST_PAGES,
    "plays": PLAYS,
    "band": BAND,
    "song": SONG,
    "broadcast": BROADCAST,
    "song_broadcast": SONG_BROADCAST,
    "heard": HEARD,
}

# The four tables of the play store, in the order they are created and reported.
STORE_TABLES = ("band", "song", "broadcast", "song_broadcast")

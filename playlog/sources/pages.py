"""Saved playlist pages: the archive table, saved HTML files, and page selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import schemas
from playlog.operators.extract import url_offset

# The default end of a weekly run's window: Sunday 2024-12-29, just before midnight UTC.
DEFAULT_AS_OF = dt.datetime(2024, 12, 29, 23, 59, 59, tzinfo=dt.timezone.utc)
# A weekly run fetches today's page and those of the five days before it.
DEFAULT_DAYS = 6


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per saved page with the day offset read from its address and its size."""
    return pages.select(
        "page_id",
        "station",
        "url",
        url_offset(F.col("url")).alias("url_offset"),
        "fetched_at",
        F.length("html").cast("int").alias("html_chars"),
    )


def read_page_files(spark: SparkSession, folder: str, listing: DataFrame) -> DataFrame:
    """Pages saved as single HTML files under `folder`, each read whole.

    `listing` names the files that are expected: `file`, the full path as Spark
    reports it, and the columns of a page but for `html`. A file that is missing
    has null `html`; files that are not listed are left out.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    found = files.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("html"))
    return listing.join(found, "file", "left").select(*schemas.PLAYLIST_PAGES.fieldNames())


def lookback_pages(pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Pages a weekly run ending at `as_of` loads: fetched in the 7 days up to it,
    at most `days - 1` days back."""
    if days <= 0:
        return pages.where(F.lit(False))
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr("INTERVAL 7 DAYS")
    return pages.where(
        (F.col("fetched_at") > start)
        & (F.col("fetched_at") <= end)
        & (url_offset(F.col("url")) < F.lit(days))
    )


def listed_day(pages_with_zone: DataFrame) -> DataFrame:
    """Add `day`: the local fetch date in the station's zone minus the day offset."""
    local = F.to_date(F.from_utc_timestamp(F.col("fetched_at"), F.col("tz")))
    return pages_with_zone.withColumn("day", F.date_sub(local, F.col("day_offset")))


def page_coverage(
    stations: DataFrame,
    pages: DataFrame,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Station days in [start, end] within a station's active span with no saved page.

    Each station expands to its own wanted days (a generator, no cross join);
    covered days are anti-joined away.
    """
    first = F.greatest(F.lit(start), F.col("active_from"))
    last = F.least(F.lit(end), F.coalesce(F.col("active_to"), F.lit(end)))
    wanted = stations.where(first <= last).select(
        "station", F.explode(F.sequence(first, last)).alias("day")
    )
    zones = stations.select("station", "tz")
    covered = listed_day(pages.select("station", "fetched_at", "day_offset").join(F.broadcast(zones), "station")).select(
        "station", "day"
    )
    return wanted.join(covered, ["station", "day"], "left_anti")


SCAN_PAGES_SQL = """
SELECT page_id, station, url,
       CAST(coalesce(nullif(regexp_extract(url, '([0-9]+)$', 1), ''), '0') AS INTEGER) AS url_offset,
       fetched_at, CAST(length(html) AS INTEGER) AS html_chars
FROM playlist_pages
"""

LOOKBACK_PAGES_SQL = """
SELECT page_id, station, url_offset, fetched_at FROM (
  SELECT page_id, station, fetched_at,
         CAST(coalesce(nullif(regexp_extract(url, '([0-9]+)$', 1), ''), '0') AS INTEGER) AS url_offset
  FROM playlist_pages)
WHERE fetched_at > TIMESTAMPTZ '2024-12-29 23:59:59+00' - INTERVAL 7 DAYS
  AND fetched_at <= TIMESTAMPTZ '2024-12-29 23:59:59+00'
  AND url_offset < 6
"""

PAGE_COVERAGE_SQL = """
WITH wanted AS (
  SELECT station, CAST(unnest(generate_series(
           CAST(greatest(DATE '2024-01-01', active_from) AS TIMESTAMP),
           CAST(least(DATE '2024-12-31', coalesce(active_to, DATE '2024-12-31')) AS TIMESTAMP),
           INTERVAL 1 DAY)) AS DATE) AS day
  FROM stations
  WHERE greatest(DATE '2024-01-01', active_from) <= least(DATE '2024-12-31', coalesce(active_to, DATE '2024-12-31'))),
covered AS (
  SELECT p.station, CAST(timezone(s.tz, p.fetched_at) AS DATE) - p.day_offset AS day
  FROM playlist_pages p JOIN stations s ON s.station = p.station)
SELECT w.station, w.day FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.station = w.station AND c.day = w.day)
"""

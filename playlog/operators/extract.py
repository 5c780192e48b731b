"""From saved playlist pages to plays and quarantined rejects.

Each page is read on its own: the date header, the first schedule table and
its rows. Pages are not shuffled; the only join is with the short station list.
Every schedule row ends either as a
play or as a reject with the first reason that applies:

page level  no_date_header, bad_date_header, no_schedule, unsupported_markup
row level   missing_cell, no_separator, bad_clock, bad_timestamp

A rejected page yields neither plays nor row-level rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.html import (
    SPAN,
    all_matches,
    element_text,
    elements,
    first,
    first_table,
    strip_noise,
    strip_text,
    table_rows,
    untrimmed_text,
)
from playlog.functions.text import LIVE, clock_parts, has_separator, header_day_month, local_epoch, track_parts

PAGE_REASONS = ("no_date_header", "bad_date_header", "no_schedule", "unsupported_markup")
ROW_REASONS = ("missing_cell", "no_separator", "bad_clock", "bad_timestamp")

URL_DIGITS = r"([0-9]+)$"


def url_offset(url: Column) -> Column:
    """Days back from the digits ending the address, 0 when it ends otherwise."""
    digits = F.regexp_extract(url, URL_DIGITS, 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))


def with_station_zone(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each page's station zone, UTC for stations not in the list."""
    zones = stations.select("station", F.col("tz").alias("_tz"))
    return pages.join(zones, "station", "left").withColumn(
        "tz", F.coalesce(F.col("_tz"), F.lit("UTC"))
    ).drop("_tz")


PAGE_COLUMNS = ["page_id", "station", "url", "day_offset", "fetched_at", "tz"]


def page_frame(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per page with its header, date, schedule count, first schedule and page reason.

    The raw document is dropped as soon as the date list and the schedule
    tables are cut out of it, so later stages carry only small strings.
    """
    # Each step is used more than once in the next, so it stays a column of its own.
    clean = with_station_zone(pages, stations).select(*PAGE_COLUMNS, strip_noise(F.col("html")).alias("_clean"))
    found = clean.select(
        "*",
        first(elements(F.col("_clean"), "ul", "playlist__schedule")).alias("_date_list"),
        elements(F.col("_clean"), "table", "tablelist-schedule").alias("_tables"),
    )
    cut = found.select(
        *PAGE_COLUMNS,
        F.col("_date_list").isNotNull().alias("_has_list"),
        first(all_matches(F.col("_date_list"), SPAN)).alias("_span"),
        F.size("_tables").cast("int").alias("schedules"),
        first_table(F.col("_clean"), "tablelist-schedule", F.col("_tables")).alias("schedule"),
    )
    framed = cut.withColumn(
        "header", F.when(F.col("_span").isNotNull(), element_text(F.col("_span")))
    )
    day, month = header_day_month(F.col("header"))
    framed = (
        framed.withColumn("day", day)
        .withColumn("month", month)
        .withColumn("local_fetch", F.from_utc_timestamp(F.col("fetched_at"), F.col("tz")))
    )
    reason = (
        F.when(~F.col("_has_list") | F.col("_span").isNull(), F.lit("no_date_header"))
        .when(F.col("day").isNull() | F.col("month").isNull(), F.lit("bad_date_header"))
        .when(F.col("schedules") == 0, F.lit("no_schedule"))
        .when(F.col("schedule").rlike(r"(?i)<table\b"), F.lit("unsupported_markup"))
    )
    return framed.withColumn("page_reason", reason).drop("_span", "_has_list")


def page_status(pages: DataFrame) -> DataFrame:
    """Schedule tables per page and the status they give."""
    tables = elements(strip_noise(F.col("html")), "table", "tablelist-schedule")
    counted = pages.select("page_id", F.size(tables).cast("int").alias("schedules"))
    status = (
        F.when(F.col("schedules") == 0, "no_schedule")
        .when(F.col("schedules") == 1, "ok")
        .otherwise("multiple_schedules")
    )
    return counted.withColumn("status", status)


FRAME_COLUMNS = PAGE_COLUMNS + ["header", "day", "month", "local_fetch", "page_reason"]


def schedule_rows(frame: DataFrame) -> DataFrame:
    """Page entries and schedule rows of every page, with the rows' cell texts.

    Each page gives one entry with a null `row_pos` (where page-level results
    live) followed by one entry per `tr` of its first schedule, in document
    order. The schedule is dropped as soon as it is cut into rows; both cell
    texts are decoded in one projection, so each row crosses into Python once.
    """
    page_entry = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("row")))
    row_entries = F.transform(
        F.coalesce(table_rows(F.col("schedule")), F.array().cast("array<string>")),
        lambda row, i: F.struct(i.cast("int").alias("pos"), row.alias("row")),
    )
    entries = frame.select(*FRAME_COLUMNS, F.inline(F.concat(page_entry, row_entries)))
    cells = entries.select(
        *FRAME_COLUMNS,
        F.col("pos").alias("row_pos"),
        first(elements(F.col("row"), "td", "tablelist-schedule__time")).alias("_time_cell"),
        first(elements(F.col("row"), "td", "track_history_item")).alias("_track_cell"),
    )
    texts = cells.select(
        *FRAME_COLUMNS,
        "row_pos",
        untrimmed_text(F.col("_time_cell")).alias("_time"),
        untrimmed_text(F.col("_track_cell")).alias("_track"),
    )
    return texts.select(
        *FRAME_COLUMNS, "row_pos", strip_text(F.col("_time")).alias("time_text"), strip_text(F.col("_track")).alias("track_text")
    )


def row_values(rows: DataFrame, roll_back_year: bool = False) -> DataFrame:
    """Artist, title, broadcast time and the row reason of each schedule row."""
    rows = rows.withColumn("_parts", track_parts(F.col("track_text")))
    band, song = strip_text(F.get("_parts", 0)), strip_text(F.get("_parts", 1))
    hour, minute = clock_parts(F.col("time_text"))
    live = F.col("time_text") == F.lit(LIVE)
    hour = F.when(live, F.hour("local_fetch")).otherwise(hour)
    minute = F.when(live, F.minute("local_fetch")).otherwise(minute)
    year = F.year("local_fetch")
    if roll_back_year:
        later = (F.col("month") > F.month("local_fetch")) | (
            (F.col("month") == F.month("local_fetch")) & (F.col("day") > F.dayofmonth("local_fetch"))
        )
        year = F.when(later, year - 1).otherwise(year)
    out = (
        rows.withColumn("band_name", band)
        .withColumn("song_name", song)
        .withColumn("_hour", hour)
        .withColumn("_minute", minute)
        .withColumn(
            "broadcast_datetime",
            local_epoch(year, F.col("month"), F.col("day"), F.col("_hour"), F.col("_minute"), F.col("tz")),
        )
    )
    reason = (
        F.when(F.col("time_text").isNull() | F.col("track_text").isNull(), F.lit("missing_cell"))
        .when(~has_separator(F.col("track_text")), F.lit("no_separator"))
        .when(F.col("_hour").isNull(), F.lit("bad_clock"))
        .when(F.col("broadcast_datetime").isNull(), F.lit("bad_timestamp"))
    )
    return out.withColumn("row_reason", reason).drop("_hour", "_minute", "_parts")


def load_order() -> Column:
    """The order plays from pages are loaded in: fetch, then page, then row."""
    return F.struct(
        F.col("fetched_at"),
        F.col("day_offset"),
        F.col("url"),
        F.col("page_id"),
        F.col("row_pos"),
    )


def with_seq(extracted: DataFrame) -> DataFrame:
    """Add `seq`, each schedule row's place in the load order; null for page entries."""
    return extracted.withColumn("seq", F.when(F.col("row_pos").isNotNull(), load_order()))


def extract_pages(pages: DataFrame, stations: DataFrame, roll_back_year: bool = False) -> DataFrame:
    """Every page entry and schedule row with values and reasons, in one pass.

    Nothing is filtered here. Filters on the reasons, pushed into this plan,
    would make the optimizer re-evaluate the page parsing inside them, so the
    result is meant to be written once (see `materialize`) and then filtered.
    """
    rows = row_values(schedule_rows(page_frame(pages, stations)), roll_back_year)
    is_row = F.col("row_pos").isNotNull()
    return with_seq(rows.withColumn("row_reason", F.when(is_row, F.col("row_reason"))))


EXTRACTED_COLUMNS = [
    "page_id", "station", "url", "day_offset", "fetched_at", "tz", "header", "day", "month",
    "page_reason", "row_pos", "time_text", "track_text", "band_name", "song_name",
    "broadcast_datetime", "row_reason",
]


def materialize(extracted: DataFrame, path: str) -> DataFrame:
    """Write the extraction to `path` and read it back; later filters then read the table.

    `seq` only repeats other columns, so it is put together again on reading.
    """
    extracted.select(*EXTRACTED_COLUMNS).write.mode("errorifexists").parquet(path)
    return with_seq(extracted.sparkSession.read.parquet(path))


def plays_of(extracted: DataFrame, drop_live: bool = False) -> DataFrame:
    """Plays: valid rows of pages not rejected as a whole.

    With `drop_live`, rows marked `Live` are left out: their time is that of the
    fetch, so a later fetch would record the same airing at another minute.
    """
    if drop_live:
        extracted = extracted.where(~F.col("time_text").eqNullSafe(LIVE))
    return extracted.where(
        F.col("row_pos").isNotNull() & F.col("page_reason").isNull() & F.col("row_reason").isNull()
    ).select("page_id", "row_pos", "station", "band_name", "song_name", "broadcast_datetime", "seq")


def rejects_of(extracted: DataFrame) -> DataFrame:
    """Rejected pages (row_pos null) and rejected rows of accepted pages, with the first reason."""
    page_level = extracted.where(F.col("row_pos").isNull() & F.col("page_reason").isNotNull()).select(
        "page_id",
        "row_pos",
        "station",
        F.col("page_reason").alias("reason"),
        F.when(F.col("page_reason") == "bad_date_header", F.col("header")).alias("raw"),
    )
    row_level = extracted.where(
        F.col("row_pos").isNotNull() & F.col("page_reason").isNull() & F.col("row_reason").isNotNull()
    ).select(
        "page_id",
        "row_pos",
        "station",
        F.col("row_reason").alias("reason"),
        F.concat_ws("\t", "time_text", "track_text").alias("raw"),
    )
    return page_level.unionByName(row_level)

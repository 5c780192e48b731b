"""Splitting track texts and reading dates and clock times."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


# A date header: a word, one space, then day and month as DD.MM.
HEADER = r"^[^ ]+ ([0-9]+)\.([0-9]+)$"
# A clock time H:MM or HH:MM; range checks come later.
CLOCK = r"^([0-9]{1,2}):([0-9]{2})$"
# The time cell of the song on air when the page was fetched.
LIVE = "Live"


def has_separator(track: Column) -> Column:
    return F.instr(track, "-") > 0


def track_parts(track: Column, sep: str = "-") -> Column:
    """What stands before and after the first `sep`, untrimmed; null without one."""
    return F.when(F.instr(track, sep) > 0, F.split(track, re.escape(sep), 2))


def header_day_month(header: Column) -> tuple[Column, Column]:
    """Day and month of a `<word> DD.MM` header, null when it is not exactly that."""
    ok = header.rlike(HEADER)
    day = F.when(ok, F.regexp_extract(header, HEADER, 1).try_cast("int"))
    month = F.when(ok, F.regexp_extract(header, HEADER, 2).try_cast("int"))
    return day, month


def clock_parts(clock: Column) -> tuple[Column, Column]:
    """Hour and minute of an H:MM or HH:MM text, null otherwise (not range checked)."""
    ok = clock.rlike(CLOCK)
    hour = F.when(ok, F.regexp_extract(clock, CLOCK, 1).cast("int"))
    minute = F.when(ok, F.regexp_extract(clock, CLOCK, 2).cast("int"))
    return hour, minute


def local_epoch(year: Column, month: Column, day: Column, hour: Column, minute: Column, tz: Column) -> Column:
    """Unix seconds of a local minute in zone `tz`; null for an impossible date or time.

    A local time skipped by a clock change moves forward; a repeated one takes
    the earlier offset.
    """
    valid = hour.between(0, 23) & minute.between(0, 59)
    stamp = F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), tz)
    return F.when(valid, F.unix_seconds(stamp))

"""Two small playlist pages in the layout the extraction reads, made up for the tests."""

import datetime as dt

TODAY = """<!-- <table class="tablelist-schedule"><tr><td>decoy</td></tr></table> -->
<ul class="tabs playlist__schedule"><li><a href="/1">Mon 05.08</a></li><li><span>Tue 06.08</span></li></ul>
<table class="tablelist-schedule-ad"><tr><td>not the schedule</td></tr></table>
<table role="log" class="tablelist-schedule">
<tr class="active"><td class="tablelist-schedule__time"><span>Live</span></td><td class="track_history_item">Nova Drift - Low Orbit</td></tr>
<tr><td class="tablelist-schedule__time">10:35</td><td class="track_history_item"><a href="/t/a-1">Salt &amp; Ember - Don&#39;t Wait</a></td></tr>
<tr><td class="tablelist-schedule__time">10:31</td><td class="track_history_item">Echo-9 - Static</td></tr>
<tr><td class="tablelist-schedule__time">10:31</td><td class="track_history_item">Ghost Pilot - Never Aired</td></tr>
<tr><td class="tablelist-schedule__time"> 9:05 </td><td class="track_history_item">&nbsp;Nova Drift  -  Low Orbit
</td></tr>
<tr><td class="tablelist-schedule__time">09:00</td><td class="track_history_item">nova drift - Low Orbit</td></tr>
</table>
"""

YESTERDAY = """<ul class="playlist__schedule"><li><span>Mon 05.08</span></li></ul>
<table class='tablelist-schedule'>
<tr><td class="tablelist-schedule__time">23:58</td><td class="track_history_item">Nova Drift - Re-Entry - Live Cut</td></tr>
<tr><td class="tablelist-schedule__time">00:00</td><td class="track_history_item">Nova Drift - Low Orbit</td></tr>
</table>
"""

FETCHED = dt.datetime(2024, 8, 6, 10, 42, 30)

URL = "https://playlists.example/main/playlist/"

PAGES_SCHEMA = "page_id long, station string, url string, day_offset int, fetched_at timestamp, html string"

# (page, row_pos, band, song, broadcast_datetime) expected from the two pages.
EXPECTED_PLAYS = [
    (1, 0, "Nova Drift", "Low Orbit", 1722940920),
    (1, 1, "Salt & Ember", "Don't Wait", 1722940500),
    (1, 2, "Echo", "9 - Static", 1722940260),
    (1, 3, "Ghost Pilot", "Never Aired", 1722940260),
    (1, 4, "Nova Drift", "Low Orbit", 1722935100),
    (1, 5, "nova drift", "Low Orbit", 1722934800),
    (2, 0, "Nova Drift", "Re-Entry - Live Cut", 1722902280),
    (2, 1, "Nova Drift", "Low Orbit", 1722816000),
]


def golden_pages(spark):
    rows = [
        (1, "main", URL, 0, FETCHED, TODAY),
        (2, "main", URL + "1", 1, FETCHED, YESTERDAY),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def stations(spark, zone="UTC"):
    return spark.createDataFrame(
        [("main", URL, zone, dt.date(2024, 1, 1), None)],
        "station string, playlist_url string, tz string, active_from date, active_to date",
    )


def page(body_rows, header="Tue 06.08", extra=""):
    """A page with the given schedule rows (HTML of each <tr>) and date header."""
    head = f'<ul class="playlist__schedule"><li><span>{header}</span></li></ul>' if header is not None else ""
    rows = "\n".join(body_rows)
    return f'{head}\n<table class="tablelist-schedule">\n{rows}\n</table>{extra}'


def row(time_text, track_text):
    return (
        f'<tr><td class="tablelist-schedule__time">{time_text}</td>'
        f'<td class="track_history_item">{track_text}</td></tr>'
    )

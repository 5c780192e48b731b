import datetime as dt
import time

from pyspark.sql import functions as F

from playlog.functions.html import drop_tags, first_table, table_rows
from playlog.operators import extract
from playlog.session import scratch_path
from tests.pages_fixture import EXPECTED_PLAYS, FETCHED, PAGES_SCHEMA, URL, golden_pages, page, row, stations


def extracted(spark, pages, zone="UTC", roll_back_year=False):
    return extract.materialize(
        extract.extract_pages(pages, stations(spark, zone), roll_back_year), scratch_path(spark, "test-extract")
    )


def test_golden_pages_give_the_expected_plays(spark):
    ex = extracted(spark, golden_pages(spark))
    got = sorted(
        tuple(r) for r in extract.plays_of(ex).select(
            "page_id", "row_pos", "band_name", "song_name", "broadcast_datetime"
        ).collect()
    )
    assert got == sorted(EXPECTED_PLAYS)
    assert extract.rejects_of(ex).count() == 0


def test_seq_orders_by_fetch_then_page_then_row(spark):
    ex = extracted(spark, golden_pages(spark))
    order = [(r.page_id, r.row_pos) for r in extract.plays_of(ex).orderBy("seq").collect()]
    assert order == sorted(order)


def test_the_load_order_is_not_stored_a_second_time(spark):
    path = scratch_path(spark, "test-extract")
    ex = extract.materialize(extract.extract_pages(golden_pages(spark), stations(spark, "UTC")), path)
    assert "seq" in ex.columns and "seq" not in spark.read.parquet(path).columns


def test_rows_of_odd_markup(spark):
    made = "<tr>a<TR class='x'>b<i></tr >c<tr>d < e</tr>f<tr></tr><track>g<tr\n>h"  # made up for this test
    found = spark.createDataFrame([(made,)], "t string").select(table_rows(F.col("t"))).first()[0]
    assert found == ["a", "b<i>", "d < e", "", "h"]


def _pages(spark, bodies, fetched=FETCHED):
    rows = [(i + 1, "main", URL, 0, fetched, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_each_reject_reason(spark):
    bodies = [
        '<table class="tablelist-schedule"><tr><td>x</td></tr></table>',
        page([row("10:00", "A - B")], header="Today"),
        page([row("10:00", "A - B")], header="Mon 05.08.2024"),
        '<ul class="playlist__schedule"><li><span>Tue 06.08</span></li></ul><p>error</p>',
        page(['<tr><td class="tablelist-schedule__time">10:00</td><td class="track_history_item"><table><tr><td>n</td></tr></table></td></tr>']),
        page(
            [
                "<tr><th>Time</th><th>Track</th></tr>",
                row("10:00", "Station Ident"),
                row("10:01", "A – B"),
                row("live", "A - B"),
                row("10:30:15", "A - B"),
                row("9:05 PM", "A - B"),
                row("24:00", "A - B"),
                row("10:05", "- Untitled"),
            ]
        ),
    ]
    ex = extracted(spark, _pages(spark, bodies))
    rejects = {(r.page_id, r.row_pos): (r.reason, r.raw) for r in extract.rejects_of(ex).collect()}
    assert rejects[(1, None)] == ("no_date_header", None)
    assert rejects[(2, None)] == ("bad_date_header", "Today")
    assert rejects[(3, None)] == ("bad_date_header", "Mon 05.08.2024")
    assert rejects[(4, None)] == ("no_schedule", None)
    assert rejects[(5, None)] == ("unsupported_markup", None)
    assert rejects[(6, 0)][0] == "missing_cell"
    assert rejects[(6, 1)] == ("no_separator", "10:00\tStation Ident")
    assert rejects[(6, 2)][0] == "no_separator"
    assert rejects[(6, 3)][0] == "bad_clock"
    assert rejects[(6, 4)][0] == "bad_clock"
    assert rejects[(6, 5)][0] == "bad_clock"
    assert rejects[(6, 6)][0] == "bad_timestamp"
    plays = [tuple(r) for r in extract.plays_of(ex).select("page_id", "row_pos", "band_name", "song_name").collect()]
    assert plays == [(6, 7, "", "Untitled")]
    every_row = ex.where(F.col("row_pos").isNotNull() & (F.col("page_id") == 6)).count()
    assert every_row == len(rejects) - 5 + len(plays)


def test_two_schedules_use_the_first_and_empty_schedule_gives_nothing(spark):
    two = page([row("10:00", "A - B")], extra='<table class="x tablelist-schedule"><tr><td>y</td></tr></table>')
    empty = page([])
    pages = _pages(spark, [two, empty])
    status = {r.page_id: (r.schedules, r.status) for r in extract.page_status(pages).collect()}
    assert status == {1: (2, "multiple_schedules"), 2: (1, "ok")}
    ex = extracted(spark, pages)
    assert [(r.page_id, r.band_name) for r in extract.plays_of(ex).collect()] == [(1, "A")]
    assert extract.rejects_of(ex).count() == 0


def test_station_zone_and_live_time(spark):
    body = page([row("Live", "A - B"), row("02:30", "C - D")], header="Sun 10.03")
    pages = spark.createDataFrame(
        [(1, "main", URL, 0, dt.datetime(2024, 3, 10, 12, 15, 20), body)], PAGES_SCHEMA
    )
    ex = extracted(spark, pages, zone="America/New_York")
    got = {r.row_pos: r.broadcast_datetime for r in extract.plays_of(ex).collect()}
    # 08:15 local (UTC-4 after the change) and 02:30 local, a skipped time moved forward.
    assert got == {0: 1710072900, 1: 1710055800}


def test_rows_after_a_nested_table_are_kept(spark):
    row = '<tr><td class="tablelist-schedule__time">{t}</td><td class="track_history_item">{x}</td></tr>'
    inner = '<tr><td><TABLE class="inner"><tr><td>x</td></tr></TABLE ></td></tr>'
    table = '<table class="a tablelist-schedule">' + row.format(t="1", x="a") + inner + row.format(t="2", x="b") + "</table>"
    page = f"<p>{table}<table class='tablelist-schedule'>{row.format(t='3', x='c')}</table></p>"
    df = spark.createDataFrame([(page,), ("<p>none</p>",)], "html string").select(first_table(F.col("html"), "tablelist-schedule").alias("t"))
    cells = df.select(F.transform(table_rows(F.col("t")), lambda r: drop_tags(r)).alias("rows")).collect()
    assert [r.rows for r in cells] == [["1a", "x", "x", "2b"], None]


def rows_of(spark, *tables):
    found = spark.createDataFrame([(t,) for t in tables], "t string").select(table_rows(F.col("t")).alias("rows"))
    return [r.rows for r in found.collect()]


def test_rows_without_closing_tags_end_at_the_next_row(spark):
    table = "<tr><td>1<tr class='x'><td>2</td></TR >between<tr><td>3"
    nested = "<tr><td>1<tr><td>2<table><tr><td>a<tr><td>b</table>c<tr>3</tr>"
    assert rows_of(spark, table, "", "<p>", None, nested) == [
        ["<td>1", "<td>2</td>", "<td>3"], [], [], None,
        ["<td>1", "<td>2<table><tr><td>a<tr><td>b</table>c", "<td>a", "<td>b", "3"],
    ]


def test_a_row_never_takes_cells_of_the_next(spark):
    clock, track = '<td class="tablelist-schedule__time">{}</td>', '<td class="track_history_item">{}</td>'
    body = page(["<tr>" + clock.format("10:00"), "<tr>" + clock.format("10:01") + track.format("A - B")])
    ex = extracted(spark, _pages(spark, [body]))
    assert [(r.row_pos, r.band_name) for r in extract.plays_of(ex).collect()] == [(1, "A")]
    assert [(r.row_pos, r.reason) for r in extract.rejects_of(ex).collect()] == [(0, "missing_cell")]


def test_parsing_time_grows_with_the_rows_alone(spark):
    row = '<tr><td class="tablelist-schedule__time">10:00</td><td class="track_history_item">A - B</td>'
    rows_of(spark, row)
    for table in (row * 5000, row * 5000 + "<table></table>"):
        start = time.monotonic()
        assert [len(rows) for rows in rows_of(spark, table)] == [5000]
        assert time.monotonic() - start < 5

"""Feed analyses move the airings of the whole feed between tasks as seldom as they can."""

from playlog import schemas
from playlog.operators import audit
from playlog.plans import compare, feed, withdrawal
from playlog.sources.store import empty_store


def some_plays(spark):
    return spark.range(9).selectExpr("string(id) station", "id seq", "string(id) band_name", "string(id) song_name", "id broadcast_datetime")


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_weekly_chart(spark):
    assert shuffles(feed.weekly_chart(some_plays(spark))) <= 3  # airings, then only the short charts


def test_station_day_summary(spark):
    stations = spark.createDataFrame([("a", "", "UTC", None, None)], schemas.STATIONS)
    plan = feed.station_day_summary(some_plays(spark), stations)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_repeat_interval(spark):
    assert shuffles(feed.repeat_interval(some_plays(spark))) <= 2  # the same one, for gaps and medians


def test_back_to_back_repeats(spark):
    assert shuffles(feed.back_to_back_repeats(some_plays(spark))) == 1


def test_repeats_hold_no_table_of_all_airings(spark):
    plan = feed.back_to_back_repeats(some_plays(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_copies_of_an_airing_are_no_repeats(spark):
    plays = spark.createDataFrame([("a", 0, "b", "c", t) for t in (0, 0, 600, 600, 600, 9000)], schemas.PLAYS)
    assert [tuple(r) for r in feed.back_to_back_repeats(plays).collect()] == [("a", "b", "c", 0, 600)]
    assert [(r.airings, r.min_gap) for r in feed.repeat_interval(plays).collect()] == [(3, 10)]


def test_source_agreement(spark):
    stations = spark.createDataFrame([("a", "", "UTC", None, None)], schemas.STATIONS)
    found = compare.source_agreement(some_plays(spark), some_plays(spark), stations)
    assert shuffles(found) <= 3  # all plays once, then stations and days


def test_slot_conflicts(spark):
    plan = audit.slot_conflicts(some_plays(spark), empty_store(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(station") == 1


def test_splitting_rows_into_equal_shares_moves_none(spark):
    assert "Exchange" not in withdrawal.in_batches(some_plays(spark))._jdf.queryExecution().executedPlan().toString()


def test_copies_of_a_play_may_fall_into_two_batches(spark):
    plays = spark.createDataFrame([(s,) for s in (1, 1, 1, 1, 1, 2, 3, 4)], "seq long")
    found = withdrawal.in_batches(plays).orderBy("batch", "seq").collect()
    assert [tuple(r) for r in found] == [(1, 1), (1, 1), (1, 2), (1, 2), (1, 3), (2, 3), (3, 4), (4, 4)]

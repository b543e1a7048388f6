"""Tests for row, join and period operators."""

from datetime import date, timedelta

from pyspark.sql.functions import col

from shelfledger.operators.joins import broadcast_if_small, left_join_high_fanout
from shelfledger.operators.periods import Calendar, deduplicate_daily_rows
from shelfledger.operators.rows import find_changed_keys, replicate_rows
from tests.support.records import values


def test_replicates_rows_in_chunks(spark):
    df = spark.createDataFrame(
        [("none", 0), ("one", 1), ("whole", 8), ("part", 9)], "name string, times int"
    )
    counts_df = replicate_rows(df, col("times"), chunk=4).groupBy("name").count()
    assert dict(counts_df.collect()) == {"one": 1, "whole": 8, "part": 9}


def test_find_changed_keys_accounts_for_duplicates_and_null_positions(spark):
    schema = "key string, a int, b int"
    unchanged_rows = [("same", 1, None), ("same", 1, None), (None, 2, 2)]
    before_df = spark.createDataFrame(
        [*unchanged_rows, ("gone", 1, 1), ("copied", 1, 1), ("moved", None, 3)], schema
    )
    after_df = spark.createDataFrame(
        [*unchanged_rows, ("came", 1, 1), *[("copied", 1, 1)] * 2, ("moved", 3, None)],
        schema,
    )
    changes = dict(find_changed_keys(before_df, after_df, ["key"]).collect())
    assert changes == {
        "gone": "vanished",
        "came": "new",
        "copied": "restated",
        "moved": "restated",
    }


def test_left_join_high_fanout_matches_left_join(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c")], "key int, name string"
    )
    right_df = spark.createDataFrame(
        [(1, 7), (1, 7), (3, 8), (None, 9)], "key int, value int"
    )
    assert values(left_join_high_fanout(left_df, right_df, ["key"])) == values(
        left_df.join(right_df, "key", "left")
    )


def test_adds_broadcast_hint_only_to_small_dataframes(spark, capsys):
    broadcast_if_small(spark.range(10)).explain(extended=True)
    assert "broadcast" in capsys.readouterr().out
    broadcast_if_small(spark.range(10_000_000)).explain(extended=True)
    assert "broadcast" not in capsys.readouterr().out


def test_deduplicate_daily_rows_preserves_every_day_of_month(spark):
    daily_rows = [
        (key, None, date(2020, 1, 1) + timedelta(days=n))
        for key in (1, None)
        for n in range(70)
        if n != 40
    ]
    df = spark.createDataFrame(daily_rows * 2, "key int, name string, date date")
    assert values(deduplicate_daily_rows(df, ["key"])) == values(df.distinct())


def test_periods_expand_only_to_dates_in_calendar(spark):
    calendar = Calendar.of(
        spark.createDataFrame([(date(2020, 1, day),) for day in (2, 3, 5)], "date date")
    )
    periods = [
        ("long", date(2019, 1, 1), date(2021, 1, 1)),
        ("backwards", date(2020, 1, 3), date(2020, 1, 2)),
    ]
    daily_df = calendar.expand(
        spark.createDataFrame(periods, "name string, start_date date, end_date date")
    )
    assert values(daily_df) == [
        ("long", "2020-01-02"),
        ("long", "2020-01-03"),
        ("long", "2020-01-05"),
    ]

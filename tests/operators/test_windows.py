"""Tests that operators designed to avoid large window partitions match the equivalent window functions."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead

from shelfledger.functions.clock import add_hours, timestamp_literal, week_start
from shelfledger.functions.numbers import zero_if_null
from shelfledger.operators.bursts import with_session_start
from shelfledger.operators.ordering import (
    with_global_row_number,
    with_row_number_per_key,
)
from shelfledger.operators.periods import trailing_sum
from shelfledger.operators.quantiles import build_histogram, with_percentiles
from shelfledger.operators.sliced import join_as_of, with_lead_lag, with_running_total
from tests.support.records import values
from tests.support.settings import session_settings


@pytest.fixture(scope="module")
def events(spark):
    """Return events with unique timestamps over about six months, including one hot key and some null keys."""
    rng = random.Random(3)
    hours = rng.sample(range(4000), 400)
    rows = [
        (rng.choice([1, 1, 1, 1, 2, 3, None]), hour, rng.choice([None, *range(9)]))
        for hour in hours
    ]
    event_time = add_hours(timestamp_literal(datetime(2020, 7, 1)), col("hour"))
    return (
        spark.createDataFrame(rows, "key int, hour int, value bigint")
        .withColumn("time", event_time)
        .cache()
    )


def test_lead_lag_spans_time_slices(events):
    window = Window.partitionBy("key").orderBy("time")
    expected_df = events.select(
        "*", lag("value").over(window), lead("time").over(window).alias("next")
    )
    actual_df = with_lead_lag(events, ["key"], "time", "next", {"previous": "value"})
    assert values(actual_df) == values(expected_df.toDF(*actual_df.columns))


def test_running_total_spans_time_slices(events):
    window = Window.partitionBy("key")
    value = zero_if_null("value")
    expected_df = events.select(
        "*", F.sum(value).over(window.orderBy("time")), F.sum(value).over(window)
    )
    actual_df = with_running_total(
        events, ["key"], week_start(col("time")), ["time"], value
    )
    assert values(actual_df) == values(expected_df.toDF(*actual_df.columns))


def test_as_of_join_returns_latest_row_at_or_before_timestamp(spark, events):
    history_df = events.dropna(subset="key")
    history_rows = history_df.select("key", "hour", "value").collect()
    lookups = [
        (key, hour)
        for key in (1, 2, 9, None)
        for hour in (-5, 700, 700, 9000, history_rows[0]["hour"])
    ]
    as_of_time = add_hours(timestamp_literal(datetime(2020, 7, 1)), col("asked_hour"))
    lookups_df = spark.createDataFrame(lookups, "key int, asked_hour int").withColumn(
        "at", as_of_time
    )

    def get_latest_record(key, hour):
        candidates = [
            (row.hour, row.value)
            for row in history_rows
            if row.key == key and row.hour <= hour
        ]
        return max(candidates, default=(None, None))

    actual_df = join_as_of(
        lookups_df, history_df, ["key"], at="at", time="time"
    ).select("key", "asked_hour", "hour", "value")
    assert Counter(actual_df.collect()) == Counter(
        (key, hour, *get_latest_record(key, hour)) for key, hour in lookups
    )


def test_gap_equal_to_timeout_starts_new_session(events):
    expected, last_hour, session_starts = {}, {}, {}
    for key, hour in events.select("key", "hour").orderBy("hour").collect():
        if hour - last_hour.get(key, -math.inf) >= 12:
            session_starts[key] = str(datetime(2020, 7, 1) + timedelta(hours=hour))
        expected[hour], last_hour[key] = session_starts[key], hour
    actual_df = with_session_start(
        events, ["key"], "time", timedelta(hours=12), "started"
    )
    assert dict(values(actual_df, "hour", "started")) == expected


def test_global_row_numbers_are_contiguous_across_partitions(spark, events):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_global_row_number(
            events.fillna(0, "value"), [desc("hour")], "position", {"before": "value"}
        )
    rows = values(actual_df, "position", "hour", "value", "before")
    positions, hours, amounts, prefix_sums = map(list, zip(*rows, strict=True))
    assert positions == list(range(1, 401))
    assert hours == sorted(hours, reverse=True)
    assert prefix_sums == [sum(amounts[:i]) for i in range(400)]


def test_row_numbers_per_key_are_contiguous_across_partitions(events):
    numbered_df = with_row_number_per_key(events.repartition(5), ["key"], "number")
    key_counts = events.groupBy("key").count().collect()
    assert Counter(values(numbered_df, "key", "number")) == {
        (key, n + 1): 1 for key, count in key_counts for n in range(count)
    }


@pytest.mark.parametrize("percent", [1, 50, 99])
def test_histogram_percentiles_are_exact(events, percent):
    non_null_df = events.dropna()
    actual_df = with_percentiles(
        build_histogram(non_null_df, ["key"], "value"), ["key"], "value", found=percent
    )
    rows = values(non_null_df, "key", "value")
    for key, percentile in values(actual_df.select("key", "found").distinct()):
        sorted_values = [value for row_key, value in rows if row_key == key]
        assert (
            percentile
            == sorted_values[math.ceil(len(sorted_values) * percent / 100) - 1]
        )


def test_trailing_sum_uses_date_range_not_row_count(events):
    daily_df = events.select(
        "key",
        "hour",
        col("time").cast("date").alias("date"),
        zero_if_null("value").alias("value"),
    )
    rows = daily_df.collect()
    for key, _, event_date, _, actual_sum in daily_df.withColumn(
        "sum", trailing_sum(col("value"), ["key"], 3)
    ).collect():
        window_values = [
            row.value
            for row in rows
            if row.key == key and 1 <= (event_date - row.date).days <= 3
        ]
        assert actual_sum == (sum(window_values) if window_values else None)

"""Edge-case tests for the column expressions. Malformed inputs are synthetic."""

import math
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from shelfledger.functions.clock import (
    seconds_between,
    stock_local_time,
    timestamp_literal,
    utc_instant,
    wall_clock,
)
from shelfledger.functions.labels import market_area, words
from shelfledger.functions.money import truncate_to_cents, read_price
from shelfledger.functions.packing import PackedKeyCodec
from shelfledger.functions.poisson import log_tail_probability, conditional_tail_mean
from shelfledger.rules import DEFAULT_RULES


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input string to an expression's result, cast to string."""

    def evaluate_expression(expression, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", expression(col("text")).cast("string")).collect())

    return evaluate_expression


def test_stock_local_time_adds_offset_hours_and_ignores_offset_minutes(evaluate):
    expected = {
        "2020-11-15T10:20:45-05:00": "2020-11-15 05:20:45",
        "2020-11-15T22:20:45+05:30": "2020-11-16 03:20:45",
        "2020-03-08T07:30:00-05": "2020-03-08 02:30:00",
        "2020-11-15T10:20:45Z": None,
        "2020-11-15T10:20:45": None,
        "2020-11-15T10:20:45.000-05:00": None,
        "2020-02-30T10:20:45-05:00": None,
        "2020-11-15T24:00:00-05:00": None,
        "2020-11-15 10:20:45-05:00": None,
        "": None,
        None: None,
    }
    assert evaluate(stock_local_time, expected) == expected


def test_utc_instant_requires_complete_valid_offset(evaluate):
    expected = {
        "2020-11-15T10:20:45-05:00": "2020-11-15 15:20:45",
        "2020-11-15T10:20:45-00:30": "2020-11-15 10:50:45",
        "2020-11-15T10:20:45+18:00": "2020-11-14 16:20:45",
        "2020-11-15T10:20:45Z": "2020-11-15 10:20:45",
        "2020-11-15T10:20:45+18:01": None,
        "2020-11-15T10:20:45+05:60": None,
        "2020-11-15T10:20:60Z": None,
        "2020-11-15T10:20:45Z\n": None,
        "2020-11-15T10:20:45+05": None,
    }
    assert evaluate(utc_instant, expected) == expected


def test_wall_clock_ignores_trailing_characters(evaluate):
    expected = {
        "2020-11-15T10:20:45.9+07": "2020-11-15 10:20:45",
        "2020-11-15T10:20": None,
        " 2020-11-15T10:20:45": None,
    }
    assert evaluate(wall_clock, expected) == expected


def test_seconds_between_rounds_down(evaluate):
    def seconds_since_noon(text):
        return seconds_between(
            timestamp_literal(datetime(2020, 1, 1, 12)), text.cast("timestamp_ntz")
        )

    expected = {
        "2020-01-01T12:00:01.9": "1",
        "2020-01-01T11:59:59.9": "-1",
        "2020-01-01T11:59:59": "-1",
    }
    assert evaluate(seconds_since_noon, expected) == expected


def test_read_price_accepts_only_plain_decimals(evaluate):
    invalid_prices = [
        "3,49",
        "$3.49",
        "",
        ".5",
        "1.",
        "1.23456",
        "123456789",
        "1e2",
        " 1",
        "1\n",
        "+1",
        "٣",
    ]
    expected = {"3.49": "3.4900", "-99999999.9999": "-99999999.9999"} | dict.fromkeys(
        invalid_prices
    )
    assert evaluate(read_price, expected) == expected


def test_truncate_to_cents_rounds_toward_zero(evaluate):
    expected = {"1.2399": "1.23", "-1.2399": "-1.23", "-0.0099": "0.00", "1.15": "1.15"}
    assert (
        evaluate(lambda text: truncate_to_cents(read_price(text)), expected) == expected
    )


def test_market_area_matches_exact_prefix(evaluate):
    expected = {
        "MIA-001": "Miami",
        "mia-031": "New MSA",
        " MIA-032": "New MSA",
        None: None,
    }
    assert evaluate(lambda code: market_area(code, DEFAULT_RULES), expected) == expected


def test_words_is_case_insensitive(evaluate):
    expected = dict.fromkeys(
        ["Süße Açaí, 2-pack", "SÜSSE AÇAÍ, 2-PACK"], "[SÜSSE, AÇAÍ, 2, PACK]"
    ) | {None: "[]"}
    assert evaluate(words, expected) == expected


def test_packed_keys_preserve_sort_order_and_round_trip(spark):
    codec = PackedKeyCodec(wide=range(-(2**31), 2**31), narrow=range(2))
    sorted_rows = list(product([None, -(2**31), -1, 0, 2**31 - 1], [None, 0, 1]))
    df = spark.createDataFrame(sorted_rows[::-1], "wide int, narrow int")
    packed_df = df.select(codec.pack().alias("packed")).orderBy("packed")
    assert (
        packed_df.withColumns(codec.unpack("packed")).select("wide", "narrow").collect()
        == sorted_rows
    )


def test_packed_key_codec_rejects_oversized_fields():
    with pytest.raises(ValueError):
        PackedKeyCodec(first=range(2**32), second=range(2**32))


def test_poisson_tails_match_direct_sums(spark):
    cases_df = spark.createDataFrame(
        list(product([0, 1, 3, 30, 90], [0.05, 2.0, 25.0, 120.0])),
        "n bigint, mean double",
    )
    count, mean = col("n"), col("mean")
    results = cases_df.select(
        "*", log_tail_probability(count, mean), conditional_tail_mean(count, mean)
    ).collect()
    for min_count, rate, log_tail, tail_mean in results:
        pmf = {
            k: math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            for k in range(min_count, 600)
        }
        tail_prob = sum(pmf.values())
        assert log_tail == pytest.approx(math.log(tail_prob), abs=1e-5)
        assert tail_mean == pytest.approx(
            sum(k * prob for k, prob in pmf.items()) / tail_prob, rel=1e-6
        )

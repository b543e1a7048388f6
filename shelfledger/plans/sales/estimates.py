"""Approximate sales metrics from mergeable sketches, whose size is independent of the number of order lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from shelfledger.operators.periods import Calendar
from shelfledger.plans.dimensions import build_report_calendar
from shelfledger.plans.sales.lines import filter_sales_with_location, get_sold_lines
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

_TRAILING_DAYS = 28
# 2**13 HyperLogLog registers give a standard error of about 1.1%.
_REGISTER_BITS = 13

# With this many counters, the count error is below 0.2% of the location's lines. A 0.75% threshold
# therefore reports every variant with at least 1% of the lines and none with less than 0.5%.
_SKETCH_COUNTERS = 1_500
_HEAVY_HITTER_MIN_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200


def estimate_trailing_distinct_counts(
    lines: DataFrame, calendar: Calendar, window_days: int
) -> DataFrame:
    """Count lines and estimate distinct buyers and variants over a trailing window, per location and day.

    The window covers the previous ``window_days`` days and excludes the current day. Each line is
    aggregated into one daily sketch, so only the sketches are replicated across overlapping windows.
    """
    order_date = col("local_order_date")
    daily_sketches = (
        filter_sales_with_location(lines)
        .groupBy("location_id", order_date)
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_name", _REGISTER_BITS).alias("buyers"),
            hll_sketch_agg("variant_id", _REGISTER_BITS).alias("variants"),
        )
        .withColumns(
            {
                "start_date": date_add(order_date, 1),
                "end_date": date_add(order_date, window_days),
            }
        )
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("buyers", "variants")
    )
    line_count = F.sum("line_count").alias("line_count")
    return (
        calendar.expand(daily_sketches)
        .groupBy("date", "location_id")
        .agg(line_count, *estimates)
    )


def find_heavy_hitter_variants(lines: DataFrame) -> DataFrame:
    """Find variants that account for about 1% or more of a location's lines, using a frequent-items sketch."""
    top_variants = call_function(
        "approx_top_k",
        col("variant_id"),
        lit(_MAX_HEAVY_HITTERS),
        lit(_SKETCH_COUNTERS),
    )
    return (
        filter_sales_with_location(lines)
        .groupBy("location_id")
        .agg(count("*").alias("location_lines"), top_variants.alias("leaders"))
        .select(
            "location_id",
            "location_lines",
            inline("leaders").alias("variant_id", "estimated_lines"),
        )
        .filter(
            col("estimated_lines") >= _HEAVY_HITTER_MIN_SHARE * col("location_lines")
        )
        .select("location_id", "variant_id", "location_lines", "estimated_lines")
    )


def approx_distinct_buyers(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct buyers and variants sold over the trailing 28 days, per location and day."""
    sources = Sources(spark, source_dir)
    calendar = build_report_calendar(sources, rules).between(
        rules.report_start + timedelta(days=_TRAILING_DAYS)
    )
    return estimate_trailing_distinct_counts(
        get_sold_lines(sources, rules), calendar, _TRAILING_DAYS
    )


def approx_best_sellers(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each location's most frequently ordered variants, with approximate line counts."""
    return find_heavy_hitter_variants(get_sold_lines(Sources(spark, source_dir), rules))

"""Stock readings in event-time order, the movements between them, and reports on both.

Unlike the dashboard, these jobs parse each timestamp string as the exact instant it specifies, and keep
all locations and items, including unknown ones. All timestamps are UTC.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from shelfledger.functions.clock import (
    seconds_between,
    timestamp_literal,
    utc_instant,
    week_start,
)
from shelfledger.functions.numbers import clamp_non_negative, zero_if_null, safe_divide
from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.periods import Calendar
from shelfledger.operators.quantiles import build_histogram, with_percentiles
from shelfledger.operators.rows import parse_and_filter
from shelfledger.operators.sliced import with_lead_lag, with_running_total
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

STOCKED_ITEM_KEYS = ("location_id", "inventory_item_id")

# An outlier's distance from the median exceeds both thresholds: one in units, one in median absolute deviations.
_OUTLIER_UNITS = 20
_OUTLIER_DEVIATIONS = 10
_MIN_READINGS_FOR_OUTLIERS = 5


def filter_valid_updates(stock_log: DataFrame) -> DataFrame:
    """Keep log rows with non-null keys, a ``quantity`` and an unambiguous timestamp, parsed as ``read_at``."""
    non_null_updates = stock_log.dropna(subset=[*STOCKED_ITEM_KEYS, "available"])
    parsed_updates = parse_and_filter(
        non_null_updates, "read_at", utc_instant(col("updated_at"))
    )
    return parsed_updates.withColumn("quantity", col("available").cast("bigint"))


def deduplicate_readings(updates: DataFrame) -> DataFrame:
    """Deduplicate updates to one reading per stocked item and timestamp, keeping the highest quantity."""
    return updates.groupBy(*STOCKED_ITEM_KEYS, "read_at").agg(
        F.max("quantity").alias("quantity")
    )


def get_stock_readings(stock_log: DataFrame) -> DataFrame:
    """Return the valid, deduplicated readings from a raw stock log."""
    return deduplicate_readings(filter_valid_updates(stock_log))


def compute_stock_movements(readings: DataFrame) -> DataFrame:
    """Compare each reading with its item's previous reading, and add the next reading's timestamp."""
    lagged_readings = with_lead_lag(
        readings,
        STOCKED_ITEM_KEYS,
        "read_at",
        "next_read_at",
        {"previous_quantity": "quantity"},
    )
    change = col("quantity") - col("previous_quantity")
    movement_type = (
        when(change > 0, "increase")
        .when(change < 0, "decrease")
        .when(change == 0, "none")
    )
    return lagged_readings.select(
        *STOCKED_ITEM_KEYS,
        "read_at",
        "quantity",
        "previous_quantity",
        change.alias("quantity_change"),
        "next_read_at",
        movement_type.otherwise("opening").alias("movement"),
    )


def find_outlier_readings(readings: DataFrame) -> DataFrame:
    """Find readings far from their item's median, measured in median absolute deviations (MAD).

    Both medians are exact, and use the lower middle value when the count is even.
    """
    abs_deviation = F.abs(col("quantity") - col("median_quantity"))
    histogram = build_histogram(readings, STOCKED_ITEM_KEYS, "quantity")
    histogram = with_percentiles(
        histogram, STOCKED_ITEM_KEYS, "quantity", median_quantity=50
    ).withColumn("distance", abs_deviation)
    histogram = with_percentiles(
        histogram, STOCKED_ITEM_KEYS, "distance", median_deviation=50
    )
    outlier_quantities = (
        histogram.withColumn(
            "readings", F.sum("frequency").over(Window.partitionBy(*STOCKED_ITEM_KEYS))
        )
        .filter(col("readings") >= _MIN_READINGS_FOR_OUTLIERS)
        .filter(
            abs_deviation
            > greatest(
                lit(_OUTLIER_UNITS), _OUTLIER_DEVIATIONS * col("median_deviation")
            )
        )
    )
    return join_aggregate(
        readings, outlier_quantities, [*STOCKED_ITEM_KEYS, "quantity"]
    ).select(
        *STOCKED_ITEM_KEYS, "read_at", "quantity", "median_quantity", "median_deviation"
    )


def compute_time_in_stock(
    movements: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute tracked and out-of-stock item-seconds per location and day, from ``start`` until ``end``.

    Uses running counts to avoid exploding items into daily rows. An item's first reading increments the location's
    tracked count, and each stockout or restock adjusts its out-of-stock count. Daily seconds are the end-of-day
    counts times the day's length, corrected for the time elapsed that day before each change.
    """
    effective_at = greatest("read_at", timestamp_literal(start))
    is_stockout, was_stockout = (
        zero_if_null((col(name) <= 0).cast("int"))
        for name in ("quantity", "previous_quantity")
    )
    tracked_delta = col("previous_quantity").isNull().cast("int")
    stockout_delta = is_stockout - was_stockout
    day_start = greatest(
        col("start_date").cast("timestamp_ntz"), timestamp_literal(start)
    )
    daily_deltas = (
        movements.filter(
            (effective_at < timestamp_literal(end))
            & ((tracked_delta != 0) | (stockout_delta != 0))
        )
        .withColumn("start_date", effective_at.cast("date"))
        .groupBy("location_id", "start_date")
        .agg(
            F.sum(tracked_delta).alias("new_items"),
            F.sum(stockout_delta).alias("newly_out"),
            F.sum(tracked_delta * seconds_between(day_start, effective_at)).alias(
                "not_yet_tracked"
            ),
            F.sum(stockout_delta * seconds_between(day_start, effective_at)).alias(
                "not_yet_out"
            ),
        )
    )
    location_window = Window.partitionBy("location_id").orderBy("start_date")
    running_counts = daily_deltas.withColumns(
        {
            "changed_on": col("start_date"),
            "end_date": date_sub(lead("start_date").over(location_window), 1),
            "item_count": F.sum("new_items").over(location_window),
            "out_count": F.sum("newly_out").over(location_window),
        }
    )
    daily_counts = Calendar(
        start.date(), (end - timedelta(microseconds=1)).date()
    ).expand(running_counts)
    return _with_availability(daily_counts, start, end)


def _with_availability(
    daily_counts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    day_seconds = seconds_between(
        greatest(col("date").cast("timestamp_ntz"), timestamp_literal(start)),
        least(date_add("date", 1).cast("timestamp_ntz"), timestamp_literal(end)),
    )
    is_change_date = (col("date") == col("changed_on")).cast("int")
    tracked_seconds = col("item_count") * day_seconds - is_change_date * col(
        "not_yet_tracked"
    )
    stockout_seconds = col("out_count") * day_seconds - is_change_date * col(
        "not_yet_out"
    )
    return daily_counts.select(
        "location_id",
        "date",
        "item_count",
        tracked_seconds.alias("tracked_seconds"),
        stockout_seconds.alias("out_seconds"),
        safe_divide(tracked_seconds - stockout_seconds, tracked_seconds).alias(
            "availability"
        ),
    )


def compute_fifo_layers(movements: DataFrame, as_of_date: date) -> DataFrame:
    """Split each item's latest quantity into FIFO layers, one per receipt with units remaining.

    Under FIFO, stock on hand comes from the most recent receipts. Working backwards from the latest quantity,
    each receipt is allocated the units not covered by later receipts. Negative levels are treated as 0.
    """
    units_received = clamp_non_negative(
        clamp_non_negative("quantity") - clamp_non_negative("previous_quantity")
    )
    units_on_hand = when(
        col("next_read_at").isNull(), clamp_non_negative("quantity")
    ).otherwise(0)
    balance_deltas = movements.filter(
        (units_received > 0) | (units_on_hand > 0)
    ).select(
        *STOCKED_ITEM_KEYS,
        col("read_at").alias("received_at"),
        units_received.alias("units_received"),
        (units_on_hand - units_received).alias("unaccounted"),
    )
    descending_week_key = -unix_date(week_start(col("received_at")))
    running_balances = with_running_total(
        materialize(balance_deltas),
        STOCKED_ITEM_KEYS,
        descending_week_key,
        [desc("received_at")],
        col("unaccounted"),
    )
    return running_balances.select(
        *STOCKED_ITEM_KEYS,
        "received_at",
        "units_received",
        (col("units_received") + least("running_total", lit(0))).alias("units_left"),
        datediff(lit(as_of_date), col("received_at").cast("date")).alias("age_days"),
    ).filter(col("units_left") > 0)


def stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a ledger of stock increases and decreases per location and item, in event-time order."""
    return compute_stock_movements(
        get_stock_readings(Sources(spark, source_dir).inventory_levels)
    )


def stock_entry_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report likely data entry errors in the stock log, as candidates for the list of known invalid entries."""
    return find_outlier_readings(
        get_stock_readings(Sources(spark, source_dir).inventory_levels)
    )


def shelf_availability(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the time-weighted in-stock rate per location and day, including stockouts that closing levels miss."""
    start = datetime.combine(rules.report_start, time.min)
    return compute_time_in_stock(stock_movements(spark, source_dir), start, rules.as_of)


def stock_age_fifo(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down stock on hand by the receipt it came from under FIFO, to identify ageing inventory."""
    return compute_fifo_layers(stock_movements(spark, source_dir), rules.as_of.date())

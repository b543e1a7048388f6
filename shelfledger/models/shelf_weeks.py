"""Weekly features and next-week labels for each shelf (a variant at a location).

Weeks are indexed relative to a *cutoff* date: week 0 ends on it, and week 1 is the prediction target.
A row's features use only data up to the end of its week, so nothing after the cutoff leaks into a model.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lag,
    lit,
    log2,
    sort_array,
    when,
)

from shelfledger.functions.numbers import clamp_non_negative, zero_if_null
from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.plans.planning.shelf_days import build_demand_days
from shelfledger.rules import Rules
from shelfledger.sources.reader import Sources

_RECENT_WEEKS = 4


def build_holdout_shelf_weeks(sources: Sources, rules: Rules) -> DataFrame:
    """Build the weekly shelf features with a cutoff one week before the planning date."""
    return build_shelf_weeks(
        build_demand_days(sources, rules), rules.planning_date - timedelta(days=7)
    )


def build_shelf_weeks(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per shelf and week up to week 0, if the shelf has a row on that week's last day.

    Columns with ``next`` in their name are labels; all others are available at prediction time.
    """
    weekly_df = _with_shelf_history(_aggregate_weekly_totals(daily_df, cutoff)).filter(
        (col("week") <= 0) & col("has_last_day")
    )
    # Window partitions are bounded: a variant has at most one row per location and week.
    chain_window = Window.partitionBy("variant_id", "week")
    return weekly_df.withColumns(
        {
            "chain_out_share": avg("is_out").over(chain_window),
            "chain_refill_ratio": (F.sum("refilled").over(chain_window) + 1)
            / (F.sum("refill_share").over(chain_window) + 1),
        }
    )


def _aggregate_weekly_totals(daily_df: DataFrame, cutoff: date) -> DataFrame:
    stock = col("inventory_quantity")
    days_since_cutoff = datediff("date", lit(cutoff))
    is_last_day = days_since_cutoff % 7 == 0
    sales_desc = sort_array(collect_list("sales_quantity"), asc=False)
    return daily_df.groupBy(*SHELF_KEYS, ceil(days_since_cutoff / 7).alias("week")).agg(
        F.sum("sales_quantity").alias("units"),
        count("*").alias("days"),
        count_if(col("sales_quantity") > 0).alias("selling_days"),
        (
            clamp_non_negative(get(sales_desc, 0))
            - clamp_non_negative(get(sales_desc, 1))
        ).alias("lone_units"),
        count_if(stock <= 0).alias("days_out"),
        count_if((stock <= 0) & (col("sales_quantity") <= 0)).alias("days_idle"),
        bool_or(is_last_day).alias("has_last_day"),
        F.max(when(is_last_day, stock)).alias("on_hand"),
    )


def _with_shelf_history(weekly_df: DataFrame) -> DataFrame:
    shelf_window = Window.partitionBy(*SHELF_KEYS).orderBy("week")
    next_week_window = shelf_window.rangeBetween(1, 1)
    received_units = (
        clamp_non_negative("on_hand") - lag("on_hand").over(shelf_window) + col("units")
    )
    # Dampen the peak day's excess over the second-highest day: it may be one bulk purchase, not a sales trend.
    spike_units = col("lone_units")
    weekly_df = weekly_df.withColumn(
        "pace", clamp_non_negative(col("units") - spike_units + log2(1 + spike_units))
    )
    return weekly_df.withColumns(
        {
            "next_units": zero_if_null(F.sum("units").over(next_week_window)),
            "runs_out_next": zero_if_null(F.sum("days_out").over(next_week_window)) > 0,
            "days_known": F.sum("days").over(shelf_window),
            "usual_pace": _weekly_sales_rate(shelf_window),
            "recent_pace": _weekly_sales_rate(
                shelf_window.rangeBetween(1 - _RECENT_WEEKS, 0)
            ),
            "out_share": avg(_indicator(col("days_out") > 0)).over(shelf_window),
            "is_out": _indicator(col("on_hand") <= 0),
            "refilled": _indicator(received_units > 0),
        }
    ).withColumn("refill_share", avg("refilled").over(shelf_window))


def _weekly_sales_rate(window: WindowSpec) -> Column:
    """Return the units sold per seven days, excluding out-of-stock days without sales."""
    available_days = F.sum(col("days") - col("days_idle")).over(window)
    return 7 * F.sum("pace").over(window) / greatest(available_days, lit(1))


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)

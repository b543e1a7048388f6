"""Backtest the weekly reorder policy against historical sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    weekday,
    when,
)

from shelfledger.functions.numbers import clamp_non_negative, zero_if_null, safe_divide
from shelfledger.operators.periods import trailing_sum
from shelfledger.operators.rows import with_parsed
from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.plans.planning.replenishment import (
    DEFAULT_POLICY,
    RECENT_DAYS,
    StockingPolicy,
)
from shelfledger.plans.planning.shelf_days import build_demand_days
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

_SUNDAY = 6
_COUNTERS = ("on_order", "lost_units", "ordered_units", "short_days", "stock_days")


def with_sunday_targets(
    shelf_days: DataFrame, as_of_date: date, policy: StockingPolicy
) -> DataFrame:
    """Add the ``target``, if any, that reorder_suggestions would have computed on each Sunday before ``as_of_date``."""
    sales = col("sales_quantity").cast("double")
    count, units, sum_squares = (
        trailing_sum(value, SHELF_KEYS, RECENT_DAYS)
        for value in (lit(1), sales, sales * sales)
    )
    shelf_days = shelf_days.withColumns(
        {"n": count, "units": units, "scatter": count * sum_squares - units * units}
    )
    stddev = sqrt(safe_divide(clamp_non_negative("scatter"), col("n") * (col("n") - 1)))
    is_order_day = (
        (weekday("date") == _SUNDAY)
        & (col("date") < as_of_date)
        & (col("n") >= policy.min_history_days)
    )
    target = policy.target_level(col("units") / col("n"), stddev)
    return shelf_days.withColumn(
        "target", when(is_order_day & col("inventory_quantity").isNotNull(), target)
    )


def simulate_replenishment(
    shelf_days: DataFrame, as_of_date: date, policy: StockingPolicy
) -> DataFrame:
    """Simulate each shelf from its first target through ``as_of_date``. The calendar bounds the step array's size."""
    shelf_window = Window.partitionBy(*SHELF_KEYS).orderBy("date")
    start_date = F.min(when(col("target").isNotNull(), col("date"))).over(shelf_window)
    fill_end_date = coalesce(
        date_sub(lead("date").over(shelf_window), 1), lit(as_of_date)
    )
    is_recorded = col("day") == col("date")
    is_start = col("day") == col("start_date")
    demand = clamp_non_negative(
        when(is_recorded & ~is_start, col("sales_quantity"))
    ).alias("demand")
    step = struct("day", demand, when(is_recorded, col("target")).alias("target"))
    shelves = (
        shelf_days.filter(col("date") <= as_of_date)
        .withColumns({"start_date": start_date, "until": fill_end_date})
        .filter(col("start_date").isNotNull())
        .withColumn("day", explode(sequence("date", "until")))
        .groupBy(*SHELF_KEYS, "start_date")
        .agg(
            F.max(when(is_start, clamp_non_negative("inventory_quantity"))).alias(
                "opening_stock"
            ),
            F.sum(demand).alias("demand_units"),
            sort_array(collect_list(step)).alias("steps"),
        )
    )
    arrival_weekday = (_SUNDAY + policy.delivery_days) % 7

    def simulate_day(state: Column, day: Column) -> Column:
        lost_units = clamp_non_negative(day["demand"] - state["stock"])
        received_units = zero_if_null(
            when(weekday(day["day"]) == arrival_weekday, state["on_order"])
        )
        stock = state["stock"] - day["demand"] + lost_units + received_units
        ordered_units = clamp_non_negative(day["target"] - stock)
        deltas = {
            "on_order": ordered_units - received_units,
            "lost_units": lost_units,
            "ordered_units": ordered_units,
            "short_days": (lost_units > 0).cast("bigint"),
            "stock_days": stock,
        }
        return struct(
            stock.alias("stock"),
            *((state[name] + deltas[name]).alias(name) for name in _COUNTERS),
        )

    initial_counters = (lit(0).cast("bigint").alias(name) for name in _COUNTERS)
    initial_state = struct(col("opening_stock").alias("stock"), *initial_counters)
    mean_stock = safe_divide(
        col("end.stock_days") - col("opening_stock"), size("steps") - 1
    )
    return with_parsed(
        shelves, "end", aggregate("steps", initial_state, simulate_day)
    ).select(
        *(*SHELF_KEYS, "start_date", "opening_stock", "demand_units"),
        *("end.lost_units", "end.ordered_units", "end.short_days"),
        mean_stock.alias("mean_stock"),
        col("end.stock").alias("closing_stock"),
    )


def replenishment_backtest(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    policy: StockingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replay historical sales under the weekly reorder policy to estimate lost sales and stock levels.

    Each shelf orders up to its target level every Sunday. Orders arrive at the end of the day after the
    policy's lead time has elapsed, and demand that exceeds the simulated stock counts as lost sales.
    """
    if policy.days_between_orders != 7 or not 1 <= policy.delivery_days <= 7:
        raise ValueError(
            "only weekly orders that arrive within 1 to 7 days can be replayed"
        )
    shelf_days = build_demand_days(Sources(spark, source_dir), rules)
    as_of_date = rules.planning_date
    return simulate_replenishment(
        with_sunday_targets(shelf_days, as_of_date, policy), as_of_date, policy
    )

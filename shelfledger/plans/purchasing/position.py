"""The inventory_position table: daily stock on hand, on order and overdue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from shelfledger.functions.clock import add_hours
from shelfledger.functions.numbers import clamp_non_negative
from shelfledger.operators.periods import Calendar, sum_periods
from shelfledger.plans.dimensions import SHELF_KEYS, build_report_calendar
from shelfledger.plans.purchasing.orders import get_order_deliveries, get_placed_orders
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import resolve_output_dir
from shelfledger.sinks.layouts import TableSpec, by_day
from shelfledger.sinks.tables import published_table
from shelfledger.sources.reader import Sources
from shelfledger.sources.schemas import STOCK_SOURCES

INVENTORY_POSITION = TableSpec(
    "inventory_position",
    """
    date date, location_id bigint, variant_id bigint, on_hand bigint, on_order bigint, overdue_units bigint,
    inventory_position bigint
    """,
    by_day("date"),
    key=("date", *SHELF_KEYS),
)


def build_open_order_periods(
    orders: DataFrame, deliveries: DataFrame, rules: Rules
) -> DataFrame:
    """Build each order's periods of constant ``on_order`` quantity, plus separate periods for its overdue units."""

    def to_local_date(timestamp_col: str) -> Column:
        return add_hours(col(timestamp_col), rules.local_shift_hours).cast("date")

    order_columns = ("order_id", *SHELF_KEYS, "due_date", "cancelled_at")
    placements = orders.select(
        *order_columns,
        to_local_date("ordered_at").alias("start_date"),
        col("quantity").alias("change")
    )
    changes = placements.union(
        deliveries.select(*order_columns, to_local_date("received_at"), -col("units"))
    )
    order_window = Window.partitionBy("order_id").orderBy("start_date")
    exclusive_end = least(
        lead("start_date").over(order_window),
        to_local_date("cancelled_at"),
        lit(date.max),
    )
    periods = (
        changes.groupBy(*order_columns, "start_date")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "units": F.sum("change").over(order_window),
                "end_date": date_sub(exclusive_end, 1),
            }
        )
        .filter(col("units") > 0)
    )

    def build_period(start: Column, on_order: Column, overdue: Column) -> Column:
        return struct(
            start.alias("start_date"),
            on_order.alias("on_order"),
            overdue.alias("overdue_units"),
        )

    overdue_start = greatest(
        "start_date", coalesce(date_add("due_date", 1), lit(date.max))
    )
    period_structs = array(
        build_period(col("start_date"), col("units"), lit(0)),
        build_period(overdue_start, lit(0), col("units")),
    )
    return periods.select(*SHELF_KEYS, "end_date", inline(period_structs))


def compute_daily_position(
    stock_periods: DataFrame, order_periods: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum stock and open order periods per shelf before expanding them to daily rows."""
    quantity = col("inventory_quantity")
    levels = stock_periods.withColumns(
        {"stock_rows": lit(1), "known_levels": quantity.isNotNull().cast("int")}
    )
    sum_columns = (
        "stock_rows",
        "known_levels",
        "inventory_quantity",
        "on_order",
        "overdue_units",
    )
    periods = sum_periods(
        levels.unionByName(order_periods, allowMissingColumns=True),
        SHELF_KEYS,
        calendar,
        sum_columns,
    )
    has_known_level = col("known_levels") > 0
    return calendar.expand(
        periods.filter((col("stock_rows") > 0) | (col("on_order") > 0))
    ).withColumns(
        {
            "on_hand": when(has_known_level, quantity),
            "inventory_position": when(
                has_known_level, clamp_non_negative(quantity) + col("on_order")
            ),
        }
    )


def publish_inventory_position(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create or overwrite daily stock on hand, on order and overdue, to find shortages that no open order covers.

    An order is open from its local order date until it is fully delivered or cancelled. Depots and unknown locations
    are included. ``on_hand`` and ``inventory_position`` are null when a shelf's stock level is unknown.
    """
    sources = Sources(spark, source_dir)
    sources.check([*STOCK_SOURCES, "purchase_orders", "goods_receipts"])
    orders = get_placed_orders(sources).dropna(subset=SHELF_KEYS)
    order_periods = build_open_order_periods(
        orders, get_order_deliveries(orders, sources), rules
    )
    table = published_table(
        spark, resolve_output_dir(spark, target), INVENTORY_POSITION
    )
    table.replace(
        compute_daily_position(
            build_stock_periods(sources, rules),
            order_periods,
            build_report_calendar(sources, rules),
        )
    )
    return table.read()

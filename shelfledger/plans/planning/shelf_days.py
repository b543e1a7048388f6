"""Daily closing stock and sales, with exactly one row per day, shop and variant."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lag, struct, when

from shelfledger.functions.numbers import zero_if_null
from shelfledger.operators.periods import (
    Calendar,
    collect_daily_series,
    value_on_date,
    trailing_sum,
)
from shelfledger.plans.dimensions import (
    SHELF_KEYS,
    build_report_calendar,
    num_tasks_for_shelf_days,
)
from shelfledger.plans.sales.lines import (
    filter_sales_with_location,
    get_lines_with_refunds,
    get_sold_lines,
    filter_orders_to_calendar,
)
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

_DEMAND_MEASURES = ("sales_quantity",)
_NET_MEASURES = ("sales_quantity", "refund_quantity", "net_quantity")
_TRAILING_WINDOW_DAYS = {"net_3_days": 3, "net_7_days": 7, "net_28_days": 28}


def build_shelf_days(
    periods: DataFrame,
    order_lines: DataFrame,
    calendar: Calendar,
    measures: Sequence[str],
    num_tasks: int,
) -> DataFrame:
    """Expand stock periods to daily rows and add the summed order line ``measures``, defaulting to 0.

    Sales without a location or a matching stock row are excluded. The output is partitioned by shelf
    into ``num_tasks`` partitions, so per-shelf windows and aggregations need no further shuffle.
    """
    daily_sales = (
        filter_sales_with_location(order_lines)
        .groupBy(*SHELF_KEYS, col("local_order_date").alias("date"))
        .agg(struct(*(F.sum(name).alias(name) for name in measures)).alias("sums"))
    )
    series = collect_daily_series(
        daily_sales.repartition(num_tasks, *SHELF_KEYS), SHELF_KEYS, sales=col("sums")
    )
    with_series = periods.repartition(num_tasks, *SHELF_KEYS).join(
        series, list(SHELF_KEYS), "left"
    )
    shelf_days = calendar.expand(with_series).withColumn(
        "sales", value_on_date("sales")
    )
    return shelf_days.withColumns(
        {name: zero_if_null(col("sales")[name]) for name in measures}
    ).drop("sales")


def opening_quantity() -> Column:
    """Return a shelf's closing stock from the previous day, or null if that day has no row."""
    shelf_window = Window.partitionBy(*SHELF_KEYS).orderBy("date")
    return when(
        lag("date").over(shelf_window) == date_sub("date", 1),
        lag("inventory_quantity").over(shelf_window),
    )


def build_demand_days(
    sources: Sources, rules: Rules, calendar: Calendar | None = None
) -> DataFrame:
    """Build daily shelf rows with units sold before refunds. ``calendar`` defaults to the full report calendar."""
    periods = build_stock_periods(sources, rules, within=calendar)
    calendar = calendar or build_report_calendar(sources, rules)
    order_lines = get_sold_lines(
        filter_orders_to_calendar(calendar, sources, rules), rules
    )
    return build_shelf_days(
        periods,
        order_lines,
        calendar,
        _DEMAND_MEASURES,
        num_tasks_for_shelf_days(sources, calendar),
    )


def build_net_sales_days(
    sources: Sources, rules: Rules, calendar: Calendar | None = None
) -> DataFrame:
    """Build daily shelf rows with sold, refunded and net units, plus net units over the previous 3, 7 and 28 days.

    A trailing sum is null if the shelf has no rows in the window, or the window begins before the report start date.
    """
    periods = build_stock_periods(sources, rules, within=calendar)
    calendar = calendar or build_report_calendar(sources, rules)
    order_lines = get_lines_with_refunds(
        filter_orders_to_calendar(calendar, sources, rules), rules
    )
    shelf_days = build_shelf_days(
        periods,
        order_lines,
        calendar,
        _NET_MEASURES,
        num_tasks_for_shelf_days(sources, calendar),
    )
    return shelf_days.withColumns(
        {
            name: when(
                col("date") >= rules.report_start + timedelta(days=window_days),
                trailing_sum(col("net_quantity"), SHELF_KEYS, window_days),
            )
            for name, window_days in _TRAILING_WINDOW_DAYS.items()
        }
    )


def location_sku_daily(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stock, sales and trailing sales per day, shop and variant, counting each sale once."""
    return build_net_sales_days(Sources(spark, source_dir), rules).select(
        "date",
        "location_id",
        "location_code",
        "msa",
        "variant_id",
        "inventory_quantity",
        *_NET_MEASURES,
        *_TRAILING_WINDOW_DAYS
    )

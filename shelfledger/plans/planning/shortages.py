"""Stockout analysis: lost sales, stockout causes and phantom inventory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, greatest, when

from shelfledger.functions.clock import week_start
from shelfledger.functions.labels import normalize_text
from shelfledger.functions.numbers import safe_divide, total
from shelfledger.operators.tasks import num_tasks_for_tables
from shelfledger.plans.catalog.history import (
    split_periods_by_version,
    build_version_history,
)
from shelfledger.plans.catalog.snapshot import (
    UNDELIVERABLE_STATUSES,
    build_daily_catalog,
)
from shelfledger.plans.dimensions import (
    SHELF_KEYS,
    build_report_calendar,
    num_tasks_for_shelf_days,
)
from shelfledger.plans.planning.shelf_days import build_demand_days, opening_quantity
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

# Minimum number of days with sales needed to estimate a shelf's daily sale probability.
_MIN_SELLING_DAYS = 5


def estimate_lost_sales(shelf_days: DataFrame) -> DataFrame:
    """Estimate the units lost on stockout days from each shelf's sales rate on in-stock days.

    A day is a stockout if opening and closing stock are both zero or below, and in stock if both are positive.
    """
    opening = col("opening_quantity")
    closing = col("inventory_quantity")
    is_in_stock = (opening > 0) & (closing > 0)
    daily_rate = safe_divide(col("stocked_units"), col("stocked_days"))
    return (
        shelf_days.withColumn("opening_quantity", opening_quantity())
        .groupBy(*SHELF_KEYS)
        .agg(
            count_if((opening <= 0) & (closing <= 0)).alias("empty_days"),
            count_if(is_in_stock).alias("stocked_days"),
            total(when(is_in_stock, col("sales_quantity"))).alias("stocked_units"),
        )
        .filter(col("empty_days") > 0)
        .withColumns(
            {"daily_rate": daily_rate, "lost_units": daily_rate * col("empty_days")}
        )
    )


def count_stockout_days_by_cause(shelf_days: DataFrame) -> DataFrame:
    """Count the shelf days that ended out of stock, per week, market area and first matching cause.

    The cause is the day's ``supplier_status`` if it blocks deliveries; otherwise 'area_wide' if no shop in
    the area had the variant, or 'local' if a transfer could have helped.
    """
    status = normalize_text(col("supplier_status"))
    stock = col("inventory_quantity")
    availability = shelf_days.groupBy(
        "variant_id", "msa", "date", status.alias("status")
    ).agg(count_if(stock <= 0).alias("out"), count_if(stock > 0).alias("stocked"))
    cause = (
        when(col("status").isin(*UNDELIVERABLE_STATUSES), col("status"))
        .when(col("stocked") == 0, "area_wide")
        .otherwise("local")
    )
    return (
        availability.filter(col("out") > 0)
        .groupBy(
            week_start(col("date")).alias("week_start"), "msa", cause.alias("cause")
        )
        .agg(
            F.sum("out").alias("out_days"),
            count_distinct("variant_id").alias("variant_count"),
        )
    )


def detect_phantom_inventory(
    shelf_days: DataFrame, as_of_date: date, max_chance: float
) -> DataFrame:
    """Return shelves in stock on ``as_of_date`` with an improbably long run of in-stock days since their last sale.

    A shelf's daily sale probability is the fraction of days with sales among its days with stock or sales,
    up to the last sale, with add-one (Laplace) smoothing. Demand may simply have ended, though, so a second
    test applies: given the shelf's earlier share of the variant's selling days across all shops, it must
    also be improbable that the shelf got none of the ``sales_elsewhere`` since then.
    """
    stock = col("inventory_quantity")
    has_sales = col("sales_quantity") > 0
    is_after_last_sale = col("date") > col("last_sale_date")
    chain_selling_days_after, chain_selling_days_before = (
        total(when(in_period, col("selling_shops")))
        for in_period in (is_after_last_sale, ~is_after_last_sale)
    )
    shelf_rate_p_value = F.pow(
        1 - (count_if(has_sales) + 1) / (count_if(~is_after_last_sale) + 2),
        count_if(is_after_last_sale),
    )
    chain_share_p_value = F.pow(
        1 - count_if(has_sales) / (chain_selling_days_before + 1),
        chain_selling_days_after,
    )
    shelves = (
        shelf_days.filter((col("date") <= as_of_date) & ((stock > 0) | has_sales))
        .withColumn(
            "last_sale_date",
            F.max(when(has_sales, col("date"))).over(Window.partitionBy(*SHELF_KEYS)),
        )
        .withColumn(
            "selling_shops",
            count_if(has_sales).over(Window.partitionBy("variant_id", "date")),
        )
        .groupBy(*SHELF_KEYS, "last_sale_date")
        .agg(
            F.max(when(col("date") == as_of_date, stock)).alias("on_hand"),
            count_if(has_sales).alias("selling_days"),
            count_if(is_after_last_sale).alias("quiet_days"),
            chain_selling_days_after.alias("sales_elsewhere"),
            greatest(shelf_rate_p_value, chain_share_p_value).alias("chance"),
        )
    )
    has_enough_history = col("selling_days") >= _MIN_SELLING_DAYS
    return shelves.filter(
        (col("on_hand") > 0) & has_enough_history & (col("chance") < max_chance)
    )


def lost_sales_estimate(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the unit sales lost to stockouts for each shop and variant."""
    return estimate_lost_sales(build_demand_days(Sources(spark, source_dir), rules))


def stockout_causes(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count weekly stockout days by cause, to separate supplier failures from internal distribution problems."""
    sources = Sources(spark, source_dir)
    calendar = build_report_calendar(sources, rules)
    num_tasks = max(
        num_tasks_for_shelf_days(sources, calendar),
        num_tasks_for_tables(sources.product_loads),
    )
    versions = build_version_history(build_daily_catalog(sources, rules), num_tasks)
    periods = build_stock_periods(sources, rules).repartition(num_tasks, "variant_id")
    return count_stockout_days_by_cause(
        calendar.expand(split_periods_by_version(periods, versions, "supplier_status"))
    )


def phantom_stock(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_chance: float = 0.001,
) -> DataFrame:
    """Find likely missing stock: shelves recorded as in stock that stopped selling while other shops kept selling."""
    sources = Sources(spark, source_dir)
    num_tasks = num_tasks_for_shelf_days(sources, build_report_calendar(sources, rules))
    # Partition by variant so that the per-shelf and per-date windows share one shuffle.
    shelf_days = build_demand_days(sources, rules).repartition(num_tasks, "variant_id")
    return detect_phantom_inventory(shelf_days, rules.planning_date, max_chance)

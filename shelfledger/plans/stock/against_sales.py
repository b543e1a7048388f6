"""Reconciliation of stock readings against sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.functions.clock import week_start
from shelfledger.functions.numbers import clamp_non_negative, total
from shelfledger.operators.sliced import join_as_of
from shelfledger.operators.tasks import num_tasks_for_tables
from shelfledger.plans.dimensions import SHELF_KEYS, get_stocked_variants
from shelfledger.plans.sales.lines import filter_sales_with_location, get_sold_lines
from shelfledger.plans.stock.movements import (
    STOCKED_ITEM_KEYS,
    compute_stock_movements,
    get_stock_readings,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources


def with_stock_as_of_sale(
    lines: DataFrame, readings: DataFrame, variants: DataFrame, num_tasks: int
) -> DataFrame:
    """As-of join each sales line to its shelf's latest reading at or before the sale, with no lookback limit."""
    sale_columns = [
        "line_id",
        "sales_location_id",
        "variant_id",
        "sold_at",
        "sales_quantity",
    ]
    sales = materialize(
        lines.join(variants, "variant_id", "left").select(
            *sale_columns, "inventory_item_id"
        )
    )
    stock_history = readings.withColumnsRenamed(
        {"location_id": "sales_location_id", "quantity": "stock_before"}
    )
    join_keys = ["inventory_item_id", "sales_location_id"]
    sales_with_stock = join_as_of(
        sales, stock_history, join_keys, at="sold_at", time="read_at", tasks=num_tasks
    )
    is_oversold = col("sales_quantity") > col("stock_before")
    return sales_with_stock.select(
        *sale_columns, "read_at", "stock_before", is_oversold.alias("oversold")
    )


def compute_weekly_shrinkage(
    movements: DataFrame, lines: DataFrame, variants: DataFrame, first_week: date
) -> DataFrame:
    """Compute units added, removed and sold per shelf and UTC week, and the removals not explained by sales."""
    change = col("quantity_change")
    weekly_movements = (
        movements.groupBy(
            *STOCKED_ITEM_KEYS, week_start(col("read_at")).alias("week_start")
        )
        .agg(
            F.sum(clamp_non_negative(change)).alias("added"),
            F.sum(clamp_non_negative(-change)).alias("removed"),
        )
        .join(variants, "inventory_item_id")
        .select("week_start", *SHELF_KEYS, "added", "removed")
    )
    sales = filter_sales_with_location(lines).select(
        week_start(col("sold_at")).alias("week_start"), *SHELF_KEYS, "sales_quantity"
    )
    return (
        weekly_movements.unionByName(sales, allowMissingColumns=True)
        .filter(col("week_start") >= first_week)
        .groupBy("week_start", *SHELF_KEYS)
        .agg(
            total("added").alias("units_added"),
            total("removed").alias("units_removed"),
            total("sales_quantity").alias("units_sold"),
        )
        .withColumn("unexplained_units", col("units_removed") - col("units_sold"))
    )


def stock_at_sale_time(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each sale with the last known stock level, to detect sales from shelves recorded as out of stock."""
    sources = Sources(spark, source_dir)
    readings = get_stock_readings(sources.inventory_levels)
    num_tasks = num_tasks_for_tables(sources.inventory_levels, sources.order_line_items)
    return with_stock_as_of_sale(
        get_sold_lines(sources, rules),
        readings,
        get_stocked_variants(sources),
        num_tasks,
    )


def shrinkage_reconciliation(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile weekly stock decreases against units sold, to detect theft, spoilage and recording errors."""
    sources = Sources(spark, source_dir)
    movements = compute_stock_movements(get_stock_readings(sources.inventory_levels))
    first_monday, _ = rules.whole_weeks
    return compute_weekly_shrinkage(
        movements,
        get_sold_lines(sources, rules),
        get_stocked_variants(sources),
        first_monday,
    )

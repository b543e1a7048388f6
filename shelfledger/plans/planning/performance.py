"""Inventory performance metrics: sell-through and dead stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, max_by, when

from shelfledger.functions.clock import week_start
from shelfledger.functions.money import VALUE_AT_COST_TYPE
from shelfledger.functions.numbers import clamp_non_negative, safe_divide
from shelfledger.plans.catalog.history import get_current_versions
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.plans.planning.shelf_days import build_demand_days
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

_DEAD_STOCK_DAYS = 28


def compute_weekly_sell_through(shelf_days: DataFrame) -> DataFrame:
    """Compute sell-through and end-of-day in-stock rates per week, market area and variant.

    Days with a null inventory quantity are excluded.
    """
    shelf_weeks = (
        shelf_days.filter(col("inventory_quantity").isNotNull())
        .groupBy(*SHELF_KEYS, "msa", week_start(col("date")).alias("week_start"))
        .agg(
            F.sum("sales_quantity").alias("sold"),
            max_by(clamp_non_negative("inventory_quantity"), "date").alias("closing"),
            count_if(col("inventory_quantity") > 0).alias("days_in_stock"),
            count("*").alias("days"),
        )
    )
    return shelf_weeks.groupBy("week_start", "msa", "variant_id").agg(
        count("*").alias("location_count"),
        F.sum("sold").alias("units_sold"),
        F.sum("closing").alias("closing_units"),
        safe_divide(F.sum("sold"), F.sum("sold") + F.sum("closing")).alias(
            "sell_through"
        ),
        safe_divide(F.sum("days_in_stock"), F.sum("days")).alias("in_stock_rate"),
    )


def find_dead_stock(
    shelf_days: DataFrame, variants: DataFrame, as_of_date: date, idle_days: int
) -> DataFrame:
    """Return shelves that had stock but no sales on each of the ``idle_days`` days ending on ``as_of_date``."""
    stock = col("inventory_quantity")
    sold = col("sales_quantity")
    is_recent = datediff(lit(as_of_date), "date").between(0, idle_days - 1)
    shelves = shelf_days.groupBy(*SHELF_KEYS).agg(
        count_if(is_recent & (stock > 0) & (sold == 0)).alias("idle_days"),
        F.max(when(col("date") == as_of_date, stock)).alias("on_hand"),
        F.max(when(sold > 0, col("date"))).alias("last_sale_date"),
    )
    value = (col("on_hand") * col("unit_cost")).cast(VALUE_AT_COST_TYPE)
    return (
        shelves.filter(col("idle_days") == idle_days)
        .join(variants, "variant_id", "left")
        .select(
            *SHELF_KEYS,
            "on_hand",
            "last_sale_date",
            "supplier_status",
            "unit_cost",
            value.alias("tied_up_value")
        )
    )


def weekly_sell_through(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the weekly sell-through and in-stock rate of each variant in each market area."""
    return compute_weekly_sell_through(
        build_demand_days(Sources(spark, source_dir), rules)
    )


def dead_stock(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    idle_days: int = _DEAD_STOCK_DAYS,
) -> DataFrame:
    """Report stock with no sales for ``idle_days`` (four weeks by default), with its value at cost."""
    sources = Sources(spark, source_dir)
    variants = get_current_versions(build_daily_catalog(sources, rules))
    return find_dead_stock(
        build_demand_days(sources, rules), variants, rules.planning_date, idle_days
    )

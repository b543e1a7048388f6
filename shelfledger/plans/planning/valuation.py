"""Inventory and sales valued at the unit cost in effect on each day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, when

from shelfledger.functions.clock import month_start
from shelfledger.functions.money import (
    AMOUNT_TYPE,
    VALUE_AT_COST_TYPE,
    truncate_to_cents,
)
from shelfledger.functions.numbers import (
    clamp_non_negative,
    zero_if_null,
    safe_divide,
    total,
)
from shelfledger.plans.catalog.history import (
    split_periods_by_version,
    build_version_history,
    with_version_attributes,
)
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.dimensions import build_report_calendar, num_tasks_for_shelf_days
from shelfledger.plans.planning.shelf_days import build_shelf_days
from shelfledger.plans.sales.lines import get_net_sales_lines, get_lines_with_refunds
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources


def build_costed_periods(
    sources: Sources, versions: DataFrame, rules: Rules
) -> DataFrame:
    """Split stock periods by catalog version so that each has a single ``macro_category`` and ``unit_cost``.

    Both are null before the variant is first listed. ``stock_value`` treats negative stock as zero.
    """
    periods = split_periods_by_version(
        build_stock_periods(sources, rules), versions, "macro_category", "unit_cost"
    )
    return periods.withColumn(
        "stock_value", clamp_non_negative("inventory_quantity") * col("unit_cost")
    )


def compute_stock_value_by_category(daily_stock: DataFrame) -> DataFrame:
    """Aggregate positive stock, its value and the units without a cost by date, location and category."""
    units = col("inventory_quantity")
    return (
        daily_stock.filter(units > 0)
        .groupBy("date", "location_id", "macro_category")
        .agg(
            count("*").alias("variant_count"),
            F.sum(units).alias("units"),
            total("stock_value").cast(VALUE_AT_COST_TYPE).alias("stock_value"),
            total(when(col("unit_cost").isNull(), units)).alias("uncosted_units"),
        )
    )


def compute_turnover_by_category(shelf_days: DataFrame) -> DataFrame:
    """Compute inventory turnover (cost of net sales / average stock value) by month, location and category.

    Rows with a null unit cost or inventory quantity are excluded.
    """
    daily_totals = (
        shelf_days.dropna(subset=["unit_cost", "inventory_quantity"])
        .groupBy("date", "location_id", "macro_category")
        .agg(
            # Most days have no sales, so nulling out zeros avoids slow decimal arithmetic.
            total(nullif("net_quantity", lit(0)) * col("unit_cost")).alias("sold"),
            F.sum("stock_value").alias("held"),
        )
    )
    avg_stock_value = safe_divide(F.sum("held"), count("*"))
    return daily_totals.groupBy(
        month_start(col("date")).alias("month_start"), "location_id", "macro_category"
    ).agg(
        count("*").alias("days_counted"),
        F.sum("sold").cast(VALUE_AT_COST_TYPE).alias("cost_of_sales"),
        avg_stock_value.alias("average_stock_value"),
        safe_divide(F.sum("sold"), avg_stock_value).alias("turnover"),
    )


def compute_gmroi_by_variant(
    daily_stock: DataFrame, sales_lines: DataFrame
) -> DataFrame:
    """Compute each stocked variant's gross margin return on inventory (GMROI), annualized from its days in stock.

    Only stock and sales with a positive ``unit_cost`` are included.
    """
    unit_cost = col("unit_cost")
    stock_totals = (
        daily_stock.filter(col("stock_value") > 0)
        .groupBy("variant_id")
        .agg(
            count_distinct("date").alias("days_held"),
            F.sum("stock_value").alias("value_days"),
        )
    )
    margin = col("net_sales") - truncate_to_cents(unit_cost * col("net_quantity"))
    margin_totals = (
        sales_lines.filter(unit_cost > 0)
        .groupBy("variant_id")
        .agg(F.sum(margin).alias("margin"))
    )
    return stock_totals.join(margin_totals, "variant_id", "left").select(
        "variant_id",
        "days_held",
        safe_divide(col("value_days"), col("days_held")).alias("average_stock_value"),
        zero_if_null("margin").cast(AMOUNT_TYPE).alias("gross_margin"),
        (safe_divide(zero_if_null("margin"), col("value_days")) * 365).alias(
            "yearly_return"
        ),
    )


def inventory_valuation(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return closing stock valued at each day's unit cost, by shop and category."""
    sources = Sources(spark, source_dir)
    periods = build_costed_periods(
        sources, build_version_history(build_daily_catalog(sources, rules)), rules
    )
    return compute_stock_value_by_category(
        build_report_calendar(sources, rules).expand(periods)
    )


def inventory_turnover(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly inventory turnover at cost, by shop and category."""
    sources = Sources(spark, source_dir)
    periods = build_costed_periods(
        sources, build_version_history(build_daily_catalog(sources, rules)), rules
    )
    sales_lines = get_lines_with_refunds(sources, rules)
    calendar = build_report_calendar(sources, rules)
    shelf_days = build_shelf_days(
        periods,
        sales_lines,
        calendar,
        ["net_quantity"],
        num_tasks_for_shelf_days(sources, calendar),
    )
    return compute_turnover_by_category(shelf_days)


def margin_return_on_stock(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each variant's gross margin per unit of inventory value (GMROI), to identify profitable stock."""
    sources = Sources(spark, source_dir)
    versions = materialize(build_version_history(build_daily_catalog(sources, rules)))
    periods = build_costed_periods(sources, versions, rules)
    sales_lines = with_version_attributes(
        get_net_sales_lines(sources, rules), versions, "local_order_date", "unit_cost"
    )
    return compute_gmroi_by_variant(
        build_report_calendar(sources, rules).expand(periods), sales_lines
    )

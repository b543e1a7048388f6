"""Audits that locate duplicated or dropped rows and units in the nightly pipeline."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from shelfledger.functions.numbers import safe_divide, total
from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.tasks import repartition_by_keys
from shelfledger.plans.catalog.snapshot import is_catalog_skewed, build_daily_catalog
from shelfledger.plans.dimensions import (
    SHELF_KEYS,
    get_location_codes,
    get_report_days,
    get_stocked_variants,
)
from shelfledger.plans.planning.shelf_days import build_net_sales_days
from shelfledger.plans.publishing.dashboard import Dashboard
from shelfledger.plans.sales.fact import SALES_DAY, fact_rows, with_day_totals
from shelfledger.plans.sales.lines import filter_sales_with_location, get_sold_lines
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.plans.stock.updates import (
    enrich_and_filter_updates,
    build_closing_intervals,
    stock_log,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.session import run_concurrently
from shelfledger.sources.reader import Sources


def count_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct variants and null ``target_selection`` values (if the column exists) per stage."""

    def count_stage(name: str, df: DataFrame) -> DataFrame:
        has_selection = "target_selection" in df.columns
        null_count = (
            count_if(col("target_selection").isNull())
            if has_selection
            else lit(None).cast("bigint")
        )
        return df.agg(
            lit(name).alias("stage"),
            count("*").alias("row_count"),
            count_distinct("variant_id").alias("variant_count"),
            null_count.alias("missing_selection"),
        )

    return reduce(
        DataFrame.union, (count_stage(name, df) for name, df in stages.items())
    )


def reconcile_units(lines: DataFrame, dashboard: Dashboard) -> DataFrame:
    """Reconcile daily units across order lines, the sales fact and the dashboard.

    Dashboard units are summed both deduplicated per shelf and over all published rows.
    """
    shelf_sales = (
        dashboard.days()
        .groupBy(*SHELF_KEYS, "date", "sku_sales_quantity")
        .agg(F.sum("row_count").alias("row_count"))
    )
    units = col("sku_sales_quantity")
    stages = (
        lines.select(
            col("local_order_date").alias("date"),
            col("sales_quantity").alias("ordered_units"),
        ),
        dashboard.buyers.select("date", col("sold").alias("fact_units")),
        shelf_sales.select(
            "date",
            units.alias("kept_units"),
            (units * col("row_count")).alias("published_units"),
        ),
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stages)
    return (
        combined.groupBy("date")
        .agg(*(total(name).alias(name) for name in combined.drop("date").columns))
        .withColumn("overcount", col("published_units") - col("ordered_units"))
    )


def find_sales_without_stock(
    lines: DataFrame, stock_periods: DataFrame, sources: Sources, rules: Rules
) -> DataFrame:
    """Return daily sales per shelf that have a location but no stock row, with the first matching reason."""
    reason = (
        when(col("location_code").isNull(), "unknown_location")
        .when(col("location_code").isin(*rules.excluded_locations), "excluded_location")
        .when(col("inventory_item_id").isNull(), "unknown_variant")
        .otherwise("no_stock_record")
    )
    sales = (
        filter_sales_with_location(lines)
        .groupBy(*SHELF_KEYS, col("local_order_date").alias("date"))
        .agg(count("*").alias("line_count"), F.sum("sales_quantity").alias("units"))
        .join(
            get_report_days(sources, rules).withColumn("is_reported", lit(True)),
            "date",
            "left",
        )
    )
    has_stock_row = col("is_reported") & col("date").between(
        col("start_date"), col("end_date")
    )
    return (
        join_aggregate(
            sales, stock_periods, SHELF_KEYS, "left_anti", where=has_stock_row
        )
        .join(get_location_codes(sources), "location_id", "left")
        .join(get_stocked_variants(sources), "variant_id", "left")
        .select("date", *SHELF_KEYS, "line_count", "units", reason.alias("reason"))
    )


def compare_trailing_sales(
    shelf_days: DataFrame, dashboard_days: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compare the dashboard's trailing 7-day shelf sales with deduplicated sales, per day and location."""
    join_keys = [*SHELF_KEYS, "date"]
    reported = col("last_7_days_sku_sales")
    actual = col("net_7_days")
    return (
        repartition_by_keys(
            shelf_days.filter(actual.isNotNull()), join_keys, num_partitions
        )
        .join(
            repartition_by_keys(
                dashboard_days.select(*join_keys, reported), join_keys, num_partitions
            )
            .distinct()
            .hint("merge"),
            join_keys,
        )
        .groupBy("date", "location_id")
        .agg(
            count("*").alias("shelf_count"),
            count_if(reported != actual).alias("misstated_shelves"),
            F.sum(reported).alias("shown_units"),
            F.sum(actual).alias("true_units"),
            safe_divide(F.sum(reported), F.sum(actual)).alias("inflation"),
        )
    )


def stage_row_counts(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows and missing catalog attributes at each pipeline stage to detect row loss and fan-out."""
    sources = Sources(spark, source_dir)
    catalog = build_daily_catalog(sources, rules)
    is_skewed = is_catalog_skewed(sources, rules)
    fact_columns = (
        "sku_price",
        "customer_name",
        "sales_quantity",
        "refund_quantity",
        "target_selection",
    )
    stock, fact = run_concurrently(
        spark,
        lambda: materialize(build_stock_periods(sources, rules)),
        lambda: materialize(
            fact_rows(sources, catalog, rules, is_skewed).select(
                *SALES_DAY, *fact_columns
            )
        ),
    )
    dashboard = Dashboard.of(stock, fact, catalog, sources, rules, is_crowded=is_skewed)
    return count_stages(
        {
            "inventory_updates": enrich_and_filter_updates(
                stock_log(sources), sources, rules
            ),
            "inventory_last_per_day": build_closing_intervals(sources, rules),
            "daily_inventory": dashboard.calendar.expand(stock),
            "product_daily_snapshot": catalog,
            "sales_fact": fact,
            "sales_day_totals": with_day_totals(fact),
            "inventory_sales_master": dashboard.rows(),
        }
    )


def sales_reconciliation(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare daily ordered units with dashboard units to show how many the pipeline duplicates or drops."""
    sources = Sources(spark, source_dir)
    return reconcile_units(
        get_sold_lines(sources, rules), Dashboard.read(sources, rules)
    )


def sales_without_stock(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report sales with a location that the dashboard omits because no stock row matches, with the reason."""
    sources = Sources(spark, source_dir)
    return find_sales_without_stock(
        get_sold_lines(sources, rules),
        build_stock_periods(sources, rules),
        sources,
        rules,
    )


def trailing_sales_inflation(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how much the dashboard overstates trailing 7-day sales before they are used for replenishment."""
    sources = Sources(spark, source_dir)
    dashboard = Dashboard.read(sources, rules)
    return compare_trailing_sales(
        build_net_sales_days(sources, rules), dashboard.days(), dashboard.tasks
    )

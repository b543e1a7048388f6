"""Nightly full refresh of the published tables, written to directories or named tables."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfledger.functions.numbers import to_exact_decimal
from shelfledger.operators.periods import compute_daily_totals
from shelfledger.operators.profiles import profile_columns
from shelfledger.plans.catalog.snapshot import is_catalog_skewed, build_daily_catalog
from shelfledger.plans.dimensions import build_report_calendar, num_tasks_for_shelf_days
from shelfledger.plans.publishing.dashboard import (
    DAILY_INVENTORY_SALES,
    OVERSIZED_FIGURES,
    Dashboard,
    refill_dashboard,
)
from shelfledger.plans.publishing.product_inventory import (
    PRODUCT_INVENTORY,
    overwrite_inventory,
)
from shelfledger.plans.publishing.variant_sales import (
    HOURLY_VARIANT_SALES,
    aggregate_sales_by_time,
)
from shelfledger.plans.quality.source_rules import (
    UNPARSEABLE_ROWS,
    find_unparseable_rows,
)
from shelfledger.plans.sales.fact import fact_rows
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize, resolve_output_dir
from shelfledger.session import run_concurrently
from shelfledger.sinks.layouts import TableSpec
from shelfledger.sinks.named import NamedTable, OwnedTable
from shelfledger.sinks.tables import StoredTable, published_table
from shelfledger.sources.reader import Sources
from shelfledger.sources.schemas import DASHBOARD_SOURCES, SchemaMismatchError

# Returns the output table for a table spec.
TableFactory = Callable[[TableSpec], StoredTable | NamedTable]

# (table spec, date column, quantity column to sum) for each published table.
_CONTROL_TOTALS = (
    (PRODUCT_INVENTORY, "date", "inventory_quantity"),
    (HOURLY_VARIANT_SALES, "local_order_timestamp", "net_sales_quantity"),
    (DAILY_INVENTORY_SALES, "date", "last_7_days_sku_sales"),
)
# No published table uses these sales fact columns. Dropping them before materializing prunes them from all its joins.
_UNUSED_FACT_COLUMNS = ("order_id", "line_id", "unit_cost")


def rebuild_tables(sources: Sources, table: TableFactory, rules: Rules) -> None:
    """Overwrite the three published tables, computing shared intermediate results once."""
    calendar = build_report_calendar(sources, rules)
    catalog, is_skewed, num_tasks = run_concurrently(
        sources.spark,
        lambda: materialize(build_daily_catalog(sources, rules)),
        lambda: is_catalog_skewed(sources, rules),
        lambda: num_tasks_for_shelf_days(sources, calendar),
    )
    stock_periods, sales_fact = run_concurrently(
        sources.spark,
        lambda: materialize(build_stock_periods(sources, rules)),
        lambda: materialize(
            fact_rows(sources, catalog, rules, is_skewed).drop(*_UNUSED_FACT_COLUMNS)
        ),
    )
    build_dashboard = partial(
        Dashboard.of,
        stock_periods,
        sales_fact,
        catalog,
        sources,
        rules,
        calendar,
        is_skewed,
        num_tasks,
    )
    run_concurrently(
        sources.spark,
        lambda: overwrite_inventory(
            table(PRODUCT_INVENTORY),
            catalog,
            stock_periods,
            calendar,
            sources,
            is_skewed,
            num_tasks,
        ),
        lambda: table(HOURLY_VARIANT_SALES).replace(
            aggregate_sales_by_time(sales_fact, sources, rules)
        ),
        lambda: refill_dashboard(
            table(DAILY_INVENTORY_SALES), build_dashboard(), table(OVERSIZED_FIGURES)
        ),
    )


def compute_control_totals(table: TableFactory) -> DataFrame:
    """Compute the row count, distinct variant count and exact main quantity total per published table and date."""

    def compute_table_totals(
        layout: TableSpec, date_col: str, quantity_col: str
    ) -> DataFrame:
        df = (
            table(layout)
            .read()
            .withColumns(
                {
                    "date": col(date_col).cast("date"),
                    quantity_col: to_exact_decimal(quantity_col),
                }
            )
        )
        return compute_daily_totals(df, "variant_id", quantity_col).select(
            lit(layout.name).alias("table_name"),
            "date",
            "row_count",
            col("distinct_count").alias("variant_count"),
            col("total").alias("quantity_total"),
        )

    return reduce(
        DataFrame.union, (compute_table_totals(*config) for config in _CONTROL_TOTALS)
    )


def _named_table(spark: SparkSession, database: str, layout: TableSpec) -> NamedTable:
    return (OwnedTable if layout is DAILY_INVENTORY_SALES else NamedTable)(
        spark, database, layout
    )


def refresh_all_tables(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Validate the sources, rebuild the three published tables, and return control totals.

    ``as_of`` is the run timestamp in UTC and defaults to ``rules.as_of``. Tables are written as directories under
    ``target``, or as named tables in ``database`` if given. New directories are unpartitioned, so readers see no
    extra partition column; ``by_day`` partitions them by day, so merges and backfills rewrite only affected days.

    Nothing is written unless all sources and the existing dashboard table have the expected columns.
    Rows with an unparseable timestamp or price are reported in the unreadable_rows table under ``target``. Every
    write overwrites a whole table from the sources alone, so an interrupted run can safely be rerun.
    """
    sources, target = Sources(spark, source_dir), resolve_output_dir(spark, target)
    stored_table_factory = partial(published_table, spark, target, by_day=by_day)
    table = partial(_named_table, spark, database) if database else stored_table_factory
    sources.check([*DASHBOARD_SOURCES, "products"])
    table(DAILY_INVENTORY_SALES).check_definition()
    run_concurrently(
        spark,
        lambda: rebuild_tables(
            sources, table, replace(rules, as_of=as_of or rules.as_of)
        ),
        lambda: StoredTable(spark, target, UNPARSEABLE_ROWS).replace(
            find_unparseable_rows(sources)
        ),
    )
    return compute_control_totals(table)


def publish_named_tables(
    spark: SparkSession,
    source_dir: str,
    database: str,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish to the dashboard's existing named tables and return column profiles of the published data.

    product_inventory and hourly_variant_sales are dropped and recreated. daily_inventory_sales keeps its
    definition and location, and is overwritten with columns matched by position. Nothing is written unless
    ``as_of`` is given and both the sources and that table have the expected columns.
    """
    if as_of is None:
        raise ValueError("as_of, the moment of the run, must be given")
    sources = Sources(spark, source_dir)
    table = partial(_named_table, spark, database)
    sources.check(DASHBOARD_SOURCES)
    dashboard_table = table(DAILY_INVENTORY_SALES)
    if not dashboard_table.exists():
        raise SchemaMismatchError(f"there is no table {dashboard_table.name} to refill")
    dashboard_table.check_definition()
    rebuild_tables(sources, table, replace(rules, as_of=as_of))
    profiles = (
        profile_columns(spark.table(table(layout).name)).select(
            lit(layout.name).alias("table_name"), "*"
        )
        for layout, _, _ in _CONTROL_TOTALS
    )
    return reduce(DataFrame.union, profiles)

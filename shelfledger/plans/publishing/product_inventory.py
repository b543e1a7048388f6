"""The product_inventory table: the daily catalog joined with each shop's stock levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    inline_outer,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfledger.operators.periods import (
    Calendar,
    count_daily_duplicates,
    collect_daily_series,
    value_on_date,
)
from shelfledger.operators.tasks import num_tasks_for_tables
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.dimensions import build_report_calendar, num_tasks_for_shelf_days
from shelfledger.plans.stock.levels import build_stock_periods
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import resolve_output_dir
from shelfledger.sinks.layouts import TableSpec, by_day, day_partitions_between
from shelfledger.sinks.named import NamedTable
from shelfledger.sinks.tables import StoredTable, published_table
from shelfledger.sources.reader import Sources
from shelfledger.sources.schemas import STOCK_SOURCES

_SOURCES = (*STOCK_SOURCES, "product_loads")
# Each day is split into buckets that are hash-partitioned across tasks. Several per task balance the load better.
_PARTS_PER_TASK = 4
_LISTING_COLUMNS = (
    "product_name",
    "macro_category",
    "micro_category",
    "target_selection",
    "supplier_status",
)

PRODUCT_INVENTORY = TableSpec(
    "product_inventory",
    """
    date date, location_code string, variant_id bigint, product_title string, macro_category string,
    micro_category string, target_selection string, supplier_status string, inventory_quantity bigint
    """,
    by_day("date"),
    gather_rows=False,
)


def join_catalog_with_stock(
    catalog: DataFrame,
    periods: DataFrame,
    calendar: Calendar,
    num_tasks: int | None = None,
    folded: bool = False,
) -> DataFrame:
    """Left-join the catalog to stock by variant and date: one row per matching shop, or one with a null location.

    Stock levels are shuffled as one array per variant and day, whose size is bounded by the number of
    shops. The catalog's string columns are therefore duplicated only after the last shuffle.
    ``folded`` skips the explode and returns each catalog row once, with that array as ``levels``.

    Setting ``num_tasks`` avoids shuffling daily rows but keeps each variant in one task, so variants must not be skewed.
    """
    listings = catalog.select("variant_id", "date", *_LISTING_COLUMNS)
    if num_tasks:
        joined = _join_levels_by_variant(listings, periods, calendar, num_tasks)
    else:
        joined = listings.join(
            _collect_daily_levels(periods, calendar), ["variant_id", "date"], "left"
        )
    return joined if folded else _explode_shop_levels(joined)


def join_catalog_with_stock_by_day(
    catalog: DataFrame, periods: DataFrame, calendar: Calendar, num_tasks: int
) -> DataFrame:
    """Return the rows of ``join_catalog_with_stock`` with each day in a few tasks, for a date-partitioned write.

    A single shuffle clusters rows by date and co-locates each variant's levels and listings, with levels sorted first.
    """
    levels = _collect_daily_levels(
        periods.repartition(num_tasks, "variant_id"), calendar
    )
    buckets_per_day = 1 + _PARTS_PER_TASK * num_tasks // max(calendar.span, 1)
    combined = (
        catalog.unionByName(levels, allowMissingColumns=True)
        .withColumn("part", pmod(xxhash64("variant_id"), buckets_per_day))
        .repartition(num_tasks, "date", "part")
    )
    is_listing = col("levels").isNull()
    variant_day_window = Window.partitionBy("date", "part", "variant_id").orderBy(
        is_listing
    )
    filled_levels = first("levels").over(
        variant_day_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = combined.withColumn("shared", filled_levels).filter(is_listing)
    return _explode_shop_levels(
        joined.select(*catalog.columns, col("shared").alias("levels"))
    )


def num_tasks_for_inventory(sources: Sources, calendar: Calendar) -> int:
    """Return the table's task count, sized for daily stock rows or catalog listings, whichever needs more."""
    return max(
        num_tasks_for_shelf_days(sources, calendar),
        num_tasks_for_tables(sources.product_loads),
    )


def _collect_daily_levels(periods: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        calendar.expand(periods)
        .groupBy("variant_id", "date")
        .agg(
            collect_list(struct("location_code", "inventory_quantity")).alias("levels")
        )
    )


def _join_levels_by_variant(
    listings: DataFrame, periods: DataFrame, calendar: Calendar, num_tasks: int
) -> DataFrame:
    """Add ``levels`` to each listing. Both sides are expanded to daily rows only after partitioning by variant."""
    levels = _collect_daily_levels(
        periods.repartition(num_tasks, "variant_id"), calendar
    )
    series = collect_daily_series(levels, ["variant_id"], levels=col("levels"))
    # Force a sort-merge join: the series are far larger in memory than their shuffle size, so must not be broadcast.
    return (
        count_daily_duplicates(listings, ["variant_id"], num_tasks)
        .join(series.hint("merge"), "variant_id", "left")
        .withColumn("levels", value_on_date("levels"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*listings.columns, "levels")
    )


def _explode_shop_levels(listed: DataFrame) -> DataFrame:
    renamed = listed.withColumnRenamed("product_name", "product_title")
    return renamed.select(*renamed.drop("levels").columns, inline_outer("levels"))


def overwrite_inventory(
    table: StoredTable | NamedTable,
    catalog: DataFrame,
    periods: DataFrame,
    calendar: Calendar,
    sources: Sources,
    is_skewed: bool,
    num_shelf_tasks: int,
) -> None:
    """Overwrite the table from a materialized catalog. Named tables stage each listing once rather than per shop."""
    if table.has_partition_folders:
        table.replace(
            join_catalog_with_stock_by_day(
                catalog, periods, calendar, num_tasks_for_inventory(sources, calendar)
            )
        )
        return
    num_tasks = (
        None if is_skewed else max(num_shelf_tasks, num_tasks_for_tables(catalog))
    )
    if isinstance(table, NamedTable):
        table.replace(
            join_catalog_with_stock(catalog, periods, calendar, num_tasks, folded=True),
            unfold=_explode_shop_levels,
        )
    else:
        table.replace(join_catalog_with_stock(catalog, periods, calendar, num_tasks))


def publish_product_inventory(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create or overwrite product_inventory with the daily catalog and each shop's stock of each variant."""
    sources = Sources(spark, source_dir)
    sources.check(_SOURCES)
    table = published_table(spark, resolve_output_dir(spark, target), PRODUCT_INVENTORY)
    table.replace(build_product_inventory(sources, rules, table.has_partition_folders))
    return table.read()


def build_product_inventory(
    sources: Sources, rules: Rules, by_day: bool = True
) -> DataFrame:
    """Build all product_inventory rows, clustered by date if ``by_day`` is set."""
    catalog = build_daily_catalog(sources, rules)
    periods = build_stock_periods(sources, rules)
    calendar = build_report_calendar(sources, rules)
    if by_day:
        return join_catalog_with_stock_by_day(
            catalog, periods, calendar, num_tasks_for_inventory(sources, calendar)
        )
    return join_catalog_with_stock(catalog, periods, calendar)


def backfill_product_inventory(
    spark: SparkSession,
    source_dir: str,
    target: str,
    first_date: date,
    last_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild product_inventory from ``first_date`` to ``last_date`` inclusive, leaving other dates untouched.

    Only catalog loads in that range are read. Earlier stock updates are carried forward as one opening
    level per shelf. If the table is partitioned by day, files for other dates are not rewritten.
    """
    if first_date > last_date:
        raise ValueError(
            f"the first date {first_date} is after the last date {last_date}"
        )
    sources = Sources(spark, source_dir)
    sources.check(_SOURCES)
    product_loads = sources.product_loads.filter(
        col("load_date").cast("date").between(first_date, last_date)
    )
    calendar = build_report_calendar(sources, rules).between(first_date, last_date)
    sources = sources.with_tables(product_loads=product_loads)
    catalog = build_daily_catalog(sources, rules)
    periods = build_stock_periods(sources, rules, within=calendar)
    inventory = join_catalog_with_stock_by_day(
        catalog, periods, calendar, num_tasks_for_inventory(sources, calendar)
    )
    table = published_table(spark, target, PRODUCT_INVENTORY, by_day=True)
    table.replace_partitions(inventory, day_partitions_between(first_date, last_date))
    return table.read()

"""Reporting dimensions: locations, variants, products and dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, date_add, xxhash64

from shelfledger.operators.periods import Calendar
from shelfledger.operators.tasks import num_tasks_for_rows
from shelfledger.rules import Rules
from shelfledger.sources.reader import Sources

# A shelf is one variant at one location.
SHELF_KEYS = ("location_id", "variant_id")


def get_location_codes(sources: Sources, id_column: str = "location_id") -> DataFrame:
    """Return each location's id, with its name as ``location_code``."""
    return sources.locations.select(
        col("id").alias(id_column), col("name").alias("location_code")
    )


def get_stocked_variants(sources: Sources) -> DataFrame:
    """Return each variant with its inventory item id and product id."""
    return sources.product_variants.select(
        "inventory_item_id",
        col("id").alias("variant_id"),
        col("_sdc_source_key_id").alias("product_id"),
    )


def with_product(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the product type and title by joining on ``product_id``."""
    products = sources.products.select(
        col("id").alias("product_id"),
        "product_type",
        col("title").alias("product_title"),
    )
    return df.join(products, "product_id", "left")


def get_report_days(sources: Sources, rules: Rules) -> DataFrame:
    """Return the calendar table's dates, shifted forward by its lag, from the report start date onwards."""
    shifted = sources.calendar_dates.select(
        date_add("date", rules.calendar_lag_days).alias("date")
    )
    return shifted.filter(col("date") >= rules.report_start)


def build_report_calendar(sources: Sources, rules: Rules) -> Calendar:
    """Build a calendar of report dates for expanding periods into daily rows."""
    return Calendar.of(get_report_days(sources, rules))


def num_tasks_for_shelf_days(sources: Sources, calendar: Calendar) -> int:
    """Estimate the task count for one row per shelf and calendar day. Reads only the stock log's id columns."""
    shelf_hash = xxhash64("inventory_item_id", "location_id")
    num_updates, num_shelves = sources.inventory_levels.agg(
        count("*"), approx_count_distinct(shelf_hash)
    ).first()
    return num_tasks_for_rows(
        sources.spark, max(num_updates, num_shelves * calendar.span)
    )

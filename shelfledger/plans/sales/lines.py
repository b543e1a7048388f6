"""Base dataset for all sales analysis, with exactly one row per sold order line."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfledger.functions.clock import add_hours, wall_clock
from shelfledger.functions.labels import customer_name, selling_location
from shelfledger.functions.money import AMOUNT_TYPE, truncate_to_cents, read_price
from shelfledger.functions.numbers import zero_if_null
from shelfledger.operators.joins import salted_join
from shelfledger.operators.periods import Calendar
from shelfledger.operators.rows import parse_and_filter
from shelfledger.operators.tasks import KeyLoad
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

# Discounts reference a line by the composite key (order ID, line position), not by line ID.
_LINE_KEY_RENAMES = {
    "_sdc_source_key_id": "order_id",
    "_sdc_level_0_id": "line_position",
}


def filter_valid_orders(shop_orders: DataFrame, rules: Rules) -> DataFrame:
    """Return non-cancelled orders that have a parseable timestamp and fall in the reporting period.

    ``sold_at`` is the wall-clock time in ``created_at``, treated as UTC regardless of its offset.
    """
    orders = parse_and_filter(
        shop_orders.filter(col("cancelled_at").isNull()),
        "sold_at",
        wall_clock(col("created_at")),
    )
    local_time = add_hours(col("sold_at"), rules.local_shift_hours)
    return orders.select(
        col("id").alias("order_id"),
        customer_name().alias("customer_name"),
        selling_location(customer_name(), col("location_id"), rules).alias(
            "sales_location_id"
        ),
        "sold_at",
        local_time.alias("local_order_timestamp"),
        local_time.cast("date").alias("local_order_date"),
        col("_sdc_batched_at").alias("order_arrived_at"),
    ).filter(col("local_order_date") >= rules.report_start)


def is_placed_on_or_after(day: date, rules: Rules) -> Column:
    """Build a predicate for raw orders whose local date is ``day`` or later.

    Supports Parquet predicate pushdown. Only meaningful for orders with a parseable timestamp.
    """
    cutoff = datetime.combine(day, time()) - timedelta(hours=rules.local_shift_hours)
    return col("created_at") >= cutoff.isoformat()


def filter_orders_to_calendar(
    calendar: Calendar, sources: Sources, rules: Rules
) -> Sources:
    """Return the sources with orders restricted to the calendar's date range."""
    is_in_range = is_placed_on_or_after(calendar.first, rules) & ~is_placed_on_or_after(
        calendar.last + timedelta(days=1), rules
    )
    return sources.with_tables(shop_orders=sources.shop_orders.filter(is_in_range))


def get_variant_lines(order_line_items: DataFrame) -> DataFrame:
    """Return order lines with a non-null ``variant_id``, with columns renamed for the sales jobs."""
    renames = {
        "id": "line_id",
        "price_set__shop_money__amount": "price_text",
        "_sdc_batched_at": "line_arrived_at",
    }
    return order_line_items.filter(col("variant_id").isNotNull()).withColumnsRenamed(
        renames | _LINE_KEY_RENAMES
    )


def with_gross_sales(lines: DataFrame) -> DataFrame:
    """Add ``sku_price`` (null if unparseable), ``sales_quantity`` (0 if missing) and ``gross_sales``."""
    parsed = lines.withColumns(
        {
            "sku_price": read_price(col("price_text")),
            "sales_quantity": zero_if_null("quantity").cast("bigint"),
        }
    )
    return parsed.withColumn(
        "gross_sales", truncate_to_cents(col("sku_price") * zero_if_null("quantity"))
    )


def join_valid_orders(lines: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Inner-join variant ``lines`` taken from ``sources`` to their valid orders."""
    key_load = KeyLoad.of(sources.order_line_items, "_sdc_source_key_id")
    return salted_join(
        lines,
        filter_valid_orders(sources.shop_orders, rules),
        ["order_id"],
        key_load,
        "line_id",
    )


def get_sold_lines(sources: Sources, rules: Rules) -> DataFrame:
    """Return one row per variant line of a valid order."""
    return with_gross_sales(
        join_valid_orders(get_variant_lines(sources.order_line_items), sources, rules)
    )


def filter_sales_with_location(lines: DataFrame) -> DataFrame:
    """Keep sales with a non-null ``sales_location_id`` and rename that column to ``location_id``."""
    return lines.filter(col("sales_location_id").isNotNull()).withColumnRenamed(
        "sales_location_id", "location_id"
    )


def with_refunds(
    lines: DataFrame, refund_line_items: DataFrame, key_load: KeyLoad | None = None
) -> DataFrame:
    """Add each line's refunded quantity, refunded amount and ``net_quantity``, deduplicating refunds first.

    ``key_load`` describes the distribution of line IDs and is used to size the join's partitions.
    """
    refund_totals = (
        refund_line_items.select(
            "id", col("line_item_id").alias("line_id"), "quantity", "subtotal"
        )
        .distinct()
        .groupBy("line_id")
        .agg(
            F.sum("quantity").alias("refund_quantity"),
            F.sum("subtotal").alias("refunds"),
        )
    )
    return salted_join(
        lines, refund_totals, ["line_id"], key_load, "order_id", "left"
    ).withColumns(
        {
            "refund_quantity": zero_if_null("refund_quantity"),
            "refunds": zero_if_null("refunds"),
            "net_quantity": col("sales_quantity") - zero_if_null("refund_quantity"),
        }
    )


def aggregate_line_discounts(discount_allocations: DataFrame) -> DataFrame:
    """Count and sum the discounts per order line. Identical rows count as separate discounts."""
    return (
        discount_allocations.withColumnsRenamed(_LINE_KEY_RENAMES)
        .groupBy(*_LINE_KEY_RENAMES.values())
        .agg(
            count("*").alias("allocation_count"),
            F.sum("amount_set__shop_money__amount").alias("discount_total"),
        )
    )


def with_discounts(lines: DataFrame, discount_allocations: DataFrame) -> DataFrame:
    """Add each line's total ``discounts``, defaulting to 0."""
    joined = lines.join(
        aggregate_line_discounts(discount_allocations),
        list(_LINE_KEY_RENAMES.values()),
        "left",
    )
    return joined.withColumn("discounts", zero_if_null("discount_total")).drop(
        "allocation_count", "discount_total"
    )


def get_lines_with_refunds(sources: Sources, rules: Rules) -> DataFrame:
    """Return sold lines with their refund totals."""
    key_load = KeyLoad.of(sources.order_line_items, "id")
    return with_refunds(
        get_sold_lines(sources, rules), sources.refund_line_items, key_load
    )


def get_net_sales_lines(sources: Sources, rules: Rules) -> DataFrame:
    """Return sold lines with refunds, discounts and ``net_sales``, which is null when the price is null."""
    lines = with_discounts(
        get_lines_with_refunds(sources, rules), sources.discount_allocations
    )
    return lines.withColumn(
        "net_sales", col("gross_sales") - col("discounts") - col("refunds")
    )


def net_order_lines(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return exactly one row per sold order line, with its refund and discount totals."""
    return get_net_sales_lines(Sources(spark, source_dir), rules).select(
        "line_id",
        "order_id",
        "customer_name",
        "sales_location_id",
        "local_order_timestamp",
        "local_order_date",
        "variant_id",
        "sku_price",
        "sales_quantity",
        "refund_quantity",
        "net_quantity",
        *(
            col(amount).cast(AMOUNT_TYPE)
            for amount in ("gross_sales", "discounts", "refunds", "net_sales")
        ),
    )


def line_discount_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return discount totals per order line; ``line_id`` is null for allocations with no matching line."""
    sources = Sources(spark, source_dir)
    join_keys = list(_LINE_KEY_RENAMES.values())
    lines = sources.order_line_items.withColumnsRenamed(_LINE_KEY_RENAMES)
    line_ids = lines.groupBy(*join_keys).agg(F.min("id").alias("line_id"))
    return (
        aggregate_line_discounts(sources.discount_allocations)
        .join(line_ids, join_keys, "left")
        .select(
            *join_keys,
            "line_id",
            "allocation_count",
            col("discount_total").cast(AMOUNT_TYPE),
        )
    )

"""Valid purchase orders and goods receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.functions.clock import SECONDS_PER_DAY
from shelfledger.functions.numbers import zero_if_null
from shelfledger.sources.reader import Sources


def get_placed_orders(sources: Sources) -> DataFrame:
    """Return purchase orders with a positive quantity and a non-null order time, including cancelled orders."""
    is_placed = (col("quantity") > 0) & col("ordered_at").isNotNull()
    return sources.purchase_orders.filter(is_placed).withColumnRenamed("id", "order_id")


def get_order_deliveries(orders: DataFrame, sources: Sources) -> DataFrame:
    """Join deduplicated receipts to their orders, excluding returns and receipts that predate the order."""
    receipts = sources.goods_receipts.filter(col("quantity") > 0).select(
        col("id").alias("receipt_id"),
        col("purchase_order_id").alias("order_id"),
        col("quantity").cast("bigint").alias("units"),
        "received_at",
    )
    return (
        receipts.distinct()
        .join(orders, "order_id")
        .filter(col("received_at") >= col("ordered_at"))
    )


def with_delivery_progress(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each order's ``delivered`` units and ``lead_days``, the days to its first delivery (null if it has none)."""
    delivery_totals = deliveries.groupBy("order_id").agg(
        F.min("received_at").alias("first_at"), F.sum("units").alias("delivered")
    )
    lead_seconds = (
        (col("first_at") - col("ordered_at")).cast("decimal(18,6)").cast("double")
    )
    progress_columns = {
        "delivered": zero_if_null("delivered"),
        "lead_days": lead_seconds / SECONDS_PER_DAY,
    }
    return (
        orders.join(delivery_totals, "order_id", "left")
        .withColumns(progress_columns)
        .drop("first_at")
    )

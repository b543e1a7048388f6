"""JSON Lines order ingestion: one document per order, with nested customer, line items, refunds and discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, length, struct, to_json
from pyspark.sql.types import StructType

from shelfledger.functions.labels import customer_name
from shelfledger.functions.money import AMOUNT_TYPE
from shelfledger.functions.numbers import zero_if_null
from shelfledger.scratch import cached, resolve_output_dir
from shelfledger.sources.formats import (
    STRICT_TIMESTAMP_OPTIONS,
    PERMISSIVE_OPTIONS,
    CORRUPT_RECORD_COLUMN,
)
from shelfledger.sources.reader import Sources
from shelfledger.sources.schemas import SOURCE_SCHEMAS

ORDER_DOCUMENT_SCHEMA = """
    id bigint, created_at string, cancelled_at timestamp_ntz, location_id bigint, batched_at timestamp_ntz,
    customer struct<first_name: string, last_name: string>,
    line_items array<struct<
        position: bigint, id: bigint, variant_id: bigint, product_id: bigint, title: string, vendor: string,
        fulfillment_status: string, product_exists: boolean, price: string, quantity: int, batched_at: timestamp_ntz,
        refunds: array<struct<id: bigint, quantity: int, subtotal: decimal(12,2), batched_at: timestamp_ntz>>,
        discounts: array<struct<amount: decimal(12,2)>>
    >>
"""
# Maps document field names to source table column names.
_COLUMN_NAMES = {
    "order_id": "_sdc_source_key_id",
    "position": "_sdc_level_0_id",
    "batched_at": "_sdc_batched_at",
    "first_name": "customer__first_name",
    "last_name": "customer__last_name",
    "price": "price_set__shop_money__amount",
    "amount": "amount_set__shop_money__amount",
}


def flatten_orders(documents: DataFrame) -> dict[str, DataFrame]:
    """Flatten order documents into four source tables, keyed by name. Each child row includes its parent key."""
    lines = documents.select(col("id").alias("order_id"), inline("line_items"))
    tables = {
        "shop_orders": documents.select("*", "customer.*"),
        "order_line_items": lines,
        "refund_line_items": lines.select(
            col("id").alias("line_item_id"), inline("refunds")
        ),
        "discount_allocations": lines.select(
            "order_id", "position", inline("discounts")
        ),
    }
    return {
        name: df.withColumnsRenamed(_COLUMN_NAMES).select(
            *StructType.fromDDL(SOURCE_SCHEMAS[name]).names
        )
        for name, df in tables.items()
    }


def compute_order_control_totals(sources: Sources) -> DataFrame:
    """Compute per-order control totals for lines, refunds and discounts, to reconcile a load with its source."""
    refunds = sources.refund_line_items.groupBy(col("line_item_id").alias("id")).agg(
        count("*").alias("refund_rows"), F.sum("quantity").alias("refund_units")
    )
    order_id = col("_sdc_source_key_id").alias("order_id")
    lines = (
        sources.order_line_items.withColumn("title_characters", length("title"))
        .join(refunds, "id", "left")
        .groupBy(order_id)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            *(
                F.sum(name).alias(name)
                for name in ("title_characters", "refund_rows", "refund_units")
            ),
        )
    )
    discounts = sources.discount_allocations.groupBy(order_id).agg(
        F.sum("amount_set__shop_money__amount").cast(AMOUNT_TYPE).alias("discounts")
    )
    orders = sources.shop_orders.select("id", "created_at", customer_name())
    orders = orders.toDF("order_id", "created_at", "customer_name")
    totals = orders.join(lines, "order_id", "left").join(discounts, "order_id", "left")
    return totals.withColumns(
        {
            name: zero_if_null(name)
            for name in totals.columns
            if name not in orders.columns
        }
    )


def load_order_documents(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten the order documents in ``source_dir`` into the four tables that the sales jobs read.

    The tables are overwritten, and ``target`` can be used as those jobs' source directory. Malformed
    records and documents without an id go to rejected_documents. Returns per-order control totals.
    """
    target = resolve_output_dir(spark, target)
    loaded = Sources(spark, target)
    reader = spark.read.schema(
        f"{ORDER_DOCUMENT_SCHEMA}, {CORRUPT_RECORD_COLUMN} string"
    ).options(**STRICT_TIMESTAMP_OPTIONS, **PERMISSIVE_OPTIONS)
    is_valid = col(CORRUPT_RECORD_COLUMN).isNull() & col("id").isNotNull()
    with cached(reader.json(source_dir)) as documents:
        for name, df in flatten_orders(documents.filter(is_valid)).items():
            df.write.mode("overwrite").parquet(loaded.path(name))
        rejected = documents.filter(~is_valid).select(
            coalesce(CORRUPT_RECORD_COLUMN, to_json(struct("*")))
        )
        rejected.write.mode("overwrite").text(f"{target}/rejected_documents")
    return compute_order_control_totals(loaded)

"""The hourly_variant_sales table. Despite its name, order timestamps are not truncated to the hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.functions.labels import market_area
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.dimensions import get_location_codes
from shelfledger.plans.sales.fact import DESCRIPTION, fact_rows
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import resolve_output_dir
from shelfledger.sinks.layouts import TableSpec, by_day
from shelfledger.sinks.tables import published_table
from shelfledger.sources.reader import Sources
from shelfledger.sources.schemas import SALES_SOURCES

HOURLY_VARIANT_SALES = TableSpec(
    "hourly_variant_sales",
    """
    sales_location_id bigint, location_code string, msa string, local_order_timestamp timestamp_ntz,
    variant_id bigint, product_title string, target_selection string, macro_category string,
    micro_category string, sku_price double, sales_quantity bigint, refund_quantity bigint,
    net_sales_quantity bigint
    """,
    by_day("local_order_timestamp"),
)


def aggregate_sales_by_time(
    sales_fact: DataFrame, sources: Sources, rules: Rules
) -> DataFrame:
    """Sum sales fact quantities by location, order time, variant, description and price, for all locations.

    A row with a null sales quantity is excluded from the net quantity, along with its refund.
    """
    return (
        sales_fact.groupBy(
            "sales_location_id",
            "local_order_timestamp",
            "variant_id",
            *DESCRIPTION,
            "sku_price"
        )
        .agg(
            F.sum("sales_quantity").alias("sales_quantity"),
            F.sum("refund_quantity").alias("refund_quantity"),
            F.sum(col("sales_quantity") - col("refund_quantity")).alias(
                "net_sales_quantity"
            ),
        )
        .join(
            get_location_codes(sources, "sales_location_id"),
            "sales_location_id",
            "left",
        )
        .withColumn("msa", market_area(col("location_code"), rules))
    )


def publish_hourly_variant_sales(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create or overwrite the table of sold, refunded and net units by location, order time, variant and price."""
    sources = Sources(spark, source_dir)
    sources.check([*SALES_SOURCES, "locations"])
    table = published_table(
        spark, resolve_output_dir(spark, target), HOURLY_VARIANT_SALES
    )
    table.replace(
        aggregate_sales_by_time(
            fact_rows(sources, build_daily_catalog(sources, rules), rules),
            sources,
            rules,
        )
    )
    return table.read()

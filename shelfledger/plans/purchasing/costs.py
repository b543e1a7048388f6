"""Purchase price variance: actual purchase costs compared with catalog costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from shelfledger.functions.clock import add_hours
from shelfledger.functions.money import VALUE_AT_COST_TYPE
from shelfledger.functions.numbers import safe_divide, total
from shelfledger.operators.joins import join_aggregate
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.plans.purchasing.orders import get_order_deliveries, get_placed_orders
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources


def compute_price_variance(
    deliveries: DataFrame, catalog: DataFrame, rules: Rules
) -> DataFrame:
    """Compare the value of deliveries at agreed cost and at listed cost, by supplier and local month."""
    agreed_cost = col("unit_cost")
    listed_cost = col("listed")
    units = col("units")
    catalog_costs = (
        catalog.filter(col("unit_cost") > 0)
        .groupBy("date", "variant_id")
        .agg(F.max("unit_cost").alias("listed"))
    )
    month = trunc(
        add_hours(col("received_at"), rules.local_shift_hours).cast("date"), "month"
    )
    purchases = deliveries.groupBy(
        "supplier_id",
        month.alias("month"),
        col("ordered_at").cast("date").alias("date"),
        "variant_id",
        "unit_cost",
    ).agg(F.sum(units).alias("units"))
    compared_units = when((agreed_cost > 0) & listed_cost.isNotNull(), units)
    by_supplier_month = join_aggregate(
        purchases, catalog_costs, ["date", "variant_id"], "left"
    ).groupBy("supplier_id", "month")
    variance = col("agreed_cost") - col("listed_cost")
    return by_supplier_month.agg(
        F.sum(units).alias("received_units"),
        total(compared_units).alias("compared_units"),
        total(when(agreed_cost > listed_cost, compared_units)).alias("dearer_units"),
        total(when(agreed_cost < listed_cost, compared_units)).alias("cheaper_units"),
        total(compared_units * agreed_cost)
        .cast(VALUE_AT_COST_TYPE)
        .alias("agreed_cost"),
        total(compared_units * listed_cost)
        .cast(VALUE_AT_COST_TYPE)
        .alias("listed_cost"),
    ).withColumns(
        {
            "variance": variance,
            "variance_share": safe_divide(variance, col("listed_cost")),
        }
    )


def purchase_price_variance(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the agreed and catalog costs of received goods by supplier and month, to find stale costs.

    The listed cost is the highest catalog cost on the order's UTC date. Units with either cost null or zero count as
    received but are not compared. Units above and below the listed cost are counted separately, as their variances
    can offset each other.
    """
    sources = Sources(spark, source_dir)
    return compute_price_variance(
        get_order_deliveries(get_placed_orders(sources), sources),
        build_daily_catalog(sources, rules),
        rules,
    )

"""Supplier lead times and fill rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, stddev_samp, when

from shelfledger.functions.numbers import safe_divide, total
from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.quantiles import build_histogram
from shelfledger.operators.sliced import with_running_total
from shelfledger.plans.purchasing.orders import (
    get_order_deliveries,
    get_placed_orders,
    with_delivery_progress,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

_PERCENTILES = {"median_lead_days": 50, "p90_lead_days": 90}


def compute_order_outcomes(
    orders: DataFrame, deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Compute each order's days to first delivery and, if it was due before ``run_date``, its units due and filled."""
    was_due = col("due_date") < run_date
    return with_delivery_progress(orders, deliveries).select(
        "supplier_id",
        "lead_days",
        when(was_due, col("quantity")).alias("due"),
        when(was_due, least("quantity", "delivered")).alias("filled"),
    )


def compute_lead_time_percentiles(outcomes: DataFrame) -> DataFrame:
    """Compute exact lead time percentiles per supplier, using hourly buckets to spread the ranking across tasks."""
    lead_days = col("lead_days")
    histogram = build_histogram(
        outcomes.filter(lead_days.isNotNull()), ["supplier_id"], "lead_days"
    )
    cumulative = with_running_total(
        histogram, ["supplier_id"], floor(24 * lead_days), [lead_days], col("frequency")
    )
    conditions = {
        name: 100 * col("running_total") >= percentile * col("group_total")
        for name, percentile in _PERCENTILES.items()
    }
    return cumulative.groupBy("supplier_id").agg(
        *(
            F.min(when(condition, lead_days)).alias(name)
            for name, condition in conditions.items()
        )
    )


def supplier_lead_times(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each supplier's order-to-receipt lead times and fill rate, for setting delivery days in reordering.

    Orders with a null supplier are grouped into their own row. The fill rate covers orders due before the run
    date; it includes late deliveries and excludes over-delivered units.
    """
    sources = Sources(spark, source_dir)
    orders = get_placed_orders(sources)
    outcomes = materialize(
        compute_order_outcomes(
            orders, get_order_deliveries(orders, sources), rules.as_of.date()
        )
    )
    supplier_stats = outcomes.groupBy("supplier_id").agg(
        count("*").alias("order_count"),
        count("lead_days").alias("received_orders"),
        avg("lead_days").alias("mean_lead_days"),
        stddev_samp("lead_days").alias("stddev_lead_days"),
        total("due").alias("units_due"),
        total("filled").alias("units_filled"),
    )
    supplier_names = sources.shop_suppliers.select(
        col("id").alias("supplier_id"), col("name").alias("supplier_name")
    )
    stats_with_percentiles = join_aggregate(
        supplier_stats, compute_lead_time_percentiles(outcomes), ["supplier_id"], "left"
    )
    return stats_with_percentiles.join(supplier_names, "supplier_id", "left").select(
        *(
            "supplier_id",
            "supplier_name",
            "order_count",
            "received_orders",
            "mean_lead_days",
            "stddev_lead_days",
        ),
        *(*_PERCENTILES, "units_due", "units_filled"),
        safe_divide(col("units_filled"), col("units_due")).alias("fill_rate"),
    )

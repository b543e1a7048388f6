"""Reorder quantities that account for observed supplier lead times and open purchase orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, coalesce, col, lit, min_by, struct, when

from shelfledger.functions.clock import timestamp_literal
from shelfledger.functions.numbers import clamp_non_negative, zero_if_null, total
from shelfledger.operators.joins import join_aggregate
from shelfledger.plans.dimensions import SHELF_KEYS
from shelfledger.plans.planning.replenishment import (
    DEFAULT_POLICY,
    StockingPolicy,
    reorder_suggestions,
)
from shelfledger.plans.purchasing.orders import (
    get_order_deliveries,
    get_placed_orders,
    with_delivery_progress,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources


def get_primary_suppliers(orders: DataFrame) -> DataFrame:
    """Return each variant's most used supplier (lowest ID on ties) and its mean lead time, rounded up to days."""
    supplier_orders = orders.dropna(subset="supplier_id")
    primary_suppliers = (
        supplier_orders.groupBy("variant_id", "supplier_id")
        .count()
        .groupBy("variant_id")
        .agg(
            min_by("supplier_id", struct(-col("count"), "supplier_id")).alias(
                "supplier_id"
            )
        )
    )
    lead_times = supplier_orders.groupBy("supplier_id").agg(
        ceil(F.round(avg("lead_days"), 6)).alias("delivery_days")
    )
    return join_aggregate(primary_suppliers, lead_times, ["supplier_id"])


def compute_open_order_units(
    orders: DataFrame, rules: Rules, patience_days: int
) -> DataFrame:
    """Sum undelivered units per shelf as ``on_order``, or as ``abandoned_units`` if over ``patience_days`` overdue."""
    outstanding_units = clamp_non_negative(col("quantity") - col("delivered"))
    due_date = coalesce("due_date", col("ordered_at").cast("date"))
    is_abandoned = due_date < rules.planning_date - timedelta(days=patience_days)
    active_orders = orders.filter(
        col("cancelled_at").isNull()
        | (col("cancelled_at") > timestamp_literal(rules.as_of))
    )
    return active_orders.groupBy(*SHELF_KEYS).agg(
        total(when(~is_abandoned, outstanding_units)).alias("on_order"),
        total(when(is_abandoned, outstanding_units)).alias("abandoned_units"),
    )


def reorder_with_open_orders(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    policy: StockingPolicy = DEFAULT_POLICY,
    patience_days: int = 14,
) -> DataFrame:
    """Return reorder quantities for each shop, accounting for supplier lead times and open orders.

    Covers the same shelves as ``reorder_suggestions``. An order is considered abandoned once it is more than
    ``patience_days`` past its due date, or its order date if it has no due date. Orders, receipts and cancellations
    after ``rules.as_of`` are ignored. Lead time falls back to ``policy.delivery_days`` when none has been observed.
    """
    sources = Sources(spark, source_dir)
    as_of = timestamp_literal(rules.as_of)
    placed_orders = (
        get_placed_orders(sources)
        .filter(col("ordered_at") <= as_of)
        .drop("unit_cost", "_sdc_batched_at")
    )
    orders = materialize(
        with_delivery_progress(
            placed_orders,
            get_order_deliveries(placed_orders, sources).filter(
                col("received_at") <= as_of
            ),
        )
    )
    suggestions = reorder_suggestions(spark, source_dir, rules, policy)
    suggestions = suggestions.join(
        compute_open_order_units(orders, rules, patience_days), list(SHELF_KEYS), "left"
    )
    delivery_days = coalesce("delivery_days", lit(policy.delivery_days))
    target_level = policy.target_level(
        col("mean_demand"), col("demand_stddev"), delivery_days
    )
    return join_aggregate(
        suggestions, get_primary_suppliers(orders), ["variant_id"], "left"
    ).select(
        *SHELF_KEYS,
        "supplier_id",
        delivery_days.alias("delivery_days"),
        "on_hand",
        *(zero_if_null(name).alias(name) for name in ("on_order", "abandoned_units")),
        target_level.alias("target_level"),
        clamp_non_negative(
            target_level - col("on_hand") - zero_if_null("on_order")
        ).alias("order_quantity"),
    )

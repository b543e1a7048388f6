"""Reconcile goods receipts with the increases recorded in the stock log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    explode,
    last,
    struct,
    transform,
    when,
)

from shelfledger.functions.clock import add_hours, week_start
from shelfledger.functions.numbers import total
from shelfledger.plans.dimensions import SHELF_KEYS, get_stocked_variants
from shelfledger.plans.purchasing.orders import get_order_deliveries, get_placed_orders
from shelfledger.plans.stock.movements import (
    compute_stock_movements,
    get_stock_readings,
)
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

_MATCH_TOLERANCE_HOURS = 24


def find_stock_increases(sources: Sources) -> DataFrame:
    """Return each shelf's stock increases, including positive opening stock, as ``event_at`` and ``units_shelved``."""
    delta = coalesce("quantity_change", "quantity")
    increases = compute_stock_movements(
        get_stock_readings(sources.inventory_levels)
    ).filter(delta > 0)
    variant_increases = increases.join(
        get_stocked_variants(sources), "inventory_item_id"
    )
    return variant_increases.select(
        *SHELF_KEYS, col("read_at").alias("event_at"), delta.alias("units_shelved")
    )


def with_nearest_receipt(increases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add to each stock increase the ``receipt_id`` of its shelf's nearest receipt within the match tolerance.

    Ties go to the lowest ID. The window is partitioned by shelf and week, so a receipt near a week boundary is
    replicated into the adjacent week.
    """
    event_at = col("event_at")
    is_increase = col("receipt_id").isNull()
    earliest = add_hours(event_at, -_MATCH_TOLERANCE_HOURS)
    latest = add_hours(event_at, _MATCH_TOLERANCE_HOURS)
    candidates = receipts.groupBy(*SHELF_KEYS, event_at).agg(
        F.min("receipt_id").alias("receipt_id")
    )
    candidates = candidates.withColumn(
        "week", explode(array_distinct(array(week_start(earliest), week_start(latest))))
    )
    events = increases.withColumn("week", week_start(event_at)).unionByName(
        candidates, allowMissingColumns=True
    )

    last_receipt = last(
        when(~is_increase, struct(event_at, "receipt_id")), ignorenulls=True
    )
    week_window = Window.partitionBy(*SHELF_KEYS, "week")
    neighbors = array(
        last_receipt.over(week_window.orderBy(event_at)),
        last_receipt.over(week_window.orderBy(event_at.desc())),
    )
    within_tolerance = F.filter(
        "sides", lambda receipt: receipt["event_at"].between(earliest, latest)
    )
    distances = transform(
        within_tolerance,
        lambda receipt: struct(
            F.abs(receipt["event_at"] - event_at), receipt["receipt_id"].alias("id")
        ),
    )
    nearest_receipt_id = array_min(distances)["id"].alias("receipt_id")
    return (
        events.withColumn("sides", neighbors)
        .filter(is_increase)
        .select(*increases.columns, nearest_receipt_id)
    )


def delivery_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile deliveries with stock increases, to find unshelved deliveries and stock added without a receipt.

    Each stock increase is assigned to its shelf's nearest delivery within 24 hours. A delivery is 'matched' if its
    increases sum to its units, 'differs' if they do not, and 'not_shelved' if it has none. Unmatched increases
    are 'unbooked'.
    """
    sources = Sources(spark, source_dir)
    deliveries = get_order_deliveries(
        get_placed_orders(sources).dropna(subset=SHELF_KEYS), sources
    )
    renames = {"received_at": "event_at", "units": "units_booked"}
    receipts = materialize(
        deliveries.select(*SHELF_KEYS, "receipt_id", *renames).withColumnsRenamed(
            renames
        )
    )
    events = with_nearest_receipt(find_stock_increases(sources), receipts).unionByName(
        receipts, allowMissingColumns=True
    )

    is_unbooked = col("receipt_id").isNull()
    units_booked = col("units_booked")
    units_shelved = col("units_shelved")
    totals = events.groupBy(
        *SHELF_KEYS, "receipt_id", when(is_unbooked, col("event_at"))
    ).agg(
        F.max(when(is_unbooked | units_booked.isNotNull(), col("event_at"))).alias(
            "event_at"
        ),
        *(total(name).alias(name) for name in ("units_booked", "units_shelved")),
    )
    status = (
        when(is_unbooked, "unbooked")
        .when(units_shelved == 0, "not_shelved")
        .when(units_shelved == units_booked, "matched")
    )
    return totals.select(
        *SHELF_KEYS,
        "event_at",
        "receipt_id",
        units_booked,
        units_shelved,
        status.otherwise("differs").alias("status"),
    )

"""Days of cover, reorder quantities and stock transfers between shops."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    greatest,
    last,
    lead,
    lit,
    sqrt,
    stddev_samp,
    when,
)

from shelfledger.functions.numbers import clamp_non_negative, ceil_divide, safe_divide
from shelfledger.operators.periods import Calendar
from shelfledger.plans.dimensions import SHELF_KEYS, build_report_calendar
from shelfledger.plans.planning.shelf_days import (
    build_demand_days,
    build_net_sales_days,
)
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

RECENT_DAYS = 28


@dataclass(frozen=True)
class StockingPolicy:
    """Days-of-cover thresholds and reorder parameters."""

    low_cover_days: int = 3
    excess_cover_days: int = 28
    days_between_orders: int = 7
    delivery_days: int = 3
    # Safety stock in standard deviations of demand; 1.65 gives a 95% cycle service level.
    safety_factor: float = 1.65
    min_history_days: int = 7

    def safety_stock(
        self, demand_stddev: Column, delivery_days: Column | None = None
    ) -> Column:
        """Return the units needed to cover demand variability over the review period plus lead time."""
        return (
            self.safety_factor * demand_stddev * sqrt(self._days_to_last(delivery_days))
        )

    def target_level(
        self,
        mean_demand: Column,
        demand_stddev: Column,
        delivery_days: Column | None = None,
    ) -> Column:
        """Return expected demand over the review period and lead time, plus safety stock, rounded up."""
        expected_demand = self._days_to_last(delivery_days) * mean_demand
        # Round first so that floating-point error cannot make ceil add an extra unit.
        return ceil(
            F.round(
                expected_demand + self.safety_stock(demand_stddev, delivery_days), 6
            )
        )

    def _days_to_last(self, delivery_days: Column | None) -> Column:
        return self.days_between_orders + lit(
            self.delivery_days if delivery_days is None else delivery_days
        )


DEFAULT_POLICY = StockingPolicy()


def compute_days_of_cover(shelf_days: DataFrame, policy: StockingPolicy) -> DataFrame:
    """Compute days of cover from stock and trailing 7-day net sales, skipping rows where either is null."""
    stock = col("inventory_quantity")
    weekly_sales = col("net_7_days")
    cover = when(
        weekly_sales > 0, safe_divide(7 * clamp_non_negative(stock), weekly_sales)
    )
    status = (
        when(stock <= 0, "out")
        .when(cover.isNull(), "idle")
        .when(cover < policy.low_cover_days, "low")
        .when(cover > policy.excess_cover_days, "excess")
        .otherwise("ok")
    )
    valid_days = shelf_days.filter(stock.isNotNull() & weekly_sales.isNotNull())
    return valid_days.select(
        "date",
        *SHELF_KEYS,
        stock,
        weekly_sales,
        cover.alias("cover_days"),
        status.alias("status"),
    )


def compute_reorder_quantities(
    shelf_days: DataFrame, as_of_date: date, policy: StockingPolicy
) -> DataFrame:
    """Compute the order quantity that brings each shelf up to its target level: expected demand plus safety stock.

    Demand is estimated from the ``shelf_days`` before ``as_of_date``, including days with no sales.
    """
    historical_sales = when(col("date") < as_of_date, col("sales_quantity"))
    shelves = shelf_days.groupBy(*SHELF_KEYS).agg(
        F.max(when(col("date") == as_of_date, col("inventory_quantity"))).alias(
            "stock"
        ),
        count(historical_sales).alias("history_days"),
        avg(historical_sales).alias("mean_demand"),
        stddev_samp(historical_sales).alias("demand_stddev"),
    )
    on_hand = clamp_non_negative("stock")
    safety_stock = policy.safety_stock(col("demand_stddev"))
    target_level = policy.target_level(col("mean_demand"), col("demand_stddev"))
    return shelves.filter(
        col("stock").isNotNull() & (col("history_days") >= policy.min_history_days)
    ).select(
        *SHELF_KEYS,
        on_hand.alias("on_hand"),
        "mean_demand",
        "demand_stddev",
        safety_stock.alias("safety_stock"),
        target_level.alias("target_level"),
        clamp_non_negative(target_level - on_hand).alias("order_quantity"),
    )


def plan_stock_transfers(shelves: DataFrame) -> DataFrame:
    """Plan transfers within each market area, matching the largest surpluses to the largest shortfalls.

    Surplus is stock above four weeks of demand; shortfall is the gap to one week of demand. Cumulative
    sums assign consecutive unit ranges to senders and, separately, to receivers. Each interval between
    adjacent boundaries has one sender and one receiver, so matching needs a sort per variant, not a join.
    """
    stock = clamp_non_negative("inventory_quantity")
    demand = clamp_non_negative("net_28_days")
    surplus = stock - demand
    shortfall = ceil_divide(demand, 4) - stock
    market_keys = ("variant_id", "msa")
    priority_window = Window.partitionBy(*market_keys, "gives").orderBy(
        desc("amount"), "location_id"
    )
    boundaries = (
        shelves.dropna(subset=["inventory_quantity", "net_28_days"])
        .select(
            *market_keys,
            "location_id",
            (surplus > 0).alias("gives"),
            greatest(surplus, shortfall).alias("amount"),
        )
        .filter(col("amount") > 0)
        .repartition(*market_keys)
        .withColumn("end", F.sum("amount").over(priority_window))
    )
    descending_window = Window.partitionBy(*market_keys).orderBy(desc("end"), "gives")

    def backfill_location_id(condition: Column) -> Column:
        return last(when(condition, col("location_id")), ignorenulls=True).over(
            descending_window
        )

    transfers = boundaries.select(
        "msa",
        "variant_id",
        backfill_location_id(col("gives")).alias("from_location_id"),
        backfill_location_id(~col("gives")).alias("to_location_id"),
        (col("end") - lead("end", 1, 0).over(descending_window)).alias("units"),
    )
    return transfers.dropna().filter(col("units") > 0)


def _recent_calendar(sources: Sources, rules: Rules) -> Calendar:
    as_of_date = rules.planning_date
    return build_report_calendar(sources, rules).between(
        as_of_date - timedelta(days=RECENT_DAYS), as_of_date
    )


def days_of_cover(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    policy: StockingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute days of cover and stock status per shop and variant, based on trailing 7-day sales."""
    return compute_days_of_cover(
        build_net_sales_days(Sources(spark, source_dir), rules), policy
    )


def reorder_suggestions(
    spark: SparkSession,
    source_dir: str,
    rules: Rules = DEFAULT_RULES,
    policy: StockingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Suggest order quantities for each shop, based on the last four weeks of demand plus safety stock."""
    sources = Sources(spark, source_dir)
    shelf_days = build_demand_days(sources, rules, _recent_calendar(sources, rules))
    return compute_reorder_quantities(shelf_days, rules.planning_date, policy)


def stock_transfer_plan(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan transfers from overstocked to understocked shops within each market area."""
    sources = Sources(spark, source_dir)
    shelf_days = build_net_sales_days(sources, rules, _recent_calendar(sources, rules))
    return plan_stock_transfers(shelf_days.filter(col("date") == rules.planning_date))

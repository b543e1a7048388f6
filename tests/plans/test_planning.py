"""Test edge cases in planning jobs and reports against hand-calculated results. Names are fictional."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shelfledger.plans.planning.backtest import simulate_replenishment
from shelfledger.plans.planning.replenishment import (
    DEFAULT_POLICY,
    plan_stock_transfers,
    compute_reorder_quantities,
    compute_days_of_cover,
)
from shelfledger.plans.planning.shortages import detect_phantom_inventory
from shelfledger.plans.quality.run_audits import compare_trailing_sales
from shelfledger.plans.sales.pricing import promotion_uplift
from tests.support.records import (
    MILK,
    TEA,
    make_order_line,
    make_listing,
    make_order,
    values,
    write_sources,
)

_TODAY = date(2020, 12, 20)
_DAILY_SCHEMA = "date date, location_id bigint, variant_id bigint, inventory_quantity bigint, sales_quantity bigint"


def _days_ago(days):
    return _TODAY - timedelta(days=days)


def test_cover_status_is_ok_at_three_and_twenty_eight_day_boundaries(spark):
    rows = [
        (_TODAY, 1, TEA, stock, weekly_sales)
        for stock, weekly_sales in [(-1, 7), (1, 0), (2, 7), (3, 7), (28, 7), (29, 7)]
    ]
    daily_df = spark.createDataFrame(rows, _DAILY_SCHEMA).withColumnRenamed(
        "sales_quantity", "net_7_days"
    )
    statuses = [
        status
        for _, status in values(
            compute_days_of_cover(daily_df, DEFAULT_POLICY),
            "inventory_quantity",
            "status",
        )
    ]
    assert statuses == ["out", "idle", "low", "ok", "ok", "excess"]


def test_reorder_requires_seven_days_of_history_and_excludes_current_day_sales(spark):
    rows = [
        (_days_ago(offset), location_id, TEA, -2, 3 if offset else 99)
        for location_id in (6, 7)
        for offset in range(location_id + 1)
    ]
    reorders_df = compute_reorder_quantities(
        spark.createDataFrame(rows, _DAILY_SCHEMA), _TODAY, DEFAULT_POLICY
    )
    assert values(reorders_df) == [(7, TEA, 0, 3.0, 0.0, 0.0, 30, 30)]


def test_transfers_break_source_ties_by_lowest_id_and_stay_within_msa(spark):
    rows = [
        (2, "A", 9, 4),
        (1, "A", 5, 0),
        (3, "A", 0, 25),
        (4, "A", 1, 8),
        (5, "B", 0, 40),
    ]
    shelves_df = spark.createDataFrame(
        rows, "location_id long, msa string, inventory_quantity long, net_28_days long"
    )
    transfers_df = plan_stock_transfers(shelves_df.withColumn("variant_id", lit(TEA)))
    assert values(transfers_df, "from_location_id", "to_location_id", "units") == [
        (1, 3, 5),
        (2, 3, 2),
        (2, 4, 1),
    ]


def test_simulated_order_arrives_after_wednesday_sales_even_if_date_is_missing(spark):
    rows = [
        (_days_ago(7), 3, 5, 10),
        *(
            (_days_ago(offset), 9, units, None)
            for offset, units in {8: 5, 6: 2, 5: 4, 2: 1}.items()
        ),
    ]
    daily_df = spark.createDataFrame(
        rows, "date date, inventory_quantity long, sales_quantity long, target long"
    )
    simulated_df = simulate_replenishment(
        daily_df.withColumns({"location_id": lit(1), "variant_id": lit(TEA)}),
        _TODAY,
        DEFAULT_POLICY,
    )
    assert values(simulated_df) == [
        (1, TEA, "2020-12-13", 3, 7, 3, 7, 1, (1 + 0 + 7 + 7 + 6 + 6 + 6) / 7, 6)
    ]


def test_phantom_inventory_is_flagged_only_if_other_locations_keep_selling(spark):
    def has_sale(location_id, variant_id, offset):
        return offset >= 20 or (variant_id == TEA and location_id != 1)

    shelves = [
        (location_id, variant_id)
        for location_id in (1, 2, 3)
        for variant_id in (TEA, MILK)
    ]
    rows = [
        (_days_ago(offset), *shelf, 4, int(has_sale(*shelf, offset)))
        for shelf in shelves
        for offset in range(50)
    ]
    phantom_df = detect_phantom_inventory(
        spark.createDataFrame(rows, _DAILY_SCHEMA), _TODAY, 0.001
    )
    assert values(
        phantom_df, "location_id", "variant_id", "quiet_days", "sales_elsewhere"
    ) == [(1, TEA, 20, 40)]


def test_promotion_can_gain_revenue_but_lose_margin_and_low_volume_is_inconclusive(
    spark, tmp_path
):
    sales = [
        (TEA, 1, 100, "10"),
        (TEA, 2, 200, "8.5"),
        (TEA, 3, 100, "10"),
        (TEA, 4, 900, "9"),
        (TEA, 5, 1, "10"),
    ]
    sales += [(MILK, 1, 1, "10"), (MILK, 2, 2, "9.5"), (MILK, 3, 1, "10")]
    source_dir = write_sources(
        tmp_path,
        product_loads=[
            make_listing("2020-09-30T09:00:00", variant_id, unit_cost=Decimal(8))
            for variant_id in (TEA, MILK)
        ],
        shop_orders=[
            make_order(day, f"2020-10-0{day}T12:00:00Z") for day in range(1, 6)
        ],
        order_line_items=[
            make_order_line(line_id, day, units, variant_id, price)
            for line_id, (variant_id, day, units, price) in enumerate(sales)
        ],
    )
    assert values(
        promotion_uplift(spark, source_dir),
        "variant_id",
        "extra_revenue",
        "extra_margin",
        "outcome",
    ) == [
        (TEA, 700, -100, "loses"),
        (TEA, 7100, 700, "pays"),
        (MILK, 9, 1, "unclear"),
    ]


def test_trailing_sales_comparison_handles_values_beyond_bigint_range(spark):
    daily_df = spark.createDataFrame(
        [(_TODAY, 1, variant_id, 0, 5) for variant_id in (TEA, MILK)], _DAILY_SCHEMA
    )
    dashboard_df = daily_df.withColumn("last_7_days_sku_sales", lit(Decimal(10**20)))
    [metrics] = values(
        compare_trailing_sales(
            daily_df.withColumnRenamed("sales_quantity", "net_7_days"), dashboard_df
        )
    )
    assert metrics[2:] == (2, 2, 2 * 10**20, 10, pytest.approx(2e19))

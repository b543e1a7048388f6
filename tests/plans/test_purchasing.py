"""Test purchasing jobs against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from shelfledger.plans.purchasing.costs import purchase_price_variance
from shelfledger.plans.purchasing.position import publish_inventory_position
from shelfledger.plans.purchasing.reordering import reorder_with_open_orders
from shelfledger.plans.purchasing.shelving import delivery_matching
from shelfledger.plans.purchasing.suppliers import supplier_lead_times
from tests.support.records import (
    MILK,
    TEA,
    make_order_line,
    make_listing,
    make_order,
    make_purchase_order,
    make_goods_receipt,
    update,
    values,
    write_sources,
)


def _october(day, hour=12):
    return datetime(2020, 10, day, hour)


def test_lead_time_ends_at_first_receipt_and_fill_rate_ignores_overdelivery(
    spark, tmp_path
):
    due_dates = [date(2020, 12, 20), date(2020, 12, 20), date(2020, 12, 21), None]
    orders = [
        make_purchase_order(order_id, _october(1), due_date=due_date)
        for order_id, due_date in enumerate(due_dates)
    ]
    deliveries = [(0, 2, 4), (0, 20, 1), (1, 3, 30), (2, 4, 10), (3, 5, -1)]
    receipts = [
        make_goods_receipt(receipt_id, order_id, _october(day), units)
        for receipt_id, (order_id, day, units) in enumerate(deliveries)
    ]
    source_dir = write_sources(
        tmp_path,
        shop_suppliers=[{"id": 1, "name": "Wholesale"}],
        purchase_orders=[
            *orders,
            make_purchase_order(9, _october(1), supplier_id=None),
        ],
        goods_receipts=receipts * 2,
    )
    assert values(supplier_lead_times(spark, source_dir)) == [
        (None, None, 1, 0, None, None, None, None, 0, 0, None),
        (1, "Wholesale", 4, 3, 2.0, 1.0, 2.0, 3.0, 20, 15, 0.75),
    ]


def test_stock_increase_matches_nearest_receipt_within_one_day_across_week_boundaries(
    spark, tmp_path
):
    stock_levels = {"04T12:00:00": 5, "10T12:00:00": 8, "21T12:00:01": 10}
    deliveries = [(1, 5, 5), (2, 11, 4), (3, 9, 3), (4, 20, 2)]
    source_dir = write_sources(
        tmp_path,
        inventory_levels=[
            update(f"2020-10-{time}Z", units) for time, units in stock_levels.items()
        ],
        purchase_orders=[make_purchase_order(1, _october(1))],
        goods_receipts=[
            make_goods_receipt(receipt_id, 1, _october(day), units)
            for receipt_id, day, units in deliveries
        ],
    )
    assert values(
        delivery_matching(spark, source_dir), "receipt_id", "units_shelved", "status"
    ) == [
        (None, 2, "unbooked"),
        (1, 5, "matched"),
        (2, 3, "differs"),
        (3, 0, "not_shelved"),
        (4, 0, "not_shelved"),
    ]


def test_purchase_order_stays_open_until_delivered_or_cancelled(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        inventory_levels=[update("2020-10-02T12:00:00-04:00", -1)],
        purchase_orders=[
            make_purchase_order(
                1,
                _october(2, hour=3),
                due_date=date(2020, 10, 2),
                cancelled_at=_october(5),
            ),
            make_purchase_order(2, _october(1), variant_id=MILK),
        ],
        goods_receipts=[
            make_goods_receipt(1, 1, _october(4), 6),
            make_goods_receipt(2, 2, _october(2), 11),
        ],
    )
    publish_inventory_position(spark, source_dir, str(tmp_path))
    position_df = spark.read.parquet(str(tmp_path / "inventory_position"))
    assert values(position_df.filter("date <= '2020-10-05'").drop("location_id")) == [
        ("2020-10-01", TEA, None, 10, 0, None),
        ("2020-10-01", MILK, None, 10, 0, None),
        ("2020-10-02", TEA, -1, 10, 0, 10),
        ("2020-10-03", TEA, -1, 10, 10, 10),
        ("2020-10-04", TEA, -1, 4, 4, 4),
        ("2020-10-05", TEA, -1, 0, 0, 0),
    ]


def test_reorder_subtracts_open_orders_unless_long_overdue(spark, tmp_path):
    sales_dates = [date(2020, 11, 22) + timedelta(days=offset) for offset in range(28)]
    ordered_at = datetime(2020, 12, 1)
    source_dir = write_sources(
        tmp_path,
        inventory_levels=[
            update("2020-10-02T12:00:00-04:00", 4, item_id) for item_id in (TEA, MILK)
        ],
        shop_orders=[
            make_order(order_id, f"{day}T15:00:00Z")
            for order_id, day in enumerate(sales_dates)
        ],
        order_line_items=[
            make_order_line(100 * item_id + order_id, order_id, 2, item_id)
            for order_id in range(28)
            for item_id in (TEA, MILK)
        ],
        purchase_orders=[
            make_purchase_order(1, ordered_at, due_date=date(2020, 12, 6)),
            make_purchase_order(2, ordered_at, due_date=date(2020, 12, 5)),
            make_purchase_order(
                3,
                ordered_at,
                due_date=date(2020, 12, 24),
                cancelled_at=ordered_at,
                supplier_id=0,
            ),
            make_purchase_order(4, datetime(2020, 12, 22)),
        ],
        goods_receipts=[
            make_goods_receipt(1, 1, datetime(2020, 12, 5, 1), 3),
            make_goods_receipt(2, 1, datetime(2020, 12, 22), 7),
        ],
    )
    assert values(reorder_with_open_orders(spark, source_dir).drop("location_id")) == [
        (TEA, 1, 5, 4, 7, 10, 24, 13),
        (MILK, None, 3, 4, 0, 0, 20, 16),
    ]


def test_price_variance_requires_both_costs_and_groups_by_local_month(spark, tmp_path):
    order_costs = [(1, Decimal(3)), (1, Decimal("1.5")), (1, None), (2, Decimal(3))]
    source_dir = write_sources(
        tmp_path,
        product_loads=[
            make_listing("2020-10-01T06:00", unit_cost=Decimal(cost))
            for cost in (0, 1, 2)
        ],
        purchase_orders=[
            make_purchase_order(order_id, _october(day), unit_cost=cost)
            for order_id, (day, cost) in enumerate(order_costs)
        ],
        goods_receipts=[
            make_goods_receipt(order_id, order_id, datetime(2020, 11, 1, 3), 10)
            for order_id in range(4)
        ]
        * 2,
    )
    assert values(purchase_price_variance(spark, source_dir)) == [
        (1, "2020-10-01", 40, 20, 10, 10, 45, 40, 5, 0.125)
    ]

"""Test stock and sales report edge cases against hand-calculated results for a small chain. Names are fictional."""

from datetime import date
from decimal import Decimal

import pytest

from shelfledger.jobs import JOBS
from tests.support.records import (
    MILK,
    OTHER_SHOP,
    SHOP,
    TEA,
    make_order_line,
    make_listing,
    make_order,
    make_refund,
    update,
    values,
    write_sources,
)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the test dataset.

    Tea goes out of stock at 22:00 on 5 October and is restocked at 03:00 on the 8th.
    Milk is stocked in the other shop and has one sale, which has no location.
    """
    tea_levels = {
        "01T00": 4,
        "05T22": 0,
        "08T03": 5,
        "09T03": 8,
        "10T01": 9,
        "10T03": 4,
    }
    levels = [
        update(f"2020-10-{time}:00:00+00:00", units)
        for time, units in tea_levels.items()
    ]
    levels += [
        update("2020-10-10T03:00:00+00:00", 2),
        update("2020-10-01T00:00:00+00:00", 2, MILK, OTHER_SHOP),
    ]
    discount = {
        "_sdc_source_key_id": 1,
        "_sdc_level_0_id": 1,
        "amount_set__shop_money__amount": Decimal(1),
    }
    source_dir = write_sources(
        tmp_path_factory.mktemp("sources"),
        inventory_levels=levels,
        product_loads=[
            make_listing(
                "2020-10-02T09:00:00",
                TEA,
                unit_cost=Decimal("3.3333"),
                supplier_status=" BACKORDERED",
            ),
            make_listing("2020-10-02T09:00:00", MILK, unit_cost=Decimal(5)),
        ],
        shop_orders=[
            make_order(1, "2020-10-02T12:00:00Z", SHOP, ("dp ", "014")),
            make_order(2, "2020-10-02T12:00:00Z", None),
        ],
        order_line_items=[
            make_order_line(1, 1, 8, TEA, "10"),
            make_order_line(2, 2, 1, MILK, "20"),
        ],
        refund_line_items=[make_refund(1, 1, 1), make_refund(2, 1, 8)],
        discount_allocations=[discount],
    )
    return lambda job_name, *columns: values(
        JOBS[job_name](spark, source_dir), *columns
    )


def test_abc_class_b_starts_at_exactly_eighty_percent_cumulative_share(report):
    assert report("abc_xyz_classes", "variant_id", "share_before", "abc", "xyz") == [
        (TEA, 0, "A", "Z"),
        (MILK, 0.8, "B", "Z"),
    ]


def test_stockout_duration_is_split_at_midnight(report):
    stockout_hours = [
        (day, seconds / 3600)
        for day, seconds in report("shelf_availability", "date", "out_seconds")
        if seconds
    ]
    assert stockout_hours == [
        ("2020-10-05", 2),
        ("2020-10-06", 24),
        ("2020-10-07", 24),
        ("2020-10-08", 3),
    ]


def test_stockout_episode_spans_days_with_no_closing_stock(report):
    assert report("stockout_episodes") == [
        (SHOP, TEA, "2020-10-05", "2020-10-07", 3, 5, False)
    ]


def test_stockout_days_are_attributed_to_backorder(report):
    assert report("stockout_causes") == [("2020-10-05", "Miami", "backordered", 3, 1)]


def test_lost_sales_count_only_days_with_no_opening_or_closing_stock(report):
    # In stock from 2 to 4 October and on every day after the 8th.
    stocked_days = 3 + (date(2020, 12, 20) - date(2020, 10, 8)).days
    expected = [(2, stocked_days, pytest.approx(2 * 8 / stocked_days))]
    assert (
        report("lost_sales_estimate", "empty_days", "stocked_days", "lost_units")
        == expected
    )


def test_tied_closing_updates_are_both_kept_and_higher_quantity_carries_forward(report):
    rows = report(
        "inventory_last_per_day", "start_date", "inventory_quantity", "end_date"
    )
    assert [row[1:] for row in rows if row[0] == "2020-10-10"] == [
        (2, "2020-10-09"),
        (4, "2020-12-21"),
    ]


def test_fifo_consumes_oldest_receipt_first(report):
    assert report(
        "stock_age_fifo", "inventory_item_id", "units_received", "units_left"
    ) == [
        (TEA, 1, 1),
        (TEA, 3, 3),
        (MILK, 2, 2),
    ]


def test_dead_stock_ignores_sales_without_location(report):
    assert report("dead_stock", "variant_id", "last_sale_date", "tied_up_value") == [
        (TEA, "2020-10-02", Decimal("13.3332")),
        (MILK, None, 10),
    ]


def test_return_on_stock_counts_days_with_known_cost(report):
    assert report("margin_return_on_stock")[-1] == (
        MILK,
        80,
        10,
        15,
        pytest.approx(15 / 800 * 365),
    )


def test_house_account_near_misses_detect_case_and_whitespace_differences(report):
    assert report("house_account_near_misses") == [
        ("dp  014", "DP 014", 7100000014, 1, 0, 1)
    ]

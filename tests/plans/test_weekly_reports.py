"""Test sales and stock reports against hand-calculated results for two weeks at one shop. Names are fictional."""

from decimal import Decimal

import pytest

from shelfledger.jobs import JOBS
from tests.support.records import (
    MILK,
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

_FIRST_WEEK = "2020-10-05"
_SECOND_WEEK = "2020-10-12"


def _make_discount(line_position, amount):
    return {
        "_sdc_source_key_id": 1,
        "_sdc_level_0_id": line_position,
        "amount_set__shop_money__amount": amount,
    }


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the two-week test dataset.

    Tea has a unit cost of 2. Two units sell at 5 each with a total discount of 1. A week later,
    eight sell at 2.50 each and one is refunded. Its stock falls from 10 to 7 and then to 1.
    Two units of milk sell at 1 each; milk has no stock record, cost or category.
    """
    stock_levels = {"05T00": 10, "06T12": 7, "13T13": 1}
    source_dir = write_sources(
        tmp_path_factory.mktemp("sources"),
        inventory_levels=[
            update(f"2020-10-{time}:00:00+00:00", units)
            for time, units in stock_levels.items()
        ],
        product_loads=[
            make_listing(
                "2020-10-01T09:00:00",
                TEA,
                macro_category="Drinks",
                unit_cost=Decimal(2),
            ),
            make_listing("2020-10-01T09:00:00", MILK, macro_category="0"),
        ],
        shop_orders=[
            make_order(1, "2020-10-06T12:00:00Z", name=("Ana", "A")),
            make_order(2, "2020-10-13T12:00:00Z"),
        ],
        order_line_items=[
            make_order_line(1, 1, 2, TEA, "5", vendor=" Leaf"),
            make_order_line(2, 1, 2, MILK, "1", vendor=""),
            make_order_line(3, 2, 8, TEA, "2.50", vendor="LEAF "),
        ],
        refund_line_items=[make_refund(1, 3)] * 2,
        discount_allocations=[
            *[_make_discount(1, Decimal("0.50"))] * 2,
            _make_discount(9, None),
        ],
    )
    return lambda job_name, *columns: values(
        JOBS[job_name](spark, source_dir), *columns
    )


def test_discount_totals_include_identical_and_unmatched_allocations(report):
    assert report("line_discount_totals") == [(1, 1, 1, 2, 1), (1, 9, None, 1, None)]


def test_margin_includes_only_lines_with_known_cost(report):
    rows = report(
        "category_margin_rollup",
        "level",
        "macro_category",
        "net_sales",
        "total_cost",
        "gross_margin",
    )
    assert [row for row in rows if row[0] in ("macro", "total")] == [
        ("macro", None, 2, 0, 0),
        ("macro", "Drinks", 26.5, 18, 8.5),
        ("total", None, 28.5, 18, 8.5),
    ]


def test_refund_rates_normalize_vendor_names_and_deduplicate_refunds(report):
    assert report("vendor_refund_rates") == [
        ("2020-10-01", None, 1, 0, 0, 2, 0, 0, 0),
        ("2020-10-01", "leaf", 2, 1, 0, 10, 1, 2.5, 0.1),
    ]


def test_buyer_count_excludes_guests_and_first_week_growth_is_null(report):
    assert report("location_weekly_summary") == [
        (_FIRST_WEEK, SHOP, "MIA-001", 1, 1, 2, 4, 1, 11, None),
        (_SECOND_WEEK, SHOP, "MIA-001", 1, 0, 1, 7, 0, 17.5, pytest.approx(6.5 / 11)),
    ]


def test_top_sellers_break_ties_by_lowest_variant_id(report):
    assert report("top_sellers_weekly") == [
        (_FIRST_WEEK, SHOP, 1, TEA, 2, 0.5, None),
        (_FIRST_WEEK, SHOP, 2, MILK, 2, 0.5, None),
        (_SECOND_WEEK, SHOP, 1, TEA, 7, 1.0, 1),
    ]


def test_price_change_starts_new_period(report):
    assert report(
        "price_history", "variant_id", "first_date", "price", "previous_price", "units"
    ) == [
        (TEA, "2020-10-06", 5, None, 2),
        (TEA, "2020-10-13", 2.5, 5, 8),
        (MILK, "2020-10-06", 1, None, 2),
    ]


def test_elasticity_is_minus_two_when_price_halves_and_units_quadruple(report):
    assert report("price_elasticity") == [("Drinks", 1, 2, pytest.approx(-2))]


def test_intermittent_demand_forecast_requires_two_days_with_sales(report):
    smoothed_demand = 0.9 * 2 + 0.1 * 8
    expected = (
        SHOP,
        TEA,
        2,
        "2020-10-13",
        pytest.approx(smoothed_demand),
        pytest.approx(7),
        pytest.approx(smoothed_demand / 7),
    )
    assert report("intermittent_demand_forecast") == [expected]


def test_stock_as_of_join_uses_latest_update_at_or_before_sale(report):
    rows = report("stock_at_sale_time", "line_id", "stock_before", "oversold")
    assert rows == [(1, 7, False), (2, None, None), (3, 7, True)]


def test_shrinkage_ignores_opening_stock_and_can_be_negative(report):
    assert report("shrinkage_reconciliation") == [
        (_FIRST_WEEK, SHOP, TEA, 0, 3, 2, 1),
        (_FIRST_WEEK, SHOP, MILK, 0, 0, 2, -2),
        (_SECOND_WEEK, SHOP, TEA, 0, 6, 8, -2),
    ]


def test_dashboard_drops_sales_without_stock_and_double_counts_sales_with_duplicate_refunds(
    report,
):
    assert report("sales_without_stock") == [
        ("2020-10-06", SHOP, MILK, 1, 2, "no_stock_record")
    ]
    assert [row for row in report("sales_reconciliation") if any(row[1:])] == [
        ("2020-10-06", 4, 4, 2, 2, -2),
        ("2020-10-13", 8, 16, 16, 16, 8),
    ]


def test_sell_through_uses_weekly_closing_stock(report):
    rows = report(
        "weekly_sell_through",
        "week_start",
        "units_sold",
        "closing_units",
        "sell_through",
    )
    assert rows[:3] == [
        (_FIRST_WEEK, 2, 7, 2 / 9),
        (_SECOND_WEEK, 8, 1, 8 / 9),
        ("2020-10-19", 0, 1, 0),
    ]


def test_turnover_divides_cost_of_net_sales_by_mean_stock_value(report):
    assert report("inventory_valuation", "date", "stock_value")[:2] == [
        ("2020-10-05", 20),
        ("2020-10-06", 14),
    ]
    mean_stock_value = (20 + 7 * 14 + 19 * 2) / 27
    expected_october = (
        "2020-10-01",
        SHOP,
        "Drinks",
        27,
        18,
        pytest.approx(mean_stock_value),
        pytest.approx(18 / mean_stock_value),
    )
    assert report("inventory_turnover")[0] == expected_october


def test_days_of_cover_uses_net_sales_from_previous_seven_days(report):
    cover_by_date = {
        day: metrics
        for day, *metrics in report("days_of_cover", "date", "cover_days", "status")
    }
    actual = [cover_by_date[f"2020-10-{day}"] for day in ("06", "07", "13", "20", "21")]
    assert actual == [
        [None, "idle"],
        [24.5, "ok"],
        [3.5, "ok"],
        [1, "low"],
        [None, "idle"],
    ]

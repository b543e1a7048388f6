"""Test catalog and sales jobs against hand-calculated results. Customer names are fictional."""

from shelfledger.plans.catalog.history import product_history
from shelfledger.plans.catalog.snapshot import product_daily_snapshot
from shelfledger.plans.sales.locations import allocate_unlocated_sales
from tests.support.records import (
    MILK,
    TEA,
    make_order_line,
    make_listing,
    make_order,
    values,
    write_sources,
)


def test_snapshot_uses_latest_daily_load_even_if_it_has_only_placeholders(
    spark, tmp_path
):
    loads = [
        make_listing("2020-10-01T01:00:00", MILK),
        make_listing(
            "2020-10-01T02:00:00", TEA, macro_category="0", target_selection="ÉLITE "
        ),
        make_listing("2020-10-02T09:00:00", TEA),
        make_listing("2020-10-02T10:00:00", 1),
    ]
    snapshot_df = product_daily_snapshot(
        spark, write_sources(tmp_path, product_loads=loads)
    )
    assert values(
        snapshot_df,
        "date",
        "load_timestamp",
        "variant_id",
        "macro_category",
        "target_selection",
    ) == [("2020-10-01", "2020-09-30 22:00:00", TEA, None, "élite ")]


def test_snapshot_gaps_do_not_close_product_version(spark, tmp_path):
    names_by_day = {1: "Tea", 5: "Tea", 9: "tea"}
    loads = [
        make_listing(f"2020-10-0{day}T09:00:00", product_name=name)
        for day, name in names_by_day.items()
    ]
    history_df = product_history(spark, write_sources(tmp_path, product_loads=loads))
    assert values(history_df, "version", "valid_from", "valid_to") == [
        (1, "2020-10-01", "2020-10-08"),
        (2, "2020-10-09", None),
    ]


def test_unlocated_sales_are_allocated_by_largest_remainder(spark, tmp_path):
    units_by_location = {None: 5, 1: 1, 2: 1, 3: 1, 4: 4}
    orders = [
        make_order(order_id, "2020-10-01T12:00:00Z", location_id)
        for order_id, location_id in enumerate(units_by_location)
    ]
    order_lines = [
        make_order_line(order_id, order_id, units)
        for order_id, units in enumerate(units_by_location.values())
    ]
    allocated_df = allocate_unlocated_sales(
        spark, write_sources(tmp_path, shop_orders=orders, order_line_items=order_lines)
    )
    assert values(allocated_df, "location_id", "allocated_units") == [
        (1, 1),
        (2, 1),
        (4, 3),
    ]

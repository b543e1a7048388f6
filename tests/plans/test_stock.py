"""Test stock jobs against hand-calculated results."""

from shelfledger.definitions import load_definition
from shelfledger.plans.planning.shelf_days import location_sku_daily
from shelfledger.plans.stock.current import upsert_current_stock
from shelfledger.plans.stock.levels import daily_inventory
from shelfledger.plans.stock.movements import stock_age_fifo
from shelfledger.plans.stock.updates import inventory_intervals, inventory_updates
from shelfledger.rules import Rules, KnownBadUpdate
from shelfledger.sinks.journal import Journal
from tests.support.awkward import generate_edge_case_tables
from tests.support.records import (
    OTHER_SHOP,
    TEA,
    append_source_file,
    update,
    values,
    write_sources,
)
from tests.support.sql import assert_same_rows, run_sql
from tests.support.stops import list_data_files, stopping


def test_intervals_end_day_before_next_update_or_at_as_of_time(spark, tmp_path):
    levels = [
        update("2020-10-01T12:00:00-04:00", 1),
        update("2020-10-01T15:00:00-04:00", 2),
        update("2020-10-04T02:00:00-04:00", 3),
        update("2020-10-02T12:00:00Z", 4),
    ]
    intervals_df = inventory_intervals(
        spark, write_sources(tmp_path, inventory_levels=levels)
    )
    assert values(
        intervals_df, "inventory_quantity", "start_date", "end_date", "end_timestamp"
    ) == [
        (1, "2020-10-01", "2020-09-30", "2020-10-01 11:00:00"),
        (2, "2020-10-01", "2020-10-02", "2020-10-03 22:00:00"),
        (3, "2020-10-03", "2020-12-20", "2020-12-20 23:00:00"),
        (4, None, None, None),
    ]


def test_daily_inventory_breaks_ties_by_highest_quantity_and_carries_nulls_forward(
    spark, tmp_path
):
    tied_updates = [
        update("2020-12-17T12:00:00-05:00", quantity) for quantity in (3, 9, None, 9)
    ]
    source_dir = write_sources(
        tmp_path,
        inventory_levels=[*tied_updates, update("2020-12-19T12:00:00-05:00", None)],
    )
    assert values(
        daily_inventory(spark, source_dir), "date", "day_of_week", "inventory_quantity"
    ) == [
        ("2020-12-17", "Thursday", 9),
        ("2020-12-18", "Friday", 9),
        ("2020-12-19", "Saturday", None),
        ("2020-12-20", "Sunday", None),
    ]


def test_locations_with_same_name_share_history_and_non_shops_are_excluded(
    spark, tmp_path
):
    location_names = {1: "MIA-009", 2: "MIA-009", 3: "GVA-Training", 4: None}
    update_days = {1: 19, 2: 20, 3: 19, 4: 19, 5: 19}
    levels = [
        update(f"2020-12-{day}T12:00:00-05:00", 5, at=location_id)
        for location_id, day in update_days.items()
    ]
    locations = [
        {"id": location_id, "name": name}
        for location_id, name in location_names.items()
    ]
    daily_df = daily_inventory(
        spark, write_sources(tmp_path, inventory_levels=levels, locations=locations)
    )
    assert values(daily_df, "date", "location_id") == [
        ("2020-12-19", 1),
        ("2020-12-20", 2),
    ]


def test_excluding_known_bad_update_falls_back_to_previous_update(spark, tmp_path):
    bad_update = KnownBadUpdate("MIA-001", TEA, "2020-12-20T15:00:00-05:00")
    levels = [
        update("2020-12-20T12:00:00-05:00", 4),
        update(bad_update.updated_at, 4000),
        update(bad_update.updated_at, 5, at=OTHER_SHOP),
        update(bad_update.updated_at, 6, at=404),
        update(None, 7),
    ]
    source_dir = write_sources(tmp_path, inventory_levels=levels)
    rules = Rules(wrong_entries=(bad_update,))
    assert values(
        inventory_updates(spark, source_dir, rules), "inventory_quantity"
    ) == [(4,), (5,)]
    assert values(daily_inventory(spark, source_dir, rules), "inventory_quantity") == [
        (4,),
        (5,),
    ]


def test_rules_allow_empty_exclusions_and_mappings(spark, tmp_path):
    rules = Rules(
        wrong_entries=(), excluded_locations=(), house_accounts={}, market_areas={}
    )
    source_dir = write_sources(
        tmp_path, inventory_levels=[update("2020-12-20T12:00:00-05:00", 4)]
    )
    assert values(
        location_sku_daily(spark, source_dir, rules), "msa", "inventory_quantity"
    ) == [("New MSA", 4)]


def test_fifo_consumes_oldest_units_first(spark, tmp_path):
    levels = [
        update(f"2020-12-0{day}T12:00:00Z", units)
        for day, units in enumerate([5, -2, 4, 10, 7], start=1)
    ]
    receipts_df = stock_age_fifo(
        spark, write_sources(tmp_path, inventory_levels=levels)
    )
    assert values(receipts_df, "units_received", "units_left", "age_days") == [
        (4, 1, 18),
        (6, 6, 17),
    ]


def test_current_stock_upsert_resumes_and_processes_late_arriving_data(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", **generate_edge_case_tables())
    target_dir = str(tmp_path / "target")
    with stopping(Journal, "record", at_call=5):
        upsert_current_stock(spark, source_dir, target_dir)
    late_updates = [
        update("2020-01-01T00:00:00Z", 77, item=105, at=3),
        update("2021-01-01T00:00:00Z", 78, item=111, at=3),
    ]
    append_source_file(source_dir, "inventory_levels", late_updates)
    current_stock_df = upsert_current_stock(spark, source_dir, target_dir)
    assert_same_rows(
        current_stock_df, run_sql(load_definition("upsert_current_stock"), source_dir)
    )

    files_before = list_data_files(f"{target_dir}/current_stock")
    upsert_current_stock(spark, source_dir, target_dir)
    assert list_data_files(f"{target_dir}/current_stock") == files_before

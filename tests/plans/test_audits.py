"""Edge case tests for source data audits, with hand-computed expected results."""

from datetime import datetime, timedelta

from shelfledger.plans.catalog.relisting import relisted_variant_groups
from shelfledger.plans.quality.source_audits import (
    catalog_load_audit,
    current_flag_audit,
    late_arrival_profile,
    local_date_audit,
)
from tests.support.records import (
    MILK,
    TEA,
    make_listing,
    make_order,
    update,
    values,
    write_sources,
)


def test_catalog_audit_reports_missing_duplicate_and_placeholder_variants_in_last_load(
    spark, tmp_path
):
    loads = [
        ("01T08", TEA),
        ("01T08", MILK),
        ("01T09", TEA),
        ("01T09", TEA),
        ("02T08", TEA),
        ("02T09", 1),
    ]
    listings = [
        make_listing(f"2020-10-{load_time}:00:00", variant_id)
        for load_time, variant_id in loads
    ]
    audit_df = catalog_load_audit(
        spark, write_sources(tmp_path, product_loads=listings)
    )
    assert values(audit_df.filter("date BETWEEN '2020-10-01' AND '2020-10-03'")) == [
        ("2020-10-01", 2, "2020-10-01 09:00:00", 2, 1, 1, 1),
        ("2020-10-02", 2, "2020-10-02 09:00:00", 1, 0, 1, 0),
        ("2020-10-03", 0, None, 0, 0, 0, 0),
    ]


def test_current_flag_audit_allows_multiple_flags_at_same_timestamp(spark, tmp_path):
    timestamps = (
        "2020-10-01T11:00:00Z",
        "2020-10-01T12:00:00Z",
        "2020-10-01T08:00:00-04:00",
    )
    flags = {
        1: (None, False, None),
        2: (True, False, False),
        3: (True, True, False),
        4: (False, True, True),
    }
    levels = [
        update(ts, 1, item_id, current_indicator=flag)
        for item_id in flags
        for ts, flag in zip(timestamps, flags[item_id])
    ]
    audit_df = current_flag_audit(
        spark, write_sources(tmp_path, inventory_levels=levels)
    )
    assert values(audit_df, "inventory_item_id", "problem") == [
        (1, "missing"),
        (2, "stale"),
        (3, "several"),
    ]


def test_late_arrival_thresholds_are_exclusive(spark, tmp_path):
    arrival_time = datetime(2020, 10, 3, 12)
    event_times = [
        arrival_time - timedelta(seconds=delay)
        for delay in [*[-5] * 96, 3600, 3601, 86_400, 86_401]
    ]
    levels = [
        update(f"{event_time.isoformat()}Z", 1, _sdc_batched_at=arrival_time)
        for event_time in event_times
    ]
    profile_df = late_arrival_profile(
        spark, write_sources(tmp_path, inventory_levels=levels)
    )
    assert values(profile_df) == [
        ("inventory_levels", "2020-10-03", 100, 3, 1, 86_400, 86_401)
    ]


def test_local_date_audit_flags_night_updates_as_early_and_winter_orders_as_late(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path,
        inventory_levels=[
            update("2020-10-02T03:59:59-04:00", 1),
            update("2020-10-02T04:00:00-04:00", 1),
        ],
        shop_orders=[
            make_order(1, "2020-10-10T04:30:00Z"),
            make_order(2, "2020-11-10T04:30:00Z"),
        ],
    )
    assert values(local_date_audit(spark, source_dir)) == [
        ("inventory_levels", "2020-10-01", 1, 1, 0),
        ("inventory_levels", "2020-10-02", 1, 0, 0),
        ("shop_orders", "2020-10-10", 1, 0, 0),
        ("shop_orders", "2020-11-10", 1, 0, 1),
    ]


def test_groups_variants_transitively_by_name_and_ignores_blank_names(spark, tmp_path):
    names = [
        (2, "Green Tea"),
        (3, " green\t TEA"),
        (3, "Mate"),
        (4, "mate"),
        (5, "Maté"),
        (5, " "),
        (6, ""),
    ]
    listings = [
        make_listing("2020-10-01T09:00:00", variant_id, product_name=name)
        for variant_id, name in names
    ]
    groups_df = relisted_variant_groups(
        spark, write_sources(tmp_path, product_loads=listings)
    )
    assert values(groups_df) == [(2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1), (6, 6, 1)]

"""Tests for how late-arriving data updates the stored tables."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from shelfledger.definitions import load_definition
from shelfledger.rules import Rules
from shelfledger.streaming.closing_stock import stream_daily_inventory
from shelfledger.streaming.refunds import stream_refund_matching
from shelfledger.streaming.restocking import stream_restock_visits
from shelfledger.streaming.runner import TriggerConfig
from shelfledger.streaming.sales import stream_trailing_sales
from shelfledger.streaming.stock_log import stream_stock_log_ingest
from shelfledger.streaming.stockouts import stream_stockout_alerts
from tests.support.records import (
    DEFAULT_ARRIVAL_TIME,
    SHOP,
    calendar,
    append_source_file,
    make_order_line,
    make_order,
    make_refund,
    update,
    values,
    write_sources,
)
from tests.support.sql import assert_same_rows, run_sql
from tests.support.stops import list_data_files


def test_late_reading_backdates_alert_and_conflicting_readings_retract_it(
    spark, tmp_path
):
    readings = [update("2020-09-01T10:00:00Z", 4), update("2020-11-03T10:00:00Z", 0)]
    source_dir = write_sources(tmp_path / "sources", inventory_levels=readings)

    def ingest_and_get_alerts(*updates):
        append_source_file(source_dir, "inventory_levels", list(updates))
        alerts_df = stream_stockout_alerts(spark, source_dir, str(tmp_path / "target"))
        return values(alerts_df, "out_at", "quantity_before", "cleared_at")

    assert ingest_and_get_alerts() == [("2020-11-03 10:00:00", 4, None)]
    assert ingest_and_get_alerts(update("2020-10-20T10:00:00Z", -1)) == [
        ("2020-10-20 10:00:00", 4, None)
    ]
    assert (
        ingest_and_get_alerts(
            update("2020-10-20T10:00:00Z", 2), update("2020-11-03T10:00:00Z", 1)
        )
        == []
    )


def test_late_increase_merges_restock_sessions_across_week_boundary(spark, tmp_path):
    initial_levels = [update("2020-09-01T10:00:00Z", 0, item) for item in (1, 2, 3)]
    isolated_increases = [
        update("2020-10-04T23:50:00Z", 5, item=1),
        update("2020-10-05T00:05:00Z", 6, item=2),
    ]
    source_dir = write_sources(
        tmp_path / "sources", inventory_levels=initial_levels + isolated_increases
    )
    target_dir = str(tmp_path / "target")
    assert stream_restock_visits(spark, source_dir, target_dir).isEmpty()

    append_source_file(
        source_dir, "inventory_levels", [update("2020-10-05T00:01:00Z", 1, item=3)]
    )
    visits_df = stream_restock_visits(spark, source_dir, target_dir)
    assert values(visits_df) == [
        (SHOP, "2020-10-04 23:50:00", "2020-10-05 00:05:00", 3, 12)
    ]


def test_late_update_rewrites_only_affected_and_latest_partitions(spark, tmp_path):
    levels = [
        update("2020-10-01T12:00:00-04:00", 5),
        update("2020-10-10T12:00:00-04:00", 7),
    ]
    initial_calendar = calendar(date(2020, 9, 1), date(2020, 10, 30))
    source_dir = write_sources(
        tmp_path / "sources", inventory_levels=levels, calendar_dates=initial_calendar
    )
    target_dir = tmp_path / "target"
    stream_daily_inventory(
        spark, source_dir, str(target_dir), Rules(as_of=datetime(2020, 11, 2, 3))
    )
    files_before = list_data_files(target_dir / "closing_stock")

    append_source_file(
        source_dir, "inventory_levels", [update("2020-10-08T12:00:00-04:00", 1)]
    )
    append_source_file(
        source_dir, "calendar_dates", calendar(date(2020, 10, 31), date(2020, 12, 18))
    )
    closing_stock_df = stream_daily_inventory(spark, source_dir, str(target_dir))

    assert_same_rows(
        closing_stock_df, run_sql(load_definition("stream_daily_inventory"), source_dir)
    )
    rewritten_partitions = {
        path.parts[0]
        for path in files_before - list_data_files(target_dir / "closing_stock")
    }
    assert {day for day in rewritten_partitions if day < "day=2020-10-29"} == {
        "day=2020-10-08",
        "day=2020-10-09",
    }


def test_very_late_reading_rewrites_only_changed_week_partitions(spark, tmp_path):
    days = [date(2020, 9, 1) + timedelta(days=3 * i) for i in range(30)]
    levels = [
        update(f"{day}T10:00:00Z", 4 * (i % 2 == 0)) for i, day in enumerate(days)
    ]
    source_dir = write_sources(tmp_path / "sources", inventory_levels=levels)
    target_dir = tmp_path / "target"
    stream_stockout_alerts(spark, source_dir, str(target_dir))
    files_before = {
        name: list_data_files(target_dir / name)
        for name in ("stockout_alerts", "_streams/stockout_alerts/ledger")
    }

    append_source_file(
        source_dir, "inventory_levels", [update("2020-09-09T10:00:00Z", 0)]
    )
    alerts_df = stream_stockout_alerts(spark, source_dir, str(target_dir))
    assert_same_rows(
        alerts_df, run_sql(load_definition("stream_stockout_alerts"), source_dir)
    )
    for name, files in files_before.items():
        assert {
            path.parts[0] for path in files ^ list_data_files(target_dir / name)
        } == {"week=2020-09-07"}


def test_closing_stock_is_forward_filled_without_new_data(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources", inventory_levels=[update("2020-12-10T12:00:00-05:00", 5)]
    )
    stream_daily_inventory(
        spark, source_dir, str(tmp_path), Rules(as_of=datetime(2020, 12, 14, 3))
    )
    stream_daily_inventory(spark, source_dir, str(tmp_path))
    stored_rows = values(
        spark.read.parquet(str(tmp_path / "closing_stock")),
        "date",
        "inventory_quantity",
    )
    assert stored_rows == [(f"2020-12-{day}", 5) for day in range(10, 21)]


def test_trailing_sales_are_deferred_until_calendar_is_extended(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        shop_orders=[
            make_order(1, "2020-09-09T12:00:00Z"),
            make_order(2, "2020-12-19T12:00:00Z"),
        ],
        order_line_items=[make_order_line(1, 1, 2), make_order_line(2, 2, 3)],
    )

    def run_and_read_output():
        stream_trailing_sales(spark, source_dir, str(tmp_path))
        return values(
            spark.read.parquet(str(tmp_path / "trailing_sales")),
            "date",
            "net_3_days",
            "net_7_days",
        )

    assert run_and_read_output() == [("2020-09-16", 0, 2), ("2020-12-20", 3, 3)]
    append_source_file(source_dir, "calendar_dates", [{"date": date(2020, 12, 19)}])
    assert run_and_read_output() == [
        ("2020-09-16", 0, 2),
        ("2020-12-20", 3, 3),
        ("2020-12-21", 3, 3),
    ]


def test_refund_matches_late_order_line_within_return_period(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        refund_line_items=[make_refund(1, 1, 3), make_refund(2, 2)],
    )
    on_time = DEFAULT_ARRIVAL_TIME + timedelta(hours=720)
    too_late = DEFAULT_ARRIVAL_TIME + timedelta(hours=720, seconds=1)
    append_source_file(
        source_dir,
        "order_line_items",
        [make_order_line(1, 9, 2, _sdc_batched_at=on_time)],
    )
    append_source_file(
        source_dir,
        "order_line_items",
        [make_order_line(2, 9, 2, _sdc_batched_at=too_late)],
    )
    matches_df = stream_refund_matching(
        spark, source_dir, pace=TriggerConfig(files_per_batch=1)
    )
    assert values(matches_df, "refund_id", "order_id", "status") == [
        (1, 9, "over_refund"),
        (2, None, "unmatched"),
    ]


def test_running_stream_ingests_new_files(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, inventory_levels=[update("2020-10-01T10:00:00Z", 1)]
    )
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(
            stream_stock_log_ingest,
            spark,
            source_dir,
            pace=TriggerConfig(every="1 second"),
        )
        while not (spark.streams.active or ingest_future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_source_file(
                source_dir,
                "inventory_levels",
                [update("2020-10-01T10:00:00Z", units) for units in (1, 2)],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(ingest_future.result(), "available") == [(1,), (2,)]

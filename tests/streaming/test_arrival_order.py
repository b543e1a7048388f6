"""Test that streaming output matches the batch result after each micro-batch, despite out-of-order data and failures."""

import random
from functools import partial

import pytest

from shelfledger.definitions import load_definition
from shelfledger.jobs import JOBS
from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.sinks.journal import Journal
from tests.support.awkward import generate_edge_case_tables
from tests.support.records import Record, append_source_file, write_sources
from tests.support.sql import assert_same_rows, run_sql
from tests.support.stops import stopping

_STREAMED_TABLES = {
    "stream_stock_log_ingest": ["inventory_levels"],
    "stream_daily_inventory": ["inventory_levels"],
    "stream_stockout_alerts": ["inventory_levels"],
    "stream_restock_visits": ["inventory_levels"],
    "stream_hourly_sales": ["shop_orders", "order_line_items"],
    "stream_trailing_sales": ["shop_orders", "order_line_items", "refund_line_items"],
    "stream_refund_matching": ["order_line_items", "refund_line_items"],
}
# Where to inject a one-time failure in each job's second and third batch: (class, method, call number).
_FAILURE_POINTS = {
    "stream_stock_log_ingest": [
        (AppendOnlyTable, "append", 1),
        (AppendOnlyTable, "read", 1),
    ],
    "stream_daily_inventory": [(Journal, "record", 1), (Journal, "record", 3)],
    "stream_stockout_alerts": [(Journal, "record", 2), (Journal, "record", 3)],
    "stream_restock_visits": [(Journal, "record", 3), (Journal, "record", 4)],
    "stream_hourly_sales": [(AppendOnlyTable, "append", 2), (Journal, "record", 2)],
    "stream_trailing_sales": [(AppendOnlyTable, "append", 4), (Journal, "record", 1)],
    "stream_refund_matching": [(AppendOnlyTable, "append", 1), (Journal, "record", 1)],
}


def _split_into_batches(
    records: list[Record], rng: random.Random
) -> list[list[Record]]:
    """Split records into three shuffled batches: a mix of older and newer, the remaining older, the remaining newer."""
    sorted_records = sorted(
        records,
        key=lambda record: record.get("updated_at") or str(record["_sdc_batched_at"]),
    )
    older = sorted_records[: len(records) * 3 // 4]
    newer = sorted_records[len(records) * 3 // 4 :]
    rng.shuffle(older)
    rng.shuffle(newer)
    return [older[::2] + newer[::2], older[1::2], newer[1::2]]


@pytest.mark.parametrize("name", _STREAMED_TABLES)
def test_stream_matches_batch_result_after_each_micro_batch(spark, tmp_path, name):
    tables = generate_edge_case_tables()
    rng = random.Random(2)
    batches_by_table = {
        table: _split_into_batches(tables.pop(table), rng)
        for table in _STREAMED_TABLES[name]
    }
    source_dir = write_sources(tmp_path / "sources", **tables)
    run_job = partial(JOBS[name], spark, source_dir, str(tmp_path / "target"))

    for batch_index, failure_point in enumerate([None, *_FAILURE_POINTS[name]]):
        for table, batches in batches_by_table.items():
            append_source_file(source_dir, table, batches[batch_index])
        if failure_point:
            with stopping(*failure_point):
                run_job()
        assert_same_rows(run_job(), run_sql(load_definition(name), source_dir))

"""Tests for file ingestion. The input data is synthetic and includes deliberately corrupt records."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shelfledger.loading.order_documents import load_order_documents
from shelfledger.loading.stock_files import load_stock_log_files
from shelfledger.plans.sales.lines import net_order_lines
from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.sources.formats import CORRUPT_RECORD_COLUMN
from tests.support.records import TEA, values
from tests.support.settings import session_settings
from tests.support.stops import list_data_files, stopping

_HEADER = "inventory_item_id,location_id,available,updated_at,current_indicator,_sdc_batched_at\n"


def test_stock_files_are_split_by_status_and_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text(
        _HEADER + "1,7,-2,2020-10-01T10:00:00-04:00,true,2020-10-01T14:30:00\n"
        '2,7,,"",,2020-10-01T14:30:00\n'
        '3,7,,"10/01/2020, 10:00 ",false,2020-10-01T14:30:00\n'
        "4,7,,2020-10-01T10:00:00Z,false,2020-10-01T14:30:00.000001\n"
        "5,7,many,2020-10-01T10:00:00Z,false,2020-10-01T14:30:00\n"
    )
    with stopping(AppendOnlyTable, "append"):
        load_stock_log_files(spark, str(landing_dir), target_dir)
    load_stock_log_files(spark, str(landing_dir), target_dir)
    (landing_dir / "tuesday.csv").write_text(
        _HEADER + "6,7,1,2020-10-02T10:00:00Z,true,2020-10-02T10:30:00\n" * 2
    )

    assert values(
        load_stock_log_files(spark, str(landing_dir), target_dir),
        "inventory_item_id",
        "read_at",
        "status",
    ) == [
        (1, "2020-10-01 14:00:00", "accepted"),
        (2, None, "missing_time"),
        (3, None, "bad_time"),
        (4, "2020-10-01 10:00:00", "missing_quantity"),
        (5, "2020-10-01 10:00:00", "malformed"),
        (6, "2020-10-02 10:00:00", "accepted"),
        (6, "2020-10-02 10:00:00", "accepted"),
    ]
    quarantine_df = spark.read.parquet(f"{target_dir}/stock_updates_quarantine")
    assert values(quarantine_df.filter("status = 'bad_time'"), "updated_at") == [
        ("10/01/2020, 10:00 ",)
    ]
    assert (
        quarantine_df.filter(col(CORRUPT_RECORD_COLUMN).startswith("5,7,many")).count()
        == 1
    )


def test_loads_order_documents_into_source_tables(spark, tmp_path):
    refund = {"id": 9, "quantity": 1, "subtotal": 2.5}
    line_item = {
        "position": 0,
        "id": 5,
        "variant_id": TEA,
        "title": 'Tea 🍵\n"hot"',
        "price": "2.50",
        "quantity": 3,
    }
    line_item |= {
        "refunds": [refund, refund],
        "discounts": [{"amount": 0.1}, {"amount": 0.1}, {}],
    }
    documents = [
        {
            "id": 1,
            "created_at": "2020-10-01T12:00:00Z",
            "customer": {"first_name": "Ana", "last_name": "Ñu"},
            "line_items": [line_item],
        },
        {"id": 2, "created_at": "", "customer": {"first_name": "Bo"}},
    ]
    landing_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    landing_dir.mkdir()
    (landing_dir / "orders.jsonl").write_text(
        "\n".join([*map(json.dumps, documents), '{"id": 3, "created', "{}"])
    )

    load_order_documents(spark, str(landing_dir), target_dir)
    assert values(load_order_documents(spark, str(landing_dir), target_dir)) == [
        (1, "2020-10-01T12:00:00Z", "Ana Ñu", 1, 3, 11, 2, 2, Decimal("0.20")),
        (2, "", None, 0, 0, 0, 0, 0, Decimal(0)),
    ]
    assert values(
        net_order_lines(spark, target_dir), "line_id", "net_quantity", "net_sales"
    ) == [(5, 2, Decimal("4.80"))]
    assert spark.read.text(f"{target_dir}/rejected_documents").count() == 2


def test_large_stock_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "year.csv").write_text(
        _HEADER + f'1,7,2,"{"x," * 2000}",true,2020-10-01T14:30:00\n' * 10_000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        loaded_df = load_stock_log_files(
            spark, str(tmp_path / "inbox"), str(tmp_path / "target")
        )
    assert values(loaded_df.groupBy("status").count()) == [("bad_time", 10_000)]
    assert len(list_data_files(tmp_path / "target" / "stock_updates_quarantine")) >= 5


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_reads_match_whole_file_reads(spark, tmp_path, monkeypatch, line_end):
    base_lines = (
        '1,7,2,2020-10-01T10:00:00Z,true,2020-10-01T14:30:00\n2,7,many,"a, ""b"" ",,2020-10-01T14:30:00\n3,7\n'
        * 5
    )
    edge_cases = {
        "a [1] {b,c} 5%": "",
        "break": '4,7,1,"a\nb",true,\n',
        "blanks": "  \n",
        "gap": "\n",
        "quote": 'a"\n',
    }
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for name, edge_case in edge_cases.items():
        (landing_dir / f"{name}.csv").write_text(
            _HEADER + base_lines + edge_case + base_lines, newline=line_end
        )

    def load_records(target_dir):
        loaded_df = load_stock_log_files(spark, str(landing_dir), str(target_dir))
        return values(loaded_df), values(
            spark.read.parquet(f"{target_dir}/stock_updates_quarantine"),
            CORRUPT_RECORD_COLUMN,
        )

    whole_file_result = load_records(tmp_path / "whole")
    assert [row[3] for row in whole_file_result[0] if row[0] == 4] == ["a\nb"]
    monkeypatch.setattr("shelfledger.loading.csv_files._LARGE_FILE_BYTES", 0)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert load_records(tmp_path / "split") == whole_file_result

"""Test refreshing, merging, backfilling and exporting the published tables, including interrupted runs."""

import csv
from collections import Counter, defaultdict
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import get_json_object

from shelfledger.definitions import load_definition
from shelfledger.plans.publishing.extract import export_sorted_extract
from shelfledger.plans.publishing.nightly import refresh_all_tables
from shelfledger.plans.publishing.product_inventory import (
    backfill_product_inventory,
    publish_product_inventory,
)
from shelfledger.plans.publishing.variant_sales import publish_hourly_variant_sales
from shelfledger.plans.purchasing.position import publish_inventory_position
from shelfledger.plans.quality.source_rules import FAILED_ROWS, validate_sources
from shelfledger.plans.stock.current import upsert_current_stock
from shelfledger.rules import Rules
from shelfledger.sinks.tables import StoredTable
from shelfledger.sources.schemas import SchemaMismatchError
from tests.support.awkward import generate_edge_case_tables
from tests.support.records import (
    calendar,
    update,
    values,
    write_sources,
)
from tests.support.settings import session_settings
from tests.support.settings import session_settings
from tests.support.sql import assert_same_rows, run_sql
from tests.support.stops import list_data_files

_LAST_WEEK_RULES = Rules(as_of=datetime(2020, 12, 14, 3))


def _snapshot_previous_week(tables):
    """Filter each table to the records available to the previous week's run."""

    def was_ingested(record):
        ingested_at = (
            record.get("_sdc_batched_at") or record.get("load_date") or datetime.min
        )
        return ingested_at <= _LAST_WEEK_RULES.as_of and record.get(
            "date", date.min
        ) <= date(2020, 12, 11)

    return {
        name: list(filter(was_ingested, records)) for name, records in tables.items()
    }


def _group_rows_by_key(dashboard_df):
    rows_by_key = defaultdict(Counter)
    for row in dashboard_df.collect():
        rows_by_key[str(row["date"]), row["location_id"], row["variant_id"]][row] += 1
    return rows_by_key


def test_refresh_writes_nothing_on_source_schema_mismatch(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources")
    parquet_path = Path(source_dir, "locations.parquet", "part-0.parquet")
    pq.write_table(
        pq.read_table(parquet_path).select(["name"]).rename_columns(["id"]),
        parquet_path,
    )
    with pytest.raises(
        SchemaMismatchError,
        match="locations.id should be bigint but is string; locations.name .* missing",
    ):
        refresh_all_tables(spark, source_dir, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize(
    "job",
    [
        publish_product_inventory,
        publish_hourly_variant_sales,
        publish_inventory_position,
        upsert_current_stock,
        partial(
            backfill_product_inventory,
            first_date=date(2020, 11, 9),
            last_date=date(2020, 11, 9),
        ),
    ],
)
def test_job_writes_nothing_if_source_column_is_missing(spark, tmp_path, job):
    source_dir = write_sources(tmp_path / "sources")
    for table, column in (
        ("inventory_levels", "available"),
        ("order_line_items", "quantity"),
    ):
        parquet_path = Path(source_dir, f"{table}.parquet", "part-0.parquet")
        pq.write_table(pq.read_table(parquet_path).drop_columns(column), parquet_path)
    with pytest.raises(SchemaMismatchError, match="missing"):
        job(spark, source_dir, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_backfill_overwrites_only_partitions_in_date_range(
    spark, tmp_path, awkward_dir
):
    target_dir = str(tmp_path)
    table_dir = tmp_path / "product_inventory"
    previous_source_dir = write_sources(
        tmp_path / "older", **generate_edge_case_tables(seed=7)
    )
    backfill_product_inventory(
        spark, previous_source_dir, target_dir, date(2020, 11, 1), date(2020, 11, 30)
    )
    files_before = list_data_files(table_dir)
    first_date = date(2020, 11, 9)
    last_date = date(2020, 11, 22)
    backfilled_df = backfill_product_inventory(
        spark, awkward_dir, target_dir, first_date, last_date
    )

    date_filter = f"date BETWEEN '{first_date}' AND '{last_date}'"
    expected = run_sql(
        f"FROM ({load_definition('publish_product_inventory')}) WHERE {date_filter}",
        awkward_dir,
    )
    assert_same_rows(backfilled_df.filter(date_filter), expected)
    assert all(
        f"day={first_date}" <= path.parts[0] <= f"day={last_date}"
        for path in files_before ^ list_data_files(table_dir)
    )


def test_extract_is_globally_sorted_and_replaces_stale_files(
    spark, tmp_path, awkward_dir
):
    extract_dir = tmp_path / "daily_extract"
    extract_dir.mkdir()
    (extract_dir / "part-99999.csv").write_text("left over from an earlier run\n0\n")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        extract_df = export_sorted_extract(spark, awkward_dir, str(tmp_path))

    files = sorted(extract_dir.glob("*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    sort_keys = [
        (int(row["location_id"]), row["date"], int(row["variant_id"])) for row in rows
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
    assert [int(row["row_position"]) for row in rows] == list(
        range(1, extract_df.count() + 1)
    )


def test_validation_writes_each_failing_row_with_its_rule(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources", inventory_levels=[update("soon", -1)] * 3
    )
    validate_sources(spark, source_dir, str(tmp_path))
    failed_df = StoredTable(spark, str(tmp_path), FAILED_ROWS).read()
    assert values(
        failed_df.select(
            "rule", get_json_object("record", "$.updated_at").alias("text"), "row_count"
        )
    ) == [
        ("stock_bad_time", "soon", 3),
        ("stock_negative_quantity", "soon", 3),
        ("stock_repeated_row", "soon", 2),
    ]

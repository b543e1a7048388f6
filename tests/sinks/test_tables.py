"""Tests for table overwrites, incremental aggregation and appends, including failure recovery."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfledger.scratch import resolve_output_dir
from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.sinks.folders import Folder
from shelfledger.sinks.journal import MAX_RETAINED_STEPS, Event, Journal
from shelfledger.sinks.layouts import TableSpec, by_day
from shelfledger.sinks.tables import FlatTable, StoredTable
from shelfledger.sources.schemas import SchemaMismatchError
from tests.support.records import values
from tests.support.settings import session_settings
from tests.support.stops import list_data_files, stopping

_TOTALS = TableSpec("totals", "date date, units bigint", by_day("date"), key=("date",))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), _TOTALS)


@pytest.fixture
def days(spark):
    """Return a factory that builds a DataFrame from {day of January: units}. A None key gives a null date."""

    def make_df(units_by_day):
        records = [
            (day and date(2020, 1, day), units) for day, units in units_by_day.items()
        ]
        return spark.createDataFrame(records, _TOTALS.columns)

    return make_df


def _sum_units_by_date(rows):
    return rows.groupBy("date").agg(F.sum("units").alias("units"))


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [("date", "date"), ("units", "bigint")]
    assert table.read().isEmpty()


def test_replace_removes_old_partitions(table, days):
    table.replace(days({1: 1, 2: 2, None: 3}))
    table.replace(days({2: 5}))
    assert values(table.read()) == [("2020-01-02", 5)]


def test_replace_partitions_preserves_other_partitions(table, days):
    table.replace(days({1: 1, 2: 2, 3: 3}))
    files_before = list_data_files(table.path)
    table.replace_partitions(days({1: 10, 3: 30}), ["2020-01-01", "2020-01-02"])
    assert values(table.read()) == [("2020-01-01", 10), ("2020-01-03", 3)]
    assert {path.parts[0] for path in files_before & list_data_files(table.path)} == {
        "day=2020-01-03"
    }


def test_merge_rewrites_only_partitions_with_outdated_keys(table, days):
    table.replace(days({1: 1, 2: 2, 3: 3}))
    files_before = list_data_files(table.path)
    table.merge("later", days({2: 20, 4: 40}), outdated_keys=days({1: None, 2: None}))
    assert values(table.read()) == [
        ("2020-01-02", 20),
        ("2020-01-03", 3),
        ("2020-01-04", 40),
    ]
    assert {path.parts[0] for path in files_before & list_data_files(table.path)} == {
        "day=2020-01-03"
    }


def test_merge_without_repartitioning_stages_small_files_and_resumes_after_failure(
    spark, table, days
):
    table.without_gathering().replace(days({1: 1, 2: 2, 3: 3}))
    with session_settings(spark, {"spark.shelfledger.rowsPerTask": "32"}), stopping(
        Journal, "record"
    ):
        table.without_gathering().merge(
            "later", days({1: 10, 2: 20}).coalesce(1), days({1: None, 2: None})
        )
    assert (
        spark.read.parquet(f"{table.path}/_staging/rows")
        .select("_metadata.file_path")
        .distinct()
        .count()
        == 2
    )
    assert table.resume() == ["full", "later"]
    assert values(table.read(), "units") == [(3,), (10,), (20,)]


def test_replayed_steps_are_idempotent(table, days):
    for step in ("first", "second", "first", "second"):
        table.fold(step, days({1: 1, None: 2}), _sum_units_by_date)
    assert values(table.read()) == [(None, 4), ("2020-01-01", 2)]
    assert table.resume() == ["first", "second"]


def test_partition_lost_in_failure_is_restored_from_staging(table, days):
    table.fold("first", days({1: 1, 2: 2}), _sum_units_by_date)
    with stopping(Journal, "record"):
        table.fold("second", days({1: 10}), _sum_units_by_date)
    days({}).write.mode("overwrite").parquet(f"{table.path}/day=2020-01-01")
    table.fold("second", days({1: 10}), _sum_units_by_date)
    assert values(table.read()) == [("2020-01-01", 11), ("2020-01-02", 2)]


def test_step_order_is_preserved_after_failed_initial_runs(spark, tmp_path, days):
    open_table = partial(StoredTable, spark, str(tmp_path), _TOTALS)
    for _ in range(2):
        with stopping(Journal, "record"):
            open_table().fold("first", days({1: 1}), _sum_units_by_date)
    for step in ("first", "second"):
        open_table().fold(step, days({1: 1}), _sum_units_by_date)
    assert open_table().resume() == ["first", "second"]


def test_resumed_merge_does_not_duplicate_inserted_rows(table, days):
    table.replace(days({1: 1, 2: 2}))
    with stopping(type(days({}).write), "parquet", at_call=4):
        table.merge("later", days({2: 20, 3: 30}), outdated_keys=days({2: None}))
    assert table.partitions()[-1] == "2020-01-03"
    assert table.resume() == ["full", "later"]
    assert values(table.read(), "units") == [(1,), (20,), (30,)]


def test_failed_upsert_resets_applied_steps_only_if_partition_is_lost(table, days):
    def max_units_by_date(rows):
        return rows.groupBy("date").agg(F.max("units").alias("units"))

    table.upsert("first", days({1: 1, 2: 2}), max_units_by_date)
    files_before = list_data_files(table.path)
    with stopping(StoredTable, "_overwrite"):
        table.upsert("second", days({1: 5}), max_units_by_date)
    assert {path.parts[0] for path in files_before & list_data_files(table.path)} == {
        "day=2020-01-02"
    }
    assert table.resume() == ["first"]
    with patch.object(table, "partitions", return_value=["2020-01-02"]):
        assert table.resume() == []


def test_flat_table_replaces_days_without_adding_partition_column(
    spark, tmp_path, days
):
    table = FlatTable(spark, str(tmp_path), _TOTALS)
    table.replace(days({1: 1, 2: 2, None: 3}))
    table.replace_partitions(days({1: 10, 3: 30}), ["2020-01-01", "2020-01-02"])
    assert values(spark.read.parquet(table.path)) == [(None, 3), ("2020-01-01", 10)]


def test_journal_is_bounded_and_tolerates_truncated_file(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    for step in range(MAX_RETAINED_STEPS + 3):
        journal.record(Event.APPLIED, str(step))
    # Simulate a partial write with deliberately truncated JSON.
    Folder(spark, str(tmp_path)).write_text("even.json", '{"number": 10')
    assert len(list(tmp_path.glob("*.json"))) == 2
    assert Journal(Folder(spark, str(tmp_path))).applied() == [
        str(step) for step in range(2, MAX_RETAINED_STEPS + 2)
    ]


def test_different_column_order_raises_schema_mismatch(table, days):
    days({1: 1}).select("units", "date").write.parquet(table.path)
    with pytest.raises(SchemaMismatchError):
        table.check_definition()


@pytest.mark.parametrize("partitioning", [None, by_day("date")])
def test_replayed_batch_is_appended_once(spark, tmp_path, days, partitioning):
    log = AppendOnlyTable(spark, str(tmp_path / "log"), _TOTALS.columns, partitioning)
    for batch_id in (0, 1, 1):
        log.append(batch_id, days({1: batch_id}))
    assert values(log.read(), "units") == [(0,), (1,)]
    assert values(log.read(before=1), "units") == [(0,)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_dir(spark, None)

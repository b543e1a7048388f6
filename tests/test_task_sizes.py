"""Partition counts scale with row count beyond the session's default parallelism and shuffle partitions."""

import re

import pytest

from shelfledger.definitions import load_definition
from shelfledger.jobs import JOBS
from shelfledger.scratch import materialize
from tests.support.records import (
    make_order_line,
    make_listing,
    make_order,
    update,
    variant,
    write_sources,
)
from tests.support.settings import session_settings
from tests.support.sql import assert_same_rows, run_sql

_ROWS_PER_TASK_KEY = "spark.shelfledger.rowsPerTask"
_REPORT_DAYS = 103


@pytest.fixture(scope="module")
def usual_tasks(spark):
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@pytest.fixture(scope="module")
def shelves_dir(tmp_path_factory, usual_tasks):
    """Write 20 variants per default partition, each with one inventory update, listing and sale."""
    ids = range(10, 10 + 20 * usual_tasks)
    return write_sources(
        tmp_path_factory.mktemp("shelves"),
        product_variants=[variant(variant_id) for variant_id in ids],
        inventory_levels=[
            update("2020-09-01T12:00:00-04:00", variant_id % 3, item=variant_id)
            for variant_id in ids
        ],
        product_loads=[
            make_listing("2020-10-02T09:00:00", variant_id) for variant_id in ids
        ],
        shop_orders=[make_order(1, "2020-10-02T12:00:00Z")],
        order_line_items=[
            make_order_line(variant_id, 1, variant_id=variant_id) for variant_id in ids
        ],
    )


@pytest.fixture
def run(spark, shelves_dir):
    """Yield a job runner that sets rowsPerTask to fit ten shelves (location-variant pairs) per task."""

    def run_job(job_name, rows_per_shelf, *args):
        spark.conf.set(_ROWS_PER_TASK_KEY, str(10 * rows_per_shelf))
        return JOBS[job_name](spark, shelves_dir, *args)

    yield run_job
    spark.conf.unset(_ROWS_PER_TASK_KEY)


@pytest.fixture
def grown_shuffles(usual_tasks, capsys):
    """Return a function that lists the keys of a plan's hash repartitions above the default partition count."""

    def get_shuffle_keys(df):
        df.explain()
        matches = re.findall(
            r"hashpartitioning\(([^()]*), (\d+)\), REPARTITION_BY_NUM",
            capsys.readouterr().out,
        )
        return [
            re.sub(r"#\d+L?", "", keys)
            for keys, num_partitions in matches
            if int(num_partitions) > usual_tasks
        ]

    return get_shuffle_keys


def test_trailing_sales_comparison_scales_partitions_on_both_sides(run, grown_shuffles):
    assert (
        grown_shuffles(run("trailing_sales_inflation", _REPORT_DAYS)).count(
            "location_id, variant_id, date"
        )
        == 2
    )


def test_sales_reconciliation_scales_partitions(run, grown_shuffles):
    assert "variant_id" in grown_shuffles(run("sales_reconciliation", _REPORT_DAYS))


def test_backtest_scales_output_partitions(run, usual_tasks):
    assert (
        run("replenishment_backtest", _REPORT_DAYS).rdd.getNumPartitions() > usual_tasks
    )


def test_stock_to_version_join_scales_partitions(run, grown_shuffles):
    assert grown_shuffles(run("stockout_causes", _REPORT_DAYS)).count("variant_id") == 2


def test_streaming_sales_window_expansion_scales_partitions(
    run, usual_tasks, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("shelfledger.streaming.sales.materialize", materialize_spy)
    assert run("stream_trailing_sales", 7).count() == 7 * 20 * usual_tasks
    assert materialized_dfs[-1].rdd.getNumPartitions() > usual_tasks


def test_sorted_extract_scales_output_file_count(run, usual_tasks, tmp_path):
    assert (
        len(run("export_sorted_extract", _REPORT_DAYS, str(tmp_path)).inputFiles())
        > usual_tasks
    )


def test_inventory_last_per_day_sort_scales_partitions(run, grown_shuffles):
    assert "variant_id, location_code" in grown_shuffles(
        run("inventory_last_per_day", 1)
    )


def test_phantom_stock_scales_partitions(run, grown_shuffles):
    assert "variant_id" in grown_shuffles(run("phantom_stock", _REPORT_DAYS))


def test_location_sku_daily_scales_output_partitions(run, usual_tasks):
    assert run("location_sku_daily", _REPORT_DAYS).rdd.getNumPartitions() > usual_tasks


def test_stock_at_sale_time_sort_scales_partitions(run, grown_shuffles):
    assert (
        grown_shuffles(run("stock_at_sale_time", 2)).count(
            "inventory_item_id, sales_location_id, _slice"
        )
        == 3
    )


def test_daily_inventory_sort_scales_partitions(run, grown_shuffles):
    assert grown_shuffles(run("daily_inventory", 1)) == ["inventory_item_id"]


def _assert_correct_at_scale(spark, job_name, source_dir):
    with session_settings(
        spark, {_ROWS_PER_TASK_KEY: str(800 // spark.sparkContext.defaultParallelism)}
    ):
        assert_same_rows(
            JOBS[job_name](spark, source_dir),
            run_sql(load_definition(job_name), source_dir),
        )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"), [("sales_reconciliation", 1 << 20)]
)
def test_large_fact_table_matches_reference_sql(
    spark, awkward_dir, monkeypatch, name, broadcast_bytes
):
    monkeypatch.setattr(
        "shelfledger.operators.joins._MAX_BROADCAST_BYTES", broadcast_bytes
    )
    _assert_correct_at_scale(spark, name, awkward_dir)


def test_backtest_line_to_order_join_scales_partitions(run, grown_shuffles):
    assert (
        grown_shuffles(run("replenishment_backtest", 1)).count("order_id, _part") == 2
    )


def test_large_inventory_log_aggregation_avoids_extra_shuffle(run, capsys):
    run("replenishment_backtest", 1).explain()
    assert not re.search(
        r"Exchange hashpartitioning\(inventory_item_id#\d+L, location_id",
        capsys.readouterr().out,
    )


def test_backtest_matches_reference_sql_at_scale(spark, awkward_dir):
    _assert_correct_at_scale(spark, "replenishment_backtest", awkward_dir)


def test_line_to_refund_totals_join_scales_partitions(run, grown_shuffles):
    assert grown_shuffles(run("location_sku_daily", 1)).count("line_id") == 2


def test_location_sku_daily_matches_reference_sql_at_scale(spark, awkward_dir):
    _assert_correct_at_scale(spark, "location_sku_daily", awkward_dir)

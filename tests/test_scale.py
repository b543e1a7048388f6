"""Scalability tests for data skew handling, column pruning and predicate pushdown."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when
from shelfledger.functions.clock import add_hours, timestamp_literal
from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.periods import Calendar
from shelfledger.operators.rows import replicate_rows
from shelfledger.plans.planning.replenishment import (
    reorder_suggestions,
    stock_transfer_plan,
)
from shelfledger.plans.planning.shelf_days import location_sku_daily
from shelfledger.plans.sales.locations import hourly_demand_profile
from shelfledger.plans.stock.levels import get_closing_updates
from shelfledger.plans.stock.movements import (
    STOCKED_ITEM_KEYS,
    compute_stock_movements,
    stock_movements,
)
from shelfledger.plans.stock.updates import build_level_intervals
from shelfledger.rules import DEFAULT_RULES
from shelfledger.scratch import materialize
from shelfledger.sinks.appends import AppendOnlyTable
from shelfledger.sources.reader import Sources
from shelfledger.streaming.matching import read_prior_rows_in_key_ranges
from tests.support.records import update, values, write_sources
from tests.support.settings import session_settings

_LARGE_SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_UNFORCED_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(autouse=True)
def without_broadcasts_or_adaptation(spark):
    with session_settings(spark, _LARGE_SCALE_SETTINGS):
        yield


def _get_max_partition_fraction(df):
    partition_sizes = [
        size
        for (size,) in values(
            materialize(df).groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_stock_movements_distribute_hot_key_across_partitions(spark):
    read_at = add_hours(timestamp_literal(datetime(2020, 1, 1)), col("id"))
    key_columns = dict.fromkeys(STOCKED_ITEM_KEYS, lit(1))
    readings_df = spark.range(9_000).withColumns(
        key_columns | {"read_at": read_at, "quantity": col("id") % 5}
    )
    assert _get_max_partition_fraction(compute_stock_movements(readings_df)) < 0.3


def test_level_intervals_distribute_duplicate_updates_across_partitions(
    spark, tmp_path
):
    sources = Sources(
        spark,
        write_sources(
            tmp_path, inventory_levels=[update("2020-10-01T12:00:00-04:00", 1)]
        ),
    )
    skewed_sources = sources.with_tables(
        inventory_levels=replicate_rows(sources.inventory_levels, lit(1_000_000))
    )
    assert (
        _get_max_partition_fraction(
            build_level_intervals(skewed_sources, DEFAULT_RULES)
        )
        < 0.5
    )


def test_sales_reports_prune_columns_and_push_down_filters(spark, sample_dir, capsys):
    plan = _plan(hourly_demand_profile(spark, sample_dir), capsys)
    assert (
        "ReadSchema: struct<_sdc_source_key_id:bigint,variant_id:bigint,quantity:int>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNull\(cancelled_at\)", plan)


def test_location_sku_daily_has_no_shuffle_after_explode(spark, sample_dir, capsys):
    plan_after_explode = _plan(location_sku_daily(spark, sample_dir), capsys).partition(
        "Generate"
    )[0]
    assert "Window" in plan_after_explode
    assert "Exchange" not in plan_after_explode


@pytest.mark.parametrize(("job", "table"), [(stock_movements, "inventory_levels")])
def test_largest_table_is_scanned_once(spark, sample_dir, capsys, job, table):
    assert _plan(job(spark, sample_dir), capsys).count(f"{table}.parquet") == 1


def test_prior_batch_lookup_pushes_down_key_range_filter(spark, tmp_path, capsys):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(100))
    keys_with_outlier_df = spark.range(40, 50).union(spark.range(-9000, -8999))
    plan = _plan(
        read_prior_rows_in_key_ranges(keys_with_outlier_df, table, 1, "id"), capsys
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,40\), ?LessThanOrEqual\(id,49\)", plan
    )


@pytest.mark.parametrize("job", [reorder_suggestions, stock_transfer_plan])
def test_planning_jobs_push_down_order_lookback_filter(spark, sample_dir, capsys, job):
    plan = _plan(job(spark, sample_dir), capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at,2020-11-22T04:00:00\)", plan
    )


def test_out_of_range_updates_are_reduced_to_latest_on_each_side(spark, tmp_path):
    levels = [
        update(f"2020-10-{day}T{40 - day}:00:00-04:00", day) for day in range(17, 30)
    ]
    sources = Sources(spark, write_sources(tmp_path, inventory_levels=levels))
    closing_updates_df = get_closing_updates(
        sources, DEFAULT_RULES, within=Calendar(date(2020, 10, 22), date(2020, 10, 23))
    )
    assert values(closing_updates_df, "inventory_quantity") == [
        (21,),
        (22,),
        (23,),
        (29,),
    ]


def test_aqe_splits_skewed_join_partition_without_forced_optimization(spark):
    skewed_df = spark.range(0, 80_000, 1, 8).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(0)
    )
    with session_settings(spark, _UNFORCED_SKEW_JOIN_SETTINGS):
        assert (
            _get_max_partition_fraction(
                join_aggregate(
                    skewed_df, skewed_df.groupBy("key").agg(F.max("id")), ["key"]
                )
            )
            < 0.3
        )

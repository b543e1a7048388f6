"""Test that the nightly run avoids unnecessary reads and shuffles while still publishing all edge-case rows."""

import re
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shelfledger.definitions import load_definition
from shelfledger.operators import tasks
from shelfledger.plans.catalog import snapshot
from shelfledger.plans.publishing import nightly
from shelfledger.plans.publishing.product_inventory import PRODUCT_INVENTORY
from shelfledger.rules import DEFAULT_RULES
from shelfledger.scratch import materialize
from shelfledger.sinks.tables import FlatTable
from shelfledger.sources.reader import Sources
from tests.support.records import values
from tests.support.settings import session_settings
from tests.support.sql import assert_same_rows, run_sql


def _get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@pytest.fixture
def rebuilt(spark, awkward_dir, tmp_path, monkeypatch):
    """Disable auto-broadcast and yield a rebuild function that returns DataFrames by table name instead of writing them."""
    dfs_by_table = {}
    monkeypatch.setattr(
        FlatTable,
        "replace",
        lambda table, df, step=None: dfs_by_table.update({table.layout.name: df}),
    )

    def run_rebuild():
        nightly.rebuild_tables(
            Sources(spark, awkward_dir),
            partial(FlatTable, spark, str(tmp_path)),
            DEFAULT_RULES,
        )
        return dfs_by_table

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield run_rebuild


@pytest.mark.parametrize("is_crowded", [False, True])
def test_catalog_is_shuffled_at_daily_grain_only_above_listing_threshold(
    rebuilt, awkward_dir, monkeypatch, capsys, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(snapshot, "CROWDED_LISTINGS", 0)
    inventory_df = PRODUCT_INVENTORY.conform(rebuilt()["product_inventory"])
    assert (
        any(
            {"variant_id", "date"} <= columns
            for columns in _get_shuffled_columns(inventory_df, capsys)
        )
        == is_crowded
    )
    assert_same_rows(
        inventory_df, run_sql(load_definition("publish_product_inventory"), awkward_dir)
    )


def test_materialized_sales_fact_prunes_used_join_keys_and_costs(
    rebuilt, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        nightly,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    rebuilt()
    (sales_df,) = (df for df in materialized_dfs if "sales_quantity" in df.columns)
    catalog_shuffles = [
        columns
        for columns in _get_shuffled_columns(sales_df, capsys)
        if "catalog_date" in columns
    ]
    assert catalog_shuffles
    assert not set.union(*catalog_shuffles) & {"order_id", "line_id", "unit_cost"}


def test_control_totals_shuffle_variants_by_month_and_count_edge_case_rows(
    spark, tmp_path, capsys
):
    dates = (
        None,
        date(1969, 12, 31),
        date(2020, 10, 1),
        date(2020, 10, 31),
        date(2021, 10, 1),
    )
    records = [
        (day, variant_id, 2**63 - 1) for day in dates for variant_id in (None, 7, 7, 8)
    ]
    records += [(date(2020, 10, 2), None, None), (date(2020, 10, 3), 7, -1)]
    inventory_df = spark.createDataFrame(
        records, "date date, variant_id bigint, inventory_quantity bigint"
    )
    table_factory = partial(FlatTable, spark, str(tmp_path))
    table_factory(PRODUCT_INVENTORY).replace(
        inventory_df.unionByName(
            table_factory(PRODUCT_INVENTORY).read(), allowMissingColumns=True
        )
    )
    expected_df = inventory_df.groupBy("date").agg(
        count("*").alias("rows"),
        count_distinct("variant_id").alias("variants"),
        F.sum(col("inventory_quantity").cast("decimal(38,0)")).alias("units"),
    )
    totals_df = nightly.compute_control_totals(table_factory)
    assert values(totals_df.drop("table_name")) == values(expected_df)
    assert all(
        "_month" in columns
        for columns in _get_shuffled_columns(totals_df, capsys)
        if "variant_id" in columns
    )
